"""I/O for table directories, the Spark catalog, CSV files and scratch storage."""
