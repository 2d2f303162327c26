"""Jobs that modify tables: ingestion, normalization, repair, and the workflows that chain them."""
