"""Data quality: constraint checks, audits, profiling and buyer identity resolution."""
