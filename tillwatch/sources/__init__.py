"""I/O for input datasets, CSV exports and the Parquet table store."""
