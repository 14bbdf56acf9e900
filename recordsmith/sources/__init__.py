"""Reading and writing tables: Parquet scans, delimited text, published tables."""
