"""Reading and writing tables: the Parquet folders the jobs exchange, the
pipe-separated extract reader, and layout-aware writers."""
