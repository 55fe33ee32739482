"""Readers and writers: parquet tables with fixed schemas, the listing CSV dialect."""
