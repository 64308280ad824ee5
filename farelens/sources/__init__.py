"""Readers and writers: Parquet tables, CSV drop files and feed lines."""
