"""Readers for the raw inputs: typed Parquet tables, text change lines, file streams."""
