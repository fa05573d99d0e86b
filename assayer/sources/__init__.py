"""Readers and writers for Parquet tables, delimited text, Excel workbooks and SQL databases."""
