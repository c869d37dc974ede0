"""Readers and writers: declared table schemas, Parquet tables, delimited text."""
