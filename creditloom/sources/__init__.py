"""Readers and writers: Parquet, delimited text, workbooks, databases and stored tables."""
