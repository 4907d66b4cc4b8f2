"""Readers and writers: Parquet tables, CSV files, databases and published outputs."""
