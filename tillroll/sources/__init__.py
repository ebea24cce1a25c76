"""Readers and writers: Parquet tables, CSV lookups, JSON records and workbooks."""
