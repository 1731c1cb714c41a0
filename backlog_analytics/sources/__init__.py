"""Readers and writers: Parquet tables, landed extract files, zip archives, the lookup."""
