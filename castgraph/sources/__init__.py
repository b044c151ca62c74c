"""Readers and writers: Parquet tables, graph snapshots and the response log."""
