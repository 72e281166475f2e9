"""Readers and writers: Parquet tables, CSV bodies held in a table, JSON Lines and CSV sinks."""
