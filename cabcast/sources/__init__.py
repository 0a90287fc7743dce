"""Readers and writers: parquet tables, CSV exports, JDBC tables and snapshots."""
