"""Scans and sinks: Parquet tables, JSON export, JDBC, photo files, snapshots."""
