"""Readers and writers: Parquet tables, CSV, JSON Lines, text lines, JDBC."""
