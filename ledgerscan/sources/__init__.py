"""Readers and writers for CSV extracts, alert exports, Parquet tables and scratch storage."""
