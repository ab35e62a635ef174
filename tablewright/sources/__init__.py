"""Readers and writers for Parquet tables, CSV dialects, uploaded files and SQL databases."""
