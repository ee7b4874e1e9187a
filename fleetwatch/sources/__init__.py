"""Readers and writers: parquet tables, CSV reading files, raw text lines."""
