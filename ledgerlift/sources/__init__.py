"""Readers and writers for Parquet tables, raw CSV and published results."""
