"""Readers and writers of the stored tables: Parquet scans, CSV and JSON files."""
