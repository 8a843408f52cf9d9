"""Readers and writers for Parquet datasets, CSV files and file streams."""
