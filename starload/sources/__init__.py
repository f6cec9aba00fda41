"""Readers and writers for CSV files, JSON files and Parquet tables."""
