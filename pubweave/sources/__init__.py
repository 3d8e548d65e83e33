"""Readers and writers for export files, Parquet tables, CSV output and versioned tables."""
