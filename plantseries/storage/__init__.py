"""Shared storage utilities: atomic file writes, scratch tables and versioned Parquet tables."""
