"""Readers for Parquet tables, CSV files, spreadsheets and raw historian responses."""
