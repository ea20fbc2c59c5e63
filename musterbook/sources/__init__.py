"""Readers and writers for Parquet tables, CSV exports and incrementally updated tables."""
