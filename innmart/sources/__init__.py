"""Readers and writers for CSV exports, Parquet datasets and warehouse tables."""
