"""Readers and writers for the raw feeds: Parquet snapshots, CSV folders and landed files."""
