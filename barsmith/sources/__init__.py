"""Readers and writers for Parquet tables, landing folders, config files and databases."""
