"""Readers for Parquet tables and raw source data, and writers for results."""
