"""Readers and writers for delimited text, packet captures and Parquet tables."""
