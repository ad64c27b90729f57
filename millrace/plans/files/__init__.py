"""Typed scans and validation of raw text files."""
