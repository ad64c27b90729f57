"""Incremental versions of the batch transformations, built on Structured Streaming."""
