"""Density-based clustering of high-dimensional numeric matrices."""
