"""Individual data preparation steps exposed as standalone queries for inspection and reuse."""
