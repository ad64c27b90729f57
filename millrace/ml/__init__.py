"""Tree ensembles, density-based clustering and evaluation metrics."""
