"""Scratch space, published outputs and incrementally loaded tables on shared storage."""
