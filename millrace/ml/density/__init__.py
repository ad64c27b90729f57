"""Exact radius search and DBSCAN for high-dimensional vectors.

``points`` deduplicates vectors, ``grid`` assigns nearby points to the same cell, ``tiles`` partitions
the cells into tasks of bounded size, and ``kernels`` compares the points within a tile. ``dbscan``
and ``neighbors`` aggregate the per-tile results. Point pairs are reduced within each task.
"""
