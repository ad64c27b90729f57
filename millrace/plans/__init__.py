"""Jobs and reports, organized by domain.

In each package, ``queries`` runs them on the tables in a data directory, with the signature
``(spark, data_dir) -> DataFrame``, and ``sql`` provides independent DuckDB reference queries.
"""
