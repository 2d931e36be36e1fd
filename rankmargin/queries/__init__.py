"""Predefined queries over a directory of the standard tables (see ``sources.tables``).

Each query is a function of ``(spark, data_dir)``. Queries that also write results take an optional
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. A ``*_SQL``
constant next to a query is its DuckDB equivalent; the tests check that their results match.
"""
