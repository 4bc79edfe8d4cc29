"""Predefined queries and jobs over a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write files also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with DuckDB reference queries used by the tests.
"""
