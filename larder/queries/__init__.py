"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
scratch directory; call the job in ``larder.plans`` or ``larder.streaming`` to set the output path.

A constant named after a query and ending in ``_SQL`` holds the equivalent DuckDB SQL. It
documents the query, and the tests compare the two results.
"""
