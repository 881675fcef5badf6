"""Predefined queries over a directory of the wholesaler's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame with monetary values as doubles.
Queries that write use a new directory under ``spark.checkpoint.dir`` and return the data read
back. Most queries have an equivalent DuckDB statement, which the tests use as a reference.
"""
