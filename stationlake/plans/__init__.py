"""Predefined dataset queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries apply the operators, jobs, models and streams to the tables described in ``dataset``.
Queries that write tables use a new store under ``spark.checkpoint.dir`` and never modify the
dataset. ``sql/`` holds independent DuckDB SQL reference implementations of most queries.
"""
