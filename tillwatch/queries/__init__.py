"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Each runs one operator, job or stream on the tables of ``tillwatch.sources.dataset``. Queries that
need a store create a scratch one in the cluster's shared directory and read their results from it.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a test reference.
"""
