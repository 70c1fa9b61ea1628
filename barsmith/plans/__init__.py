"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landing, raw and core tables and is treated as read-only: queries that run
a job use a working copy in the shared scratch directory. Queries expressible in SQL have an
equivalent DuckDB query in the adjacent ``<NAME>_SQL`` constant, and the tests compare the results.
"""
