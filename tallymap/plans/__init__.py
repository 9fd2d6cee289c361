"""Predefined queries over a directory of the tables in :mod:`tallymap.sources.tables`.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. The matching
``*_sql`` modules provide DuckDB reference queries that the tests compare results against.
"""
