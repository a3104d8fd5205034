"""Runnable queries and jobs over a folder of landed tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the tables it needs
from ``data_dir`` and returns its result lazily. Jobs run a query and write its tables.
"""
