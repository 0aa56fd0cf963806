"""Predefined jobs and reports over a data directory (see ``schemas.INPUT_TABLES``).

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also
take an ``output_dir``, which defaults to a new shared scratch directory that lasts until the application ends.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant provides a simple reference implementation
for DuckDB. The tests compare the Spark result against it.
"""
