"""Spark jobs, organized by domain.

Each module defines its domain's transformations, which take and return DataFrames, followed by the jobs
that run them on a feed directory. A job takes ``(spark, source)`` and returns a DataFrame. Jobs that write
tables also accept a ``target`` warehouse directory, defaulting to a temporary warehouse.

Each domain's ``sql`` directory contains equivalent DuckDB queries that the tests use to verify job results.
"""
