"""Batch jobs. Each takes a SparkSession and a table source and returns its result.

Jobs that persist tables also take an ``output`` directory; without one they write to scratch
space that lasts for the lifetime of the application. The ``*_sql`` modules contain equivalent
DuckDB reference queries, which the tests use to verify the jobs' results.
"""
