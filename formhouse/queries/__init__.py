"""Predefined queries that run the jobs, audits, reports and models on a folder of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new temporary folder and return the data read back from it. ``sql`` defines the equivalent DuckDB
queries, which the tests use as reference results.
"""
