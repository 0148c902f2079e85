"""Predefined jobs over the ride-offer tables.

Each job takes a SparkSession and the table directory, and returns a DataFrame. Jobs that write files use a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries for the
corresponding job module; the tests compare their results.
"""
