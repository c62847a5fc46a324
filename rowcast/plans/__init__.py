"""Predefined queries and jobs, organized by domain.

A query takes a SparkSession and the input data directory, and returns a DataFrame. Each domain's
``sql`` module holds equivalent DuckDB queries, which the tests use as reference implementations.
"""
