"""Predefined queries. Each takes a SparkSession and the data directory, and returns a DataFrame.

Queries only select tables, parameters and columns; the logic lives in the operators and jobs.
Queries that run a job give it a new directory in shared scratch storage and return its output.

A `.sql` file named after a query contains the equivalent DuckDB SQL; see `cross_check`.
"""
