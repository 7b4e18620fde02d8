"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Where a query can be expressed in SQL, the `_SQL` constant next to it is a DuckDB reference implementation,
written for clarity rather than speed. The tests compare the two. Queries that write output
use a new folder in the shared workspace.
"""
