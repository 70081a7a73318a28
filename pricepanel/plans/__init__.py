"""Batch jobs. Each takes a SparkSession and a source of input tables, and returns a DataFrame.

Jobs that can be expressed in SQL have a ``.sql`` file of the same name next to their module. It is
a simple DuckDB reference query, not optimized for scale, and the tests compare the two results.
"""
