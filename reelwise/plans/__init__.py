"""Predefined queries over an export of the service's tables.

Each query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables
use a new database under the session's shared directory. If a query can be expressed in plain SQL, its
DuckDB equivalent follows the function as `<NAME>_SQL`, and the tests compare the two results.
"""
