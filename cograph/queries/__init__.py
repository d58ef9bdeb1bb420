"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a query can be expressed in SQL, an adjacent constant holds a DuckDB reference implementation, written
for clarity rather than scale. The tests compare the two results.
"""
