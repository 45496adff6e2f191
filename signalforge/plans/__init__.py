"""Whole jobs over a folder of landed tables. Each takes (spark, tables_dir, ...) and returns a DataFrame.

Reference SQL constants (``*_SQL``) beside the jobs restate in DuckDB what a job returns, over the
same tables registered as views under their names; the test suite compares the two.
"""
