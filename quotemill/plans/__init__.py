"""Named queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Each ``NAME_sql`` module is a DuckDB SQL reference implementation of module ``NAME``, and the tests
compare their results.
"""
