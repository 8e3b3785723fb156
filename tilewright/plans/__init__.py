"""Predefined queries. Each takes a SparkSession and an archive folder and returns a DataFrame.

Where a query can be expressed in plain SQL, the equivalent DuckDB SQL is defined next to it as a
constant, and the tests compare the two results. Queries that write files or reports take an
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
