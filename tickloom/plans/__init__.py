"""Predefined queries over a dataset directory, each a function taking ``(spark, data_dir)``.

Queries that run a job write to a new workspace and return the output read back from it; the input
dataset is never modified. Each ``*_sql`` module defines the equivalent queries in DuckDB SQL.
"""
