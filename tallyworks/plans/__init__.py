"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that run a job write its output to a new directory under `spark.checkpoint.dir`. Each module's
companion `*_sql.py` holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
