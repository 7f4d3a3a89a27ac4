"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new path in the shared scratch space, so the data folder is
never modified. Each module has a ``*_sql.py`` counterpart with equivalent DuckDB SQL, and the tests
check that their results match.
"""
