"""Batch jobs: each reads its tables from a directory, runs operators and returns the result.

Jobs that write output take ``out_dir``. If it is omitted, they write to a new directory under the
shared checkpoint directory, which allows a trial run without modifying the inputs.

Each ``*_sql`` module is a reference implementation of the corresponding job module in plain DuckDB
SQL, not designed to scale. The tests compare job output against these queries.
"""
