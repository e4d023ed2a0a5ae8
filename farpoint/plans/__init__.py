"""Predefined queries over a directory of connection tables, each called as `query(spark, data_dir)`.

Queries that write output also accept a `folder`. By default they use a new subdirectory of the shared
directory and log its path.
Each `*_sql` module provides DuckDB SQL equivalents of the matching module's queries for use in tests.
"""
