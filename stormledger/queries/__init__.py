"""Named queries: predefined jobs and reports over a data directory.

Each query is a function ``(spark, data_dir) -> DataFrame``, and any additional parameters have defaults. The
data directory is read-only. Queries write their output to a new subdirectory of the session's shared directory,
and apply warehouse changes to a copy-on-write clone of the stored tables.

Each ``*_sql`` module holds the DuckDB reference SQL for the matching query module. The tests compare their results.
"""
