"""Entry points for all jobs and reports, each callable as ``query(spark, data_dir)``.

The data directory holds one Parquet line table per input, such as ``trip_lines.parquet``. Queries
that run a job write its output to a scratch path in the cluster's shared directory.

Queries that can be expressed in SQL have an accompanying ``*_SQL`` constant, an independent DuckDB
reference implementation that the tests compare results against.
"""
