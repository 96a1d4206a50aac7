"""Predefined queries over a data directory. Each is a function taking `(spark, data_dir)`.

A data directory contains the Parquet tables defined in `tillroll.schemas.TABLE_SCHEMAS`. Queries
that write output take an optional `output_dir`, which defaults to the session's scratch directory.
`sql/` contains DuckDB equivalents of the exact (non-approximate) queries for parity tests.
"""
