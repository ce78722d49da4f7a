"""Predefined queries over a directory of stored Parquet tables (see ``feedloom.schemas.STORED_SCHEMAS``).

Each query is a function of ``(spark, tables_dir)`` that returns a DataFrame. Queries that wrap a job also save
its output tables, either to ``data_dir`` or to a scratch directory that lasts for the lifetime of the application.

Where the result can be expressed in SQL, a DuckDB reference query of the same name is stored alongside. The tests
use it as an independent check; see ``feedloom.queries.expected``.
"""
