"""Predefined jobs for the people, houses and balances tables.

Functions that take ``(spark, tables)`` read ``<tables>/<name>.parquet``. Jobs that ingest raw files are defined as JSON
documents in ``documents/``. Most jobs have an equivalent DuckDB SQL query, which the tests use as a reference.
"""
