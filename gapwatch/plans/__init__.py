"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by the named queries that apply them to a
dataset directory. The matching ``_sql`` module holds equivalent DuckDB reference queries.
"""
