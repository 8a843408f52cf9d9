"""Transformations from a school's tables to reports, audits and new rows.

Operators take `Tables` or DataFrames and return DataFrames; `peerloom.plans` connects them to
storage. Each module has a companion `*_sql.py` with DuckDB reference queries for the tests.
"""
