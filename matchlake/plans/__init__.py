"""Lakehouse transformations, organized into one package per domain.

In each package, regular modules contain DataFrame transformations, `queries.py` contains the entry
points that take a session and a source, and `sql/` contains the equivalent DuckDB SQL queries.
"""
