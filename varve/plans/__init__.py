"""Data models and their jobs, with one package per subject area.

In each package, ``model`` defines the tables and their transformations, ``jobs`` loads them into
a warehouse, ``queries`` runs each job or report end to end from a source directory, and ``sql``
provides independent DuckDB reference queries for the tests.
"""
