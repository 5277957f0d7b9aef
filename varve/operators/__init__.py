"""Data modelling patterns as table-agnostic DataFrame transformations.

Column names must be plain SQL identifiers.
"""
