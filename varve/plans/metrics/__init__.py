"""Reduced fact tables: monthly arrays of daily counts per user and per host."""
