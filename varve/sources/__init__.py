"""Readers for raw sources and storage for modelled tables."""
