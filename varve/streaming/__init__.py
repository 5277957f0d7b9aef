"""Structured Streaming jobs that incrementally update the modelled tables."""
