"""Spark ML models trained on the activity tables."""
