"""Operators that turn a raw corpus into training data for language models.

All operators treat null text as an empty string, process long texts without truncation, and return
no rows for empty input. Extra columns may have any name: they are passed through by operators that
return the documents themselves, and ignored otherwise.
"""
