"""Data profiling and quality audits to run on the raw sources before modelling."""
