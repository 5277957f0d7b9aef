"""Dimensional and fact data modelling on Spark, with incremental loads and full backfills."""

from varve.sources.raw import read_source
from varve.sources.tables import LoadRejected, Table, TableSpec, Warehouse

__all__ = ["LoadRejected", "Table", "TableSpec", "Warehouse", "read_source"]
