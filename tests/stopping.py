"""Failure injection for table loads."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from varve.sources.tables import Table, TableSpec


class Stopped(Exception):
    """A simulated job failure."""


def fail_before_publishing(spec: TableSpec) -> AbstractContextManager:
    """Fail every load of a table after its files are written, but before it is published."""
    original_publish = Table._publish

    def publish_or_fail(table, *args):
        if table.spec is spec:
            raise Stopped(spec.name)
        original_publish(table, *args)

    return patch.object(Table, "_publish", publish_or_fail)
