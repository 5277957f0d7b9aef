"""Modelled tables stored as Parquet folders and loaded with the write-audit-publish pattern.

Every load is staged and audited in its own folder. It is committed to the table only when a small
manifest, which lists the current folders of each partition, is published::

    actors/load=000002-5f0c.../current_year=2022/part-....parquet
    actors/_receipts/000002.json

Readers therefore never see an incomplete or rejected load, and a job can safely read the partition
it is overwriting. A table supports only one writer at a time.

Streaming target tables are also hash-sharded into folders ``shard=0``, ``shard=1`` and so on, to
limit how much data a small batch rewrites. A "part" is a partition, or one shard of a partition.
Reads are always plain Parquet scans.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.audits import Audit, sample_audit_violations, key_violations
from varve.operators.conform import Schema, conform_to_schema, to_ddl, empty_dataframe
from varve.sources.buckets import (
    compute_bucket_id,
    buckets_fit_tasks,
    buckets_for,
    buckets_of_folders,
    read_buckets,
    repartition_by_bucket,
    write_buckets,
)
from varve.sources.folders import Folder, ManagedFolder, list_data_files
from varve.sources.receipts import Metadata, Manifest, ManifestLog
from varve.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

Partition = int | date | None
"""A value of the partition column. An unpartitioned table has only the null partition."""

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SHARD_COLUMN = "shard"
MIN_SHARDS = 8

# When appends leave a part with more folders than this, the newer, smaller ones are compacted.
MAX_APPENDS = 16


class LoadRejected(ValueError):
    """Raised when a load fails validation. The table is left unchanged."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, storage layout and constraints.

    ``key`` is the primary key and ``partition_by`` is an integer or date column. The table is
    always bucketed on ``bucket_by`` if ``buckets`` is set, and otherwise only once it is large.
    Unbucketed files are sorted by ``sort_by``. ``audits`` maps names to checks that return a load's
    violations. Streaming jobs shard the table on ``shard_by``. Upserts require ``combine``, which
    merges rows with the same key into one.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    buckets: int | None = None
    sort_by: tuple[str, ...] = ()
    shard_by: tuple[str, ...] = ()
    audits: Mapping[str, Audit] = field(default_factory=dict)
    combine: Callable[[DataFrame], DataFrame] | None = None


class Warehouse:
    """A folder of tables. Defaults to a scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            create_scratch_folder(spark) if path is None else Folder.at(spark, path)
        )
        self._tables: dict[TableSpec, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Open a table. If it has never been loaded, it is empty with the declared schema."""
        return self._tables.setdefault(
            spec, Table(self.spark, self.folder / spec.name, spec)
        )


class Table:
    """A stored table. Writes accept ``notes``: JSON metadata committed together with the data."""

    def __init__(self, spark: SparkSession, folder: Folder, spec: TableSpec):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._receipts = ManifestLog(folder / "_receipts")
        self._own_loads: dict[str, ManagedFolder] = {}
        self._own_parts: set[tuple[str, str]] = set()

    def partitions(self) -> list[Partition]:
        """List the committed partitions in ascending order, null first. Some may be empty."""
        values = set(map(self._partition_of, self._receipts.latest().loads))
        return sorted(values, key=lambda value: (value is not None, value))

    def latest(self) -> Partition:
        """Return the highest committed partition value, or None if there is none."""
        return next(reversed(self.partitions()), None)

    def notes(self) -> Metadata:
        """Return the table's current metadata."""
        return self._receipts.latest().notes

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        shards: Collection[int] | None = None,
        by_bucket: bool = True,
    ) -> DataFrame:
        """Read a snapshot of the given partitions and shards (all by default)."""
        manifest = self._current(partitions, shards)
        return self._scan(manifest if by_bucket else replace(manifest, buckets={}))

    def files(self) -> DataFrame:
        """List the ``path`` and ``length`` of the table's current data files."""
        folders = self._folders(self._receipts.latest())
        return list_data_files(self.spark, *(folder.path for folder in folders))

    def read_latest(self) -> DataFrame:
        """Read the highest committed partition, resolved from the manifest without a scan."""
        return self.read(self.partitions()[-1:])

    def reads_by_bucket(self, partitions: Iterable[Partition] | None = None) -> bool:
        """Return whether a bucketed scan is possible: one bucketed folder, no oversized bucket."""
        return self._usable_buckets(self._current(partitions)) is not None

    def align(
        self, df: DataFrame, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Repartition ``df`` to match the given partitions' bucketing, if any, before a join.

        This is needed when ``df`` was just grouped by the join key. If it has more partitions than
        the table has buckets, Spark would otherwise keep them and shuffle the table instead.
        """
        num_buckets = self._usable_buckets(self._current(partitions))
        return df.repartition(num_buckets, *self.spec.bucket_by) if num_buckets else df

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        notes: Metadata | None = None,
        joined_with: Iterable[Partition] = (),
        shards: Collection[int] | None = None,
        audits: Mapping[str, Audit] | None = None,
    ) -> None:
        """Overwrite the given partitions and shards (all by default) with ``df``.

        ``joined_with`` lists the stored partitions that were joined on the table's ``bucket_by``
        to produce ``df``. Once those are large, the output is bucketed, so subsequent joins, writes
        and primary key audits avoid shuffling the stored rows. The load must pass the given
        ``audits`` in addition to the table's own.
        """
        manifest = self._receipts.latest()
        names = _format_partition_values(partitions)
        staged = self._write(df, manifest.only(_format_partition_values(joined_with)))
        self._audit(staged, audits)
        if unexpected_parts := sorted(
            staged.loads.keys()
            - staged.only(names, _format_partition_values(shards)).loads.keys()
        ):
            raise LoadRejected(
                f"{self.spec.name}: rows outside the load, in {unexpected_parts}"
            )
        overwritten = manifest.only(names, _format_partition_values(shards)).loads
        retained = {
            part: loads
            for part, loads in manifest.loads.items()
            if part not in overwritten
        }
        cleared = {name: [] for name in names or ()}
        self._publish(
            manifest.followed_by(
                retained | cleared | staged.loads, staged.buckets, notes
            )
        )

    def append(self, df: DataFrame, notes: Metadata | None = None) -> None:
        """Append ``df`` to the table. Only the appended rows are audited."""
        manifest = self._receipts.latest()
        staged = self._write(df, manifest.only([]))
        self._audit(staged)
        merged = _merge_manifests(manifest, staged)
        self._publish(
            manifest.followed_by(manifest.loads | merged.loads, staged.buckets, notes)
        )
        if to_compact := [
            part for part, loads in merged.loads.items() if len(loads) > MAX_APPENDS
        ]:
            self._merge_newest_loads(to_compact)

    def upsert(self, updates_df: DataFrame, notes: Metadata | None = None) -> None:
        """Merge updates into the existing rows by key, rewriting only the affected shards.

        The updates are first staged with the table's sharding. A single task then reads each
        shard's old and new files, so no stored data is shuffled.
        """
        self.fit_shards()
        manifest = self._receipts.latest()
        staged = incoming = self._write(updates_df, manifest.only([]))
        if incoming.loads:
            with self._by_shard(_merge_manifests(manifest, incoming)) as df:
                staged = self._write(
                    self.spec.combine(df), manifest.only([]), is_spread=True
                )
            self._audit(staged)
        self._own_loads.pop(next(iter(incoming.buckets))).remove()
        self._publish(manifest.followed_by(manifest.loads | staged.loads, {}, notes))

    def fit_shards(self) -> None:
        """Shard the table, or reshard it if its estimated size requires more shards."""
        manifest = self._receipts.latest()
        populated = [part for part, loads in manifest.loads.items() if loads]
        sample = sorted(populated, key=lambda part: manifest.loads[part][-1])[
            -MIN_SHARDS:
        ]
        size = self._size(
            manifest.with_loads({part: manifest.loads[part] for part in sample})
        )
        num_shards = (
            buckets_for(size * max(manifest.shards, 1) // max(len(sample), 1))
            or MIN_SHARDS
        )
        if num_shards > manifest.shards:
            resharded = replace(manifest, shards=num_shards)
            loads = (
                self._write(self._scan(manifest), resharded.only([])).loads
                if populated
                else {}
            )
            cleared = {name: [] for name in _format_partition_values(self.partitions())}
            self._publish(resharded.followed_by(cleared | loads, {}, None))

    def shards_of(self, df: DataFrame) -> list[int]:
        """List the distinct shard IDs of ``df``, which must contain the ``shard_by`` columns."""
        shard_col = compute_bucket_id(
            self.spec.shard_by, self._receipts.latest().shards
        )
        return [shard_id for [shard_id] in df.select(shard_col).distinct().collect()]

    def note(self, notes: Metadata) -> None:
        """Commit a metadata-only update."""
        manifest = self._receipts.latest()
        self._publish(manifest.followed_by(manifest.loads, {}, notes))

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop partitions from the table without deleting their files."""
        manifest = self._receipts.latest()
        remaining = manifest.only(
            _format_partition_values(set(self.partitions()) - set(partitions))
        )
        if remaining.loads != manifest.loads:
            self._publish(manifest.followed_by(remaining.loads, {}, None))

    def reset(self) -> None:
        """Truncate the table and clear its metadata without deleting its files."""
        self._publish(Manifest(self._receipts.latest().number + 1))

    def unused_loads(self) -> list[str]:
        """List the folders of superseded, rejected and incomplete loads, for a retention policy."""
        in_use = self._receipts.latest().loads_in_use()
        loads = (name for name in self.folder.names() if name.startswith("load="))
        return [(self.folder / load).path for load in loads if load not in in_use]

    def remove_own_unused_loads(self) -> None:
        """Delete unreferenced loads and parts, but only those written by this instance."""
        manifest = self._receipts.latest()
        for load in self._own_loads.keys() - manifest.loads_in_use():
            self._own_loads.pop(load).remove()
        for load, part in list(self._own_parts):
            if load not in manifest.loads.get(part, ()):
                self._own_parts.remove((load, part))
                if load in self._own_loads:
                    self._part_folder(self._own_loads[load], part).remove()

    def _write(
        self, df: DataFrame, source: Manifest, is_spread: bool = False
    ) -> Manifest:
        """Stage a load derived from ``source`` and return a manifest for that load only."""
        spec, num_shards = self.spec, source.shards
        folder = self.folder.new_subfolder(f"load={source.number + 1:06d}-")
        self._own_loads[folder.name] = folder
        df = conform_to_schema(df, spec.schema)
        partition_cols = [spec.partition_by] if spec.partition_by else []
        if num_shards:
            df = df.withColumn(
                SHARD_COLUMN, compute_bucket_id(spec.shard_by, num_shards)
            )
            bucket_cols = spec.shard_by
            num_buckets = num_shards
            partition_cols = [*partition_cols, SHARD_COLUMN]
        else:
            bucket_cols = spec.bucket_by
            num_buckets = self._buckets_after(source)
        if num_buckets is None:
            df = (
                df.sortWithinPartitions(*partition_cols, *spec.sort_by)
                if spec.sort_by
                else df
            )
            df.write.parquet(folder.path, partitionBy=partition_cols)
        else:
            if not is_spread and num_buckets != self._usable_buckets(source):
                df = repartition_by_bucket(df, bucket_cols, num_buckets)
            write_buckets(df, folder.path, bucket_cols, num_buckets, partition_cols)

        parts = (
            _list_partition_values(folder) if spec.partition_by else [NULL_PARTITION]
        )
        if num_shards:
            parts = [
                f"{p}/{s}"
                for p in parts
                for s in _list_partition_values(self._part_folder(folder, p))
            ]
        self._own_parts |= {(folder.name, part) for part in parts}
        logger.info("%s: staged %s with %d parts", spec.name, folder.name, len(parts))
        return Manifest(
            loads={part: [folder.name] for part in parts},
            buckets={folder.name: num_buckets} if num_buckets else {},
            shards=num_shards,
        )

    def _audit(
        self, staged: Manifest, extra_audits: Mapping[str, Audit] | None = None
    ) -> None:
        audits = {**self.spec.audits, **(extra_audits or {})}
        if self.spec.key:
            audits["primary key"] = partial(key_violations, key=self.spec.key)
        if not audits:
            return
        by_shard = self.spec.combine and staged.shards and staged.loads
        with (
            self._by_shard(staged) if by_shard else nullcontext(self._scan(staged))
        ) as df:
            if violations := sample_audit_violations(df, audits):
                raise LoadRejected(f"{self.spec.name}: {'; '.join(violations)}")

    def _merge_newest_loads(self, parts: list[str]) -> None:
        """Compact each part from its first load that is no larger than all later ones combined.

        Falls back to the last two loads. Large old folders are skipped until newer data is as big.
        """
        manifest = self._receipts.latest()
        retained = {}
        to_compact = {}
        for part in parts:
            loads = manifest.loads[part]
            sizes = [
                self._part_folder(self.folder / load, part).size() for load in loads
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            )
            retained[part], to_compact[part] = loads[:start], loads[start:]
        df = self._scan(manifest.with_loads(to_compact))
        rebalanced_df = df.hint("rebalance", *filter(None, [self.spec.partition_by]))
        merged = _merge_manifests(
            manifest.with_loads(retained), self._write(rebalanced_df, manifest.only([]))
        )
        self._publish(
            manifest.followed_by(manifest.loads | retained | merged.loads, {}, None)
        )

    def _publish(self, manifest: Manifest) -> None:
        self._receipts.publish(manifest)
        logger.info(
            "%s: published receipt %d %s",
            self.spec.name,
            manifest.number,
            manifest.notes,
        )

    def _current(
        self,
        partitions: Iterable[Partition] | None,
        shards: Collection[int] | None = None,
    ) -> Manifest:
        return self._receipts.latest().only(
            _format_partition_values(partitions), _format_partition_values(shards)
        )

    def _scan(self, manifest: Manifest) -> DataFrame:
        spec, folders = self.spec, self._folders(manifest)
        if not folders:
            return empty_dataframe(self.spark, spec.schema)
        if num_buckets := self._usable_buckets(manifest):
            df = read_buckets(
                self.spark, folders[0], spec.schema, spec.bucket_by, num_buckets
            )
            return self._with_partition(df, manifest, F.lit(0))
        reader = self.spark.read.schema(to_ddl(spec.schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).selectExpr(
            *spec.schema
        )

    @contextmanager
    def _by_shard(self, manifest: Manifest) -> Iterator[DataFrame]:
        layout = self.spec.schema, self.spec.shard_by, manifest.shards
        with buckets_of_folders(self.spark, self._folders(manifest), *layout) as df:
            yield self._with_partition(df, manifest, F.col("folder"))

    def _with_partition(
        self, df: DataFrame, manifest: Manifest, folder: Column
    ) -> DataFrame:
        """Derive the partition column from the folder index, since the files do not store it."""
        if partition_col := self.spec.partition_by:
            values = (
                part.partition("/")[0]
                for part, loads in manifest.loads.items()
                for _ in loads
            )
            value = F.split(F.lit(",".join(values)), ",")[folder]
            df = df.withColumn(partition_col, F.nullif(value, F.lit(NULL_PARTITION)))
        return conform_to_schema(df, self.spec.schema)

    def _buckets_after(self, source: Manifest) -> int | None:
        if self.spec.buckets or not self.spec.bucket_by:
            return self.spec.buckets
        return buckets_for(self._size(source))

    def _usable_buckets(self, manifest: Manifest) -> int | None:
        folders = self._folders(manifest)
        if len(folders) != 1 or not manifest.buckets or manifest.shards:
            return None
        [num_buckets] = manifest.buckets.values()
        return (
            num_buckets
            if buckets_fit_tasks(self.spark, folders[0], num_buckets)
            else None
        )

    def _size(self, manifest: Manifest) -> int:
        return sum(folder.size() for folder in self._folders(manifest))

    def _folders(self, manifest: Manifest) -> list[Folder]:
        return [
            self._part_folder(self.folder / load, part)
            for part, loads in manifest.loads.items()
            for load in loads
        ]

    def _part_folder[Load: Folder](self, load: Load, part: str) -> Load:
        partition, _, shard = part.partition("/")
        if self.spec.partition_by:
            load = load / f"{self.spec.partition_by}={partition}"
        return load / f"{SHARD_COLUMN}={shard}" if shard else load

    def _partition_of(self, part: str) -> Partition:
        if (value := part.partition("/")[0]) == NULL_PARTITION:
            return None
        is_date = self.spec.schema[self.spec.partition_by] == "date"
        return date.fromisoformat(value) if is_date else int(value)


def _format_partition_values(values: Iterable[Partition] | None) -> set[str] | None:
    if values is None:
        return None
    return {NULL_PARTITION if value is None else str(value) for value in values}


def _list_partition_values(folder: Folder) -> list[str]:
    return [name.partition("=")[2] for name in folder.names() if "=" in name]


def _merge_manifests(existing: Manifest, staged: Manifest) -> Manifest:
    """Return a manifest of the staged parts, appending each new load to the existing ones."""
    loads = {
        part: existing.loads.get(part, []) + new for part, new in staged.loads.items()
    }
    return existing.with_loads(loads)
