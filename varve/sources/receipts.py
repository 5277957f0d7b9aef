"""Table manifests: small JSON files that record which loads currently make up a table."""

from __future__ import annotations

import json
from collections.abc import Container, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from varve.sources.folders import Folder

Metadata = Mapping[str, Any]


@dataclass(frozen=True)
class Manifest:
    """One version of a table, identified by ``number``.

    ``loads`` maps each part to its load names, and ``buckets`` maps each bucketed load to its
    bucket count. A part is a partition, or ``<partition>/<shard>`` if the table has ``shards``.
    """

    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)
    notes: Metadata = field(default_factory=dict)
    shards: int = 0

    def loads_in_use(self) -> set[str]:
        """Return the names of the loads referenced by any part."""
        return {load for loads in self.loads.values() for load in loads}

    def only(
        self, partitions: Container[str] | None, shards: Container[str] | None = None
    ) -> Manifest:
        """Filter the manifest to the given partitions and shards. None selects all."""

        def is_selected(part: str) -> bool:
            filters = zip(part.partition("/")[::2], (partitions, shards))
            return all(allowed is None or name in allowed for name, allowed in filters)

        return self.with_loads(
            {part: self.loads[part] for part in filter(is_selected, self.loads)}
        )

    def with_loads(self, loads: dict[str, list[str]]) -> Manifest:
        """Return a copy with the given loads, dropping bucket counts for unreferenced loads."""
        referenced_loads = Manifest(loads=loads).loads_in_use()
        buckets = {
            load: count
            for load, count in self.buckets.items()
            if load in referenced_loads
        }
        return replace(self, loads=loads, buckets=buckets)

    def followed_by(
        self,
        loads: dict[str, list[str]],
        buckets: dict[str, int],
        metadata: Metadata | None,
    ) -> Manifest:
        """Return the next version, replacing the loads and merging bucket counts and metadata."""
        merged_fields = {
            "buckets": self.buckets | buckets,
            "notes": {**self.notes, **(metadata or {})},
        }
        return replace(self, number=self.number + 1, **merged_fields).with_loads(loads)


class ManifestLog:
    """A table's versioned manifests. The latest one defines the current table state."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_seen = 0

    def latest(self) -> Manifest:
        """Read the latest manifest, skipping the listing if the last seen version is current."""
        version = self._last_seen
        if not self._exists(version) or self._exists(version + 1):
            stems = (name.removesuffix(".json") for name in self._folder.names())
            version = self._last_seen = max(
                map(int, filter(str.isdigit, stems)), default=0
            )
        if version == 0:
            return Manifest()
        return Manifest(
            **json.loads(self._folder.read_text(_manifest_file_name(version)))
        )

    def publish(self, manifest: Manifest) -> None:
        """Commit a manifest, failing if another writer has already committed the same version."""
        manifest_json = json.dumps(asdict(manifest), indent=1, sort_keys=True)
        self._folder.write_new_file(
            _manifest_file_name(manifest.number), manifest_json.encode()
        )
        self._last_seen = manifest.number

    def _exists(self, version: int) -> bool:
        return (self._folder / _manifest_file_name(version)).exists()


def _manifest_file_name(version: int) -> str:
    return f"{version:06d}.json"
