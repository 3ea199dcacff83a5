"""Parquet tables that are published atomically as numbered versions.

Each version is a new folder whose manifest is written last. Readers see only versions with a
manifest, so partial writes from a failed job are never visible, and nothing is ever overwritten.
A long-running writer can expire the versions that it published.
"""

import copy
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.session import run_concurrently
from reelkin.sources.filesystem import Folder

PARTS_PER_MERGE = 16

_VERSION_DIGITS = 10
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_MANIFEST = "manifest.json"
_PINNED = "_pinned"
_HAS_GAPS = "_expired"
# Matches the manifest files that mark versions as committed.
MANIFEST_GLOB = f"{_VERSION_GLOB}/{_MANIFEST}"


class VersionNotFoundError(LookupError):
    """The store has no committed version, or the requested version is unavailable."""


class Version:
    """A consistent snapshot of tables, with writer-supplied metadata in ``notes``."""

    def __init__(self, store: "Store", number: int, manifest: dict):
        self.store = store
        self.number = number
        self.manifest = manifest
        self.notes: dict = manifest["notes"]
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self._read(name, self._tables[name]["parts"])

    def parts(self) -> set[str]:
        """Return the data folders this version references, including those of earlier versions."""
        return {part for table in self._tables.values() for part in table["parts"]}

    def builds_on(self, folder_name: Column) -> Column:
        """Return a predicate that matches the folders of this version and its ancestors."""
        skipped_folders = [_folder_name(number) for number in self.manifest["skipped"]]
        bounds = map(_folder_name, (self.manifest["first"], self.number))
        return folder_name.between(*bounds) & ~folder_name.isin(skipped_folders)

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        reader = self.store.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return reader.parquet(*(f"{self.store.root}/{part}" for part in parts))


class Draft(Version):
    """An uncommitted version, visible only to its writer."""

    _may_expire = True

    def location(self, label: str) -> str:
        """Return a path for files the manifest does not track, and exempt the draft from expiry."""
        self._may_expire = False
        return f"{self.store.root}/{_folder_name(self.number)}/{label}"

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace a table's contents with ``rows``."""
        self._write(name, rows, kept=[], appends=0)

    def append(
        self,
        name: str,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a table. For upserts, pass the ``merge`` readers use to resolve keys.

        Every 16th append is compacted with the previous 15, every 256th with the previous 255, and
        so on. This keeps the part count and write amplification low for long-running streams.
        """
        table = self._tables.get(name, {"parts": [], "appends": 0})
        kept = table["parts"]
        appends = table["appends"] + 1
        if num_to_merge := _count_parts_to_merge(appends):
            rows = self._read(name, kept[-num_to_merge:]).unionByName(rows)
            kept = kept[:-num_to_merge]
            rows = merge(rows) if merge else rows
        self._write(name, rows, kept, appends)

    def commit(self, **notes) -> Version:
        """Make the version visible to readers."""
        self.notes.update(notes)
        self.store.folder.write_text(
            _manifest_name(self.number), json.dumps(self.manifest)
        )
        if self._may_expire:
            self.store._published.add(self.number)
        return Version(self.store, self.number, self.manifest)

    def _write(self, name: str, rows: DataFrame, kept: list[str], appends: int) -> None:
        parts = [*kept, f"{_folder_name(self.number)}/{name}"]
        rows.write.parquet(f"{self.store.root}/{parts[-1]}")
        self._tables[name] = {
            "parts": parts,
            "appends": appends,
            "schema": rows.schema.jsonValue(),
        }


class Store:
    """Versioned tables under one root folder. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.uri
        self._last_seen = self._last_listed()
        self._published: set[int] = set()

    def latest(self) -> Version | None:
        """Return the latest committed version, if there is one."""
        candidates = range(self._last_begun(), 0, -1)
        committed = (
            number
            for number in candidates
            if self.folder.exists(_manifest_name(number))
        )
        return next(map(self._open, committed), None)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Raise if missing or uncommitted."""
        if number is None:
            latest = self.latest()
            if latest is None:
                raise VersionNotFoundError(
                    f"No complete version is stored in {self.root}."
                )
            return latest
        if not self.folder.exists(_manifest_name(number)):
            reason = "is missing, unfinished or expired"
            raise VersionNotFoundError(f"Version {number} in {self.root} {reason}.")
        return self._open(number)

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest version."""
        return self.version().table(name)

    def begin(self, base: Version | None = None) -> Draft:
        """Start the next version, either empty or inheriting the tables and notes of ``base``."""
        number = self._last_begun() + 1
        while not self.folder.claim(f"{_folder_name(number)}/_started"):
            number += 1
        if base is None:
            return Draft(
                self,
                number,
                {"tables": {}, "notes": {}, "first": number, "skipped": []},
            )
        manifest = copy.deepcopy(base.manifest)
        manifest["skipped"] += range(base.number + 1, number)
        return Draft(self, number, manifest)

    def publish(self, tables: dict[str, DataFrame], **notes) -> Version:
        """Publish a version that contains exactly ``tables``."""
        draft = self.begin()
        run_concurrently(
            self.spark, *(partial(draft.replace, *table) for table in tables.items())
        )
        return draft.commit(**notes)

    def pin(self, number: int) -> None:
        """Exempt a committed version from expiry."""
        self.folder.claim(f"{_folder_name(self.version(number).number)}/{_PINNED}")

    def expire(self, keep: int = 1) -> None:
        """Delete versions published by this instance, except pinned ones and the latest ``keep``.

        Drafts, versions from other runs and parts referenced by a remaining version are retained.
        Manifests are deleted first, so readers never open a partially deleted version. If expiry
        fails, retrying completes the cleanup.
        """
        if keep < 1:
            raise ValueError("The newest version has to be kept.")
        if not self._published:
            return
        version_numbers = (int(name[1:]) for name in self.folder.names(_VERSION_GLOB))
        recent = [
            number for number in version_numbers if number >= min(self._published)
        ]
        committed = [
            number for number in recent if self.folder.exists(_manifest_name(number))
        ]
        pinned = (
            n for n in committed if self.folder.exists(f"{_folder_name(n)}/{_PINNED}")
        )
        expired = self._published.difference(pinned, committed[-keep:])
        live_parts = {
            part
            for n in committed
            if n not in expired
            for part in self._open(n).parts()
        }
        for number in sorted(expired):
            self.folder.claim(_HAS_GAPS)
            self.folder.remove(_manifest_name(number))
        for number in sorted(expired):
            self._remove_unless(live_parts, number)

    def stored_bytes(self, number: int) -> int:
        """Return the size of a version's folder in bytes."""
        return self.folder.size(_folder_name(number))

    def _remove_unless(self, live_parts: set[str], number: int) -> None:
        folder = _folder_name(number)
        entries = {f"{folder}/{name}" for name in self.folder.names(f"{folder}/*")}
        if entries & live_parts:
            for entry in entries - live_parts:
                self.folder.remove(entry)
        else:
            self.folder.remove(folder)
            self._published.remove(number)

    def _last_listed(self) -> int:
        latest_folder = self.folder.last_name(_VERSION_GLOB)
        return int(latest_folder[1:]) if latest_folder else 0

    def _last_begun(self) -> int:
        """Return the highest started version. A listing is needed only once expiry leaves gaps."""
        if self.folder.exists(_HAS_GAPS):
            self._last_seen = self._last_listed()
        while self.folder.exists(_folder_name(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _open(self, number: int) -> Version:
        return Version(
            self, number, json.loads(self.folder.read_text(_manifest_name(number)))
        )


def _count_parts_to_merge(appends: int) -> int:
    parts = 0
    while appends % PARTS_PER_MERGE == 0:
        appends = appends // PARTS_PER_MERGE
        parts = parts + PARTS_PER_MERGE - 1
    return parts


def _folder_name(number: int) -> str:
    return f"v{number:0{_VERSION_DIGITS}d}"


def _manifest_name(number: int) -> str:
    return f"{_folder_name(number)}/{_MANIFEST}"
