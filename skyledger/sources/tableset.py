"""Parquet tables with atomic multi-table commits.

Parquet has no cross-table transactions, but a batch must be visible in all tables or in none. Each
write therefore goes to a new directory, and a small version file, written last, lists the directories
that make up each table. Readers only follow version files, so they never see a partial commit::

    root/versions/000000000007.json
    root/<table>/<write>/day=2025-03-14/part-*.parquet

Only one writer may run at a time. It deletes superseded directories only if it wrote them itself;
those from earlier runs are reported by `TableSet.leftovers`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.columns import create_empty_df
from skyledger.functions.times import timestamp_lit, utc_day
from skyledger.session import small_splits
from skyledger.sources.files import Folder

# Sorts after every date, so the partition for rows without a valid date never expires.
UNDATED = "undated"
SMALL_PART_BYTES = 32 << 20
MAX_SMALL_PARTS = 32
_VERSIONS = "versions"


@dataclass(frozen=True)
class Table:
    """A table definition.

    `dated_by` names the timestamp column whose UTC day partitions the table; files are sorted by
    `clustered_by` and then by that timestamp. `fold` enables merge-on-read: each write holds one row
    per key, an update or a partial aggregate, and the function merges rows across writes. The cost of
    a change then scales with the rows it affects rather than with the table size.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    clustered_by: tuple[str, ...] = ()

    def day(self) -> Column:
        """Return the expression for a row's day partition."""
        day = utc_day(self.dated_by)
        return F.when(F.year(day).between(1, 9999), day.cast("string")).otherwise(
            UNDATED
        )

    def unexpired(self, df: DataFrame, cutoff: datetime | None) -> DataFrame:
        """Keep rows whose timestamp is null, or at or after `cutoff`."""
        if cutoff is None:
            return df
        timestamp = F.col(self.dated_by)
        return df.filter(timestamp.isNull() | (timestamp >= timestamp_lit(cutoff)))


class Part(NamedTuple):
    """One data directory of a table."""

    path: str
    day: str
    size: int


class Batch(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    query_id: str
    number: int


@dataclass(frozen=True)
class Change:
    """A pending change to one table, built by the methods of `Version` and applied on commit."""

    table: Table
    rows: DataFrame | None = None
    replaces: Sequence[Part] = ()
    cutoff: datetime | None = None
    counters: Mapping[str, int] = field(default_factory=dict)

    @property
    def sorts(self) -> bool:
        """Whether writing this change requires a sort."""
        return self.rows is not None and bool(
            self.table.dated_by or self.table.clustered_by
        )


def _to_utc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).date().isoformat()


@dataclass(frozen=True)
class Version:
    """A snapshot of all tables at one commit. Version 0 represents a root that does not exist yet."""

    spark: SparkSession
    root: Folder
    number: int = 0
    parts: dict[str, list[Part]] = field(default_factory=dict)
    cutoffs: dict[str, datetime] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self.batches.get(batch.query_id, -1) >= batch.number

    def days_since(self, table: Table, start: datetime) -> set[str]:
        """Return the existing day partitions that may contain rows at or after `start`."""
        return {
            part.day for part in self._parts(table) if part.day >= _to_utc_date(start)
        }

    def days_touched(self, table: Table, df: DataFrame) -> set[str]:
        """Return the existing day partitions affected by `df`. Collects at most one value per partition."""
        stored_days = sorted({part.day for part in self._parts(table)})
        if not stored_days:
            return set()
        days = df.select(table.day().alias("day")).filter(
            F.col("day").isin(stored_days)
        )
        return {row.day for row in days.distinct().collect()}

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given day partitions. A table that was never written is empty."""
        parts = self._parts(table, days)
        df = self._scan(table, parts)
        has_revisions = len(parts) > len({part.day for part in parts})
        return table.fold(df) if table.fold and has_revisions else df

    def append(self, table: Table, df: DataFrame) -> Change:
        """Append rows, compacting any day partition that has too many small parts or revisions."""
        parts_by_day: dict[str, list[Part]] = {}
        for part in self._parts(table):
            if table.fold or part.size < SMALL_PART_BYTES:
                parts_by_day.setdefault(part.day, []).append(part)
        to_compact = [
            part
            for parts in parts_by_day.values()
            if len(parts) >= MAX_SMALL_PARTS
            for part in parts
        ]
        if not to_compact:
            return Change(table, df)
        df = self._scan(table, to_compact).unionByName(df.to(table.schema))
        return Change(table, table.fold(df) if table.fold else df, to_compact)

    def replace(
        self, table: Table, df: DataFrame, days: Collection[str] | None = None
    ) -> Change:
        """Overwrite the table, or only the given day partitions, with `df`."""
        return Change(table, df, self._parts(table, days))

    def expire(self, table: Table, cutoff: datetime) -> Change:
        """Expire rows before `cutoff` without rewriting any files.

        Earlier partitions are dropped; expired rows in the cutoff's own partition are filtered on read.
        """
        return Change(table, cutoff=cutoff)

    def purge(
        self, table: Table, cutoff: datetime, removable_paths: Collection[str]
    ) -> Change:
        """Like `expire`, but also rewrite any of `removable_paths` that may still contain expired rows.

        Rewriting a directory that cannot be deleted would only duplicate its unexpired rows on disk.
        """
        parts = [
            part
            for part in self._parts(table, {_to_utc_date(cutoff), UNDATED})
            if part.path in removable_paths
        ]
        return Change(table, self._scan(table, parts) if parts else None, parts, cutoff)

    def note(self, table: Table, **counters: int) -> Change:
        """Record counters for the next writer of `table` to resume from, such as the last assigned id."""
        return Change(table, counters=counters)

    def _parts(self, table: Table, days: Collection[str] | None = None) -> list[Part]:
        return [
            part
            for part in self.parts.get(table.name, [])
            if days is None or part.day in days
        ]

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.schema)
        df = self.spark.read.schema(table.schema).parquet(
            *[self.root / p.path for p in parts]
        )
        return table.unexpired(df, self.cutoffs.get(table.name))


class TableSet:
    """The versioned tables under one root directory.

    Superseded directories are retained for `keep_versions` more commits so that active readers can finish.
    `after_write` is called with a table's name once its files are written, before the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keep_versions: int = 20,
        after_write: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._keep_versions = keep_versions
        self._after_write = after_write
        self._own: set[str] = set()
        self._superseded_in: dict[str, int] = {}

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream that writes to these tables."""
        return self.root / f"checkpoints/{stream_name}"

    def latest(self) -> Version:
        """Return the latest committed version without creating any files or directories."""
        version_files = self.root.list(_VERSIONS)
        if not version_files:
            return Version(self.spark, self.root)
        manifest = json.loads(self.root.read_text(f"{_VERSIONS}/{version_files[-1]}"))
        return Version(
            self.spark,
            self.root,
            manifest["number"],
            {
                name: [Part(*part) for part in parts]
                for name, parts in manifest["parts"].items()
            },
            {
                name: datetime.fromisoformat(text)
                for name, text in manifest["cutoffs"].items()
            },
            manifest["batches"],
            {
                name: StructType.fromJson(fields)
                for name, fields in manifest["schemas"].items()
            },
            manifest.get("counters", {}),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table at the latest version."""
        return self.latest().read(table)

    def commit(
        self,
        base: Version,
        changes: Sequence[Change],
        batch: Batch | None = None,
        then: Callable[[Version], Sequence[Change]] | None = None,
    ) -> Version:
        """Atomically apply `changes` to `base`, which must be the latest version.

        `then` is called with the staged version before it is visible to readers. It returns changes
        to other tables, which are included in the same commit.
        """
        version = self._draft(base, base.number + 1, changes, batch)
        if then:
            try:
                version = self._draft(version, version.number, then(version), batch)
            except Exception:
                for write_dir in _get_write_dirs(version) - _get_write_dirs(base):
                    self.root.remove(write_dir)
                raise
        self._publish(version)

        superseded = (
            _get_referenced_paths(base) - _get_referenced_paths(version)
        ) & self._own
        self._superseded_in |= dict.fromkeys(superseded, version.number)
        self._own |= _get_referenced_paths(version) - _get_referenced_paths(base)
        cutoff_version = version.number - self._keep_versions
        self._remove(
            [
                path
                for path, number in self._superseded_in.items()
                if number <= cutoff_version
            ]
        )
        return version

    def vacuum(self) -> None:
        """Delete the superseded directories this instance wrote, without waiting for readers."""
        self._remove(list(self._superseded_in))

    def leftovers(self) -> list[str]:
        """List data directories not referenced by the latest version. Call only while no writer is running."""
        version = self.latest()
        referenced = _get_referenced_paths(version)
        unreferenced = []
        for table in version.parts:
            for write_dir in (f"{table}/{name}" for name in self.root.list(table)):
                partition_dirs = [
                    f"{write_dir}/{name}"
                    for name in self.root.list(write_dir)
                    if "=" in name
                ]
                unreferenced += [
                    path
                    for path in partition_dirs or [write_dir]
                    if path not in referenced
                ]
        return [self.root / path for path in unreferenced]

    def _draft(
        self, base: Version, number: int, changes: Sequence[Change], batch: Batch | None
    ) -> Version:
        """Write the files for `changes` on top of `base` and return the staged version without publishing it."""
        cutoffs = base.cutoffs | {c.table.name: c.cutoff for c in changes if c.cutoff}
        parts = dict(base.parts)
        for change, new_parts in zip(
            changes, self._write_all(number, changes, cutoffs, batch)
        ):
            name, replaced_parts = change.table.name, set(change.replaces)
            first_day = _to_utc_date(cutoffs[name]) if name in cutoffs else ""
            retained_parts = [
                p
                for p in parts.get(name, [])
                if p not in replaced_parts and p.day >= first_day
            ]
            parts[name] = retained_parts + new_parts
        batches = base.batches | ({batch.query_id: batch.number} if batch else {})
        schemas = base.schemas | {
            change.table.name: change.table.schema for change in changes
        }
        counters = base.counters | {
            name: n for change in changes for name, n in change.counters.items()
        }
        return Version(
            self.spark, self.root, number, parts, cutoffs, batches, schemas, counters
        )

    def _write_all(
        self,
        number: int,
        changes: Sequence[Change],
        cutoffs: dict[str, datetime],
        batch: Batch | None,
    ) -> list[list[Part]]:
        """Run the writes as concurrent Spark jobs, deleting all their output if any fails.

        Writes that sort run last, with small input splits; the others keep large splits, which reduce
        shuffle for aggregations. A micro-batch is already split, so all its writes run together.
        """
        changes_by_dir = {
            f"{change.table.name}/{number:012d}-{uuid4().hex}": change
            for change in changes
        }
        deferred_dirs = [
            write_dir
            for write_dir, change in changes_by_dir.items()
            if change.sorts and batch is None
        ]

        def write_change(write_dir: str) -> list[Part]:
            change = changes_by_dir[write_dir]
            return self._write(change, write_dir, cutoffs.get(change.table.name))

        def write_concurrently(paths: list[str]) -> dict[str, list[Part]]:
            with ThreadPoolExecutor() as pool:
                futures = [
                    pool.submit(
                        inheritable_thread_target(self.spark)(write_change), path
                    )
                    for path in paths
                ]
            return {path: future.result() for path, future in zip(paths, futures)}

        try:
            parts = write_concurrently(
                [
                    write_dir
                    for write_dir in changes_by_dir
                    if write_dir not in deferred_dirs
                ]
            )
            if deferred_dirs:
                with small_splits(self.spark):
                    parts |= write_concurrently(deferred_dirs)
            return [parts[write_dir] for write_dir in changes_by_dir]
        except Exception:
            for write_dir in changes_by_dir:
                self.root.remove(write_dir)
            raise

    def _write(
        self, change: Change, write_dir: str, cutoff: datetime | None
    ) -> list[Part]:
        if change.rows is None:
            return []
        table = change.table
        df = table.unexpired(change.rows.to(table.schema), cutoff)
        if table.dated_by:
            sort_cols = ("day", *table.clustered_by, table.dated_by)
            sorted_df = df.withColumn("day", table.day()).sortWithinPartitions(
                *sort_cols
            )
            sorted_df.write.partitionBy("day").parquet(self.root / write_dir)
            day_by_path = {
                f"{write_dir}/{name}": name.removeprefix("day=")
                for name in self.root.list(write_dir)
            }
        else:
            df = (
                df.sortWithinPartitions(*table.clustered_by)
                if table.clustered_by
                else df
            )
            df.write.parquet(self.root / write_dir)
            day_by_path = {write_dir: UNDATED}
        if not day_by_path:
            self.root.remove(write_dir)
        if self._after_write:
            self._after_write(table.name)
        return [
            Part(path, day, self.root.size(path)) for path, day in day_by_path.items()
        ]

    def _publish(self, version: Version) -> None:
        if self.latest().number != version.number - 1:
            raise RuntimeError(f"Another writer has committed to {self.root.path}")
        manifest = {
            "number": version.number,
            "parts": version.parts,
            "cutoffs": {
                name: cutoff.isoformat() for name, cutoff in version.cutoffs.items()
            },
            "batches": version.batches,
            "schemas": {
                name: schema.jsonValue() for name, schema in version.schemas.items()
            },
            "counters": version.counters,
        }
        self.root.make(_VERSIONS)
        self.root.publish_text(_version_file_path(version), json.dumps(manifest))

    def _remove(self, paths: Iterable[str]) -> None:
        for path in paths:
            self.root.remove(path)
            self._own.discard(path)
            del self._superseded_in[path]
            write_dir, is_partition, _ = path.partition("/day=")
            if is_partition and not self.root.list(write_dir):
                self.root.remove(write_dir)


def _version_file_path(version: Version) -> str:
    return f"{_VERSIONS}/{version.number:012d}.json"


def _get_write_dirs(version: Version) -> set[str]:
    """Return the write directories that contain a version's parts."""
    return {
        part.path.partition("/day=")[0]
        for parts in version.parts.values()
        for part in parts
    }


def _get_referenced_paths(version: Version) -> set[str]:
    """Return the paths of a version's data directories and its version file."""
    data_dirs = {part.path for parts in version.parts.values() for part in parts}
    return data_dirs | {_version_file_path(version)}
