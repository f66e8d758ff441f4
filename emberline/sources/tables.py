"""Versioned Parquet tables that jobs can update while reports read them.

Overwriting Parquet in place deletes the old files before the new ones are complete, and retrying
an append after a crash duplicates rows. Each change is therefore a regular Spark write to a new
folder, which is committed once Spark adds the `_SUCCESS` marker:

    transaction_metrics/write=00000007.append.load/year_month=202503/day=10/part-....parquet

Nothing is ever deleted. One job may append to a table while one other rewrites it (see `pinned`).
Every tenth write saves a `_SEEN` manifest of each committed write's live partitions, so opening a
table takes only a few directory listings regardless of the length of its history.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from emberline.schema import LAST_PARTITION, Columns, ddl
from emberline.session import default_settings
from emberline.sources import filesystem

WRITE_COLUMN = "write"

_SUCCESS, _SEEN = "_SUCCESS", "_SEEN"
_NOTE_EVERY = 10
_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "patch"
_IMPORTED = "import"
_UNPARTITIONED = ""


class Partitioning(NamedTuple):
    """A partition column, its type and the SQL expression that derives it from a row."""

    column: str
    kind: str
    expression: str


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and physical file layout.

    Rows with the same `cluster_by` values are written together; adaptive query execution splits
    clusters that are too large for one task. Each file is sorted by `sort_by`. `subpartitioning`
    splits each partition into subpartitions (e.g. `202503/10`) that are overwritten independently.
    """

    name: str
    columns: Columns
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    subpartitioning: Partitioning | None = None

    @property
    def levels(self) -> list[Partitioning]:
        """The partition levels within a write's folder, outermost first."""
        return [level for level in (self.partitioning, self.subpartitioning) if level]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        name = concat_ws(
            "/", *(F.expr(level.expression).cast("string") for level in self.levels)
        )
        return {row[0] for row in df.select(name).distinct().collect()}

    @property
    def stored_columns(self) -> Columns:
        """The table's columns, including the partition column."""
        if self.partitioning is None:
            return self.columns
        return {**self.columns, self.partitioning.column: self.partitioning.kind}


class Write(NamedTuple):
    """A single change to a table. Writes sort in sequence order."""

    sequence: str
    mode: str
    label: str

    @property
    def name(self) -> str:
        """The value of the `write` column in this write's rows."""
        return ".".join(self)


class Table:
    """A versioned Parquet table on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._pin: dict[Write, list[str]] | None = None
        self._import_sizes: dict[Write, Observation] = {}

    def pinned(self) -> "Table":
        """Return a snapshot of the table. Overwrites through it preserve concurrent appends."""
        snapshot = Table(self.spark, self.path, self.layout)
        snapshot._pin = self._completed()
        return snapshot

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_complete, self._attempts()))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self._no_rows(self.layout.columns), "create")

    def read(
        self, partitions: Collection | None = None, *, with_write: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally limited to `partitions` or with the `write` column."""
        live = self.live_writes()
        if partitions is not None:
            live = {
                value: live[value] for value in map(str, partitions) if value in live
            }
        columns = {**self.layout.stored_columns, WRITE_COLUMN: "string"}
        df = self._scan(live, columns) if live else self._no_rows(columns)
        return df if with_write else df.drop(WRITE_COLUMN)

    def count(self) -> int:
        """Return the row count, reusing the observed count if the table was just imported."""
        writes = self._attempts()
        if len(writes) == 1 and writes[0] in self._import_sizes:
            return self._import_sizes[writes[0]].get["rows"]
        return self.read().count()

    def append(self, df: DataFrame, label: str = "load") -> Write:
        """Append rows to the table."""
        return self._write(df, _APPEND, label)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append rows unless a write with this label is committed, making retries idempotent."""
        if not self.has_write(label):
            self.append(df, label)

    def replace(self, df: DataFrame, label: str = "load") -> Write:
        """Overwrite the whole table with `df`, which may be derived from this same table."""
        return self._write(df, _REPLACE, label)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, label: str = "load"
    ) -> Write:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`."""
        return self._write(df, _REPLACE_PARTITIONS, label, partitions)

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label was committed, even if later superseded."""
        return self._last_write(label) is not None

    def written_by(self, label: str) -> Column:
        """Return a predicate for rows from this label's latest write. Requires `with_write`."""
        write = self._last_write(label)
        return col(WRITE_COLUMN) == write.name if write else lit(False)

    def appends_in_a_row(self) -> int:
        """Count the appends started since the last overwrite, using one directory listing."""
        return sum(
            1 for _ in takewhile(lambda write: write.mode == _APPEND, self._attempts())
        )

    def live_writes(self) -> dict[str, list[Write]]:
        """Map each partition value, as a string, to the writes holding its rows, newest first."""
        return _get_live_writes(self._completed() if self._pin is None else self._pin)

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer use, oldest first, for retention cleanup.

        The root folder of each mode's latest write is never listed: a restarted stream checks for
        its last append, and an empty overwrite is still needed to mask older writes.
        """
        live = self.live_writes()
        folders = []
        modes_seen = set()
        for write in filter(self._is_complete, self._attempts()):
            partitions = self._partitions(write)
            stale = [
                partition
                for partition in partitions
                if write not in live.get(partition, ())
            ]
            if stale == partitions and write.mode in modes_seen:
                folders.append(self._folder(write))
            elif self.layout.partitioning:
                folders += [self._folder(write, partition) for partition in stale]
            modes_seen.add(write.mode)
        return folders[::-1]

    def _write(
        self, df: DataFrame, mode: str, label: str, to_truncate: Collection = ()
    ) -> Write:
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label holds only letters, digits and dashes, not {label!r}"
            )
        write = Write(self._next_sequence(), mode, label)
        for partition in to_truncate:
            filesystem.make_folder(self.spark, self._folder(write, str(partition)))

        layout = self.layout
        partition_by = [level.column for level in layout.levels]
        exprs = {
            name: f"CAST(`{name}` AS {data_type})"
            for name, data_type in layout.columns.items()
        }
        exprs |= {
            name: f"CAST({expr} AS {data_type})"
            for name, data_type, expr in layout.levels
        }
        df = df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))
        if layout.cluster_by:
            df = df.hint("rebalance", *layout.cluster_by)
        observation = Observation() if label == _IMPORTED else None
        if observation:
            # Observe after the shuffle so that retried tasks are counted only once.
            df = df.observe(observation, F.count("*").alias("rows"))
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_by, *layout.sort_by)
        with default_settings(df.sparkSession):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(self._folder(write), mode="append", partitionBy=partition_by)
        if observation:
            self._import_sizes[write] = observation
        if int(write.sequence.split("-")[-1]) % _NOTE_EVERY == 0:
            self._note_completed(f"{self._folder(write)}/{_SEEN}")
        return write

    def _completed(self) -> dict[Write, list[str]]:
        """Return the committed writes, newest first, each with at least its live partitions."""
        committed, manifest = {}, {}
        for write in self._attempts():
            if write.name in manifest:
                committed[write] = manifest[write.name]
            elif _SUCCESS in (
                markers := filesystem.glob_paths(self.spark, self._folder(write), "_S*")
            ):
                committed[write] = self._partitions(write)
                if _SEEN in markers and not manifest:
                    raw_json = filesystem.read_text(
                        self.spark, f"{self._folder(write)}/{_SEEN}"
                    )
                    manifest = json.loads(raw_json)
        return committed

    def _note_completed(self, manifest_path: str) -> None:
        """Write a manifest. It stays valid as writes are immutable and overwrites are permanent."""
        committed = self._completed()
        manifest = {write.name: [] for write in committed}
        for partition, writes in _get_live_writes(committed).items():
            for write in writes:
                manifest[write.name].append(partition)
        filesystem.write_text(self.spark, manifest_path, json.dumps(manifest))

    def _next_sequence(self) -> str:
        """Return the next sequence number. A snapshot at 7 gets `7-9`, sorting before append 8."""
        used_numbers = (
            int(write.sequence.split("-")[-1]) for write in self._attempts()
        )
        next_number = f"{max(used_numbers, default=0) + 1:08d}"
        if self._pin is None:
            return next_number
        return f"{next((write.sequence[:8] for write in self._pin), '0' * 8)}-{next_number}"

    def _attempts(self) -> list[Write]:
        """List all writes, including uncommitted ones, newest first."""
        names = filesystem.glob_paths(self.spark, self.path, f"{WRITE_COLUMN}=*")
        return sorted(
            (Write(*name.partition("=")[2].split(".")) for name in names), reverse=True
        )

    def _last_write(self, label: str) -> Write | None:
        matching_writes = (write for write in self._attempts() if write.label == label)
        return next(filter(self._is_complete, matching_writes), None)

    def _is_complete(self, write: Write) -> bool:
        return bool(filesystem.glob_paths(self.spark, self._folder(write), _SUCCESS))

    def _partitions(self, write: Write) -> list[str]:
        if self.layout.partitioning is None:
            return [_UNPARTITIONED]
        pattern = "/".join(f"{level.column}=*" for level in self.layout.levels)
        paths = filesystem.glob_paths(self.spark, self._folder(write), pattern)
        if not paths and filesystem.glob_paths(self.spark, self._folder(write), "*=*"):
            raise RuntimeError(f"{self._folder(write)} is not partitioned as {pattern}")
        return [
            "/".join(part.partition("=")[2] for part in path.split("/"))
            for path in paths
        ]

    def _folder(self, write: Write, partition: str = _UNPARTITIONED) -> str:
        levels = zip(
            self.layout.levels, filter(None, partition.split("/")), strict=False
        )
        partition_dirs = (f"/{level.column}={value}" for level, value in levels)
        return f"{self.path}/{WRITE_COLUMN}={write.name}{''.join(partition_dirs)}"

    def _scan(self, live: dict[str, list[Write]], columns: Columns) -> DataFrame:
        folders = (
            self._folder(write, value) for value in live for write in live[value]
        )
        reader = self.spark.read.schema(ddl(columns)).option("basePath", self.path)
        df = reader.parquet(*map(filesystem.escape_glob, folders)).selectExpr(*columns)
        if self.layout.partitioning is None:
            return df
        last_partition = max(live).split("/")[0]
        return df.withMetadata(
            self.layout.partitioning.column, {LAST_PARTITION: last_partition}
        )

    def _no_rows(self, columns: Columns) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


def _get_live_writes(committed: dict[Write, list[str]]) -> dict[str, list[Write]]:
    live: dict[str, list[Write]] = {}
    for write, partitions in committed.items():
        for partition in partitions:
            newer_writes = live.setdefault(partition, [])
            if not newer_writes or newer_writes[-1].mode == _APPEND:
                newer_writes.append(write)
        if write.mode == _REPLACE:
            break
    return live
