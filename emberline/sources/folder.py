"""Access to a folder of tables on any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.schema import ddl
from emberline.sources import filesystem, layouts, scratch
from emberline.sources.documents import ensure_parallelism
from emberline.sources.tables import Layout, Table

# Maximum input size per micro-batch, in compressed bytes.
MAX_BYTES_PER_TRIGGER = 16 * 1024**3


class DataFolder:
    """Resolves tables by name: `<name>/` if a job has written it, otherwise plain `<name>.parquet`.

    If `base` is set, reads of tables that have not been written here fall back to that folder,
    which is never modified.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFolder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.base = base

    def working_copy(self, prefix: str) -> DataFolder:
        """Return a copy-on-write overlay of this folder in the cluster's shared scratch space."""
        return DataFolder(
            self.spark, scratch.new_scratch_path(self.spark, prefix), base=self
        )

    def table(self, layout: Layout) -> Table:
        """Return the stored table that jobs write to."""
        return Table(self.spark, f"{self.path}/{layout.name}", layout)

    def holds(self, layout: Layout) -> bool:
        """Return whether `read` would find the table."""
        if self.table(layout).exists():
            return True
        if self.base:
            return self.base.holds(layout)
        return bool(
            filesystem.glob_paths(self.spark, self.path, f"{layout.name}.parquet")
        )

    def read(self, layout: Layout) -> DataFrame:
        """Read the table's current rows using its declared schema."""
        table = self.table(layout)
        if table.exists():
            return table.read()
        if self.base:
            return self.base.read(layout)
        return self.spark.read.schema(ddl(layout.columns)).parquet(
            self._plain_path(layout)
        )

    def read_as_found(self, layout: Layout) -> DataFrame:
        """Like `read`, but use a plain Parquet table's actual schema, for schema validation."""
        if self.table(layout).exists():
            return self.read(layout)
        if self.base:
            return self.base.read_as_found(layout)
        return self.spark.read.parquet(self._plain_path(layout))

    def read_feed(self, layout: Layout) -> DataFrame:
        """Read a table of JSON documents with enough partitions to parse them in parallel."""
        return ensure_parallelism(self.read(layout))

    def read_stream(self, layout: Layout) -> DataFrame:
        """Stream the existing and newly added files of a plain Parquet table."""
        if not filesystem.glob_paths(self.spark, self.path, f"{layout.name}.parquet"):
            raise ValueError(f"{self.path} holds no {layout.name}.parquet")
        # A glob pattern lets the stream source accept a single file as well as a folder.
        pattern = f"{filesystem.escape_glob(self.path)}/{{{layout.name}.parquet}}"
        return stream_files(self.spark, pattern, layout)

    def ensure(self, layout: Layout) -> Table:
        """Get or create the stored table, seeding a new one with any rows that `read` finds."""
        table = self.table(layout)
        if not table.exists() and self.holds(layout):
            table.append(self.read(layout), "import")
        table.create()
        return table

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this folder."""
        return f"{self.path}/checkpoints/{stream_name}"

    def _plain_path(self, layout: Layout) -> str:
        return filesystem.escape_glob(f"{self.path}/{layout.name}.parquet")


def stream_files(
    spark: SparkSession, path: str, layout: Layout, **options
) -> DataFrame:
    """Stream Parquet files, with a default micro-batch size limit unless `options` sets one."""
    if not {"maxbytespertrigger", "maxfilespertrigger"} & set(map(str.lower, options)):
        options["maxBytesPerTrigger"] = MAX_BYTES_PER_TRIGGER
    return spark.readStream.schema(ddl(layout.columns)).options(**options).parquet(path)


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly metrics table from a data folder."""
    return DataFolder(spark, data_dir).read(layouts.METRICS)
