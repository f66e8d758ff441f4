"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from emberline.sources.filesystem import escape_glob
from emberline.sources.scratch import new_scratch_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` on any file system that Spark supports."""
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def clean_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(F.col(column).cast("string")), lit(""))


def row_key(*content_cols: Column) -> Column:
    """Build a document key from id and content hashes, since ids may be null or duplicated."""
    return struct(
        xxhash64("doc_id").alias("id"), xxhash64(*content_cols).alias("content")
    )


def pack_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with `working_cols`."""
    return df.select(
        struct("*").alias("row"),
        *(col.alias(name) for name, col in working_cols.items()),
    )


def struct_except(df: DataFrame, *excluded_cols: str) -> Column:
    """Return a struct of all columns except `excluded_cols`."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name not in excluded_cols
    )
    return struct(*(f"`{name}`" for name in escaped_names))


def unpack_with_results(df: DataFrame, *result_cols: str | Column) -> DataFrame:
    """Undo `pack_input_columns` and append `result_cols`, replacing same-named input columns."""
    df = df.select("row", *result_cols)
    new_cols = df.columns[1:]
    input_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *new_cols
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to the cluster's shared scratch directory and read it back.

    Unlike a checkpoint, this supports column pruning and frees the disk space used by shuffle
    files as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each write's shuffle files when the write completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 3 MB, unless the session already configures a size.

    Each task holds several off-heap copies of a batch, so the 64 MB default is costly. Batches
    slightly exceed the limit and their buffers grow by doubling, so a power-of-two limit would
    waste half of each buffer. The setting is not restored because results are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "3m")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions.

    Use this for small but compute-heavy rows, which adaptive query execution (AQE) would otherwise
    coalesce into a few partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
