"""Readers for raw JSON documents in a feed table or a folder with one document per file.

A path ending in `.parquet` is read as a table. In a folder, a document's ID is a hash of its path
and its timestamp is the file modification time, so repeated reads return the same rows.
An empty file, such as one left by a failed fetch, yields an empty body and a null timestamp.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberline.schema import ddl
from emberline.sources import layouts
from emberline.sources.tables import Layout

_FILE_ID = "xxhash64(path)"
_FILE_TIME = (
    "timestampadd(MICROSECOND, unix_micros(modified), TIMESTAMP_NTZ '1970-01-01')"
)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses from the hourly-series API."""
    return _read_documents(
        spark, path, layouts.RESPONSES, response_id=_FILE_ID, fetched_at=_FILE_TIME
    )


def read_search_exports(spark: SparkSession, path: str, log_kind: str) -> DataFrame:
    """Read saved log search result pages, tagging those read from a folder with `log_kind`."""
    if log_kind not in layouts.LOGS_BY_KIND:
        raise ValueError(
            f"log_kind must be one of {list(layouts.LOGS_BY_KIND)}, not {log_kind!r}"
        )
    return _read_documents(
        spark,
        path,
        layouts.SEARCH_EXPORTS,
        export_id=_FILE_ID,
        log_kind=f"'{log_kind}'",
        exported_at=_FILE_TIME,
    )


def read_daily_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read saved daily API pages. A file's `application_id` comes from its first record."""
    return _read_documents(
        spark,
        path,
        layouts.DAILY_PAGES,
        page_id=_FILE_ID,
        application_id="try_cast(get_json_object(value, '$[0].applicationId') AS decimal(19))",
        fetched_at=_FILE_TIME,
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition by the first column if the scan would leave at least half the cores idle.

    JSON compresses so well that a few file splits can take minutes to parse. Input with enough
    splits is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def _read_documents(
    spark: SparkSession, path: str, layout: Layout, **file_exprs: str
) -> DataFrame:
    path = str(path).rstrip("/")
    if path.endswith(".parquet"):
        return ensure_parallelism(spark.read.schema(ddl(layout.columns)).parquet(path))
    column_exprs = {"body": "value", **file_exprs}
    return _read_whole_files(spark, path).selectExpr(
        *(
            f"try_cast({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in layout.columns.items()
        )
    )


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file in a folder as one row of `path`, `modified` and `value`."""
    text_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    # Spark lists zero-byte files but returns no rows for them. This scan reads only metadata.
    non_empty_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    )
    normalize_path_expr = "regexp_replace({}, '^([a-z]+):///', '$1:/') AS path"
    empty_files_df = paths_df.selectExpr(
        normalize_path_expr.format("path"), "'' AS value"
    ).join(
        non_empty_df.selectExpr(normalize_path_expr.format("_metadata.file_path")),
        "path",
        "anti",
    )
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified",
        "value",
    ).unionByName(empty_files_df, allowMissingColumns=True)
