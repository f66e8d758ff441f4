"""Export reports as JSON Lines for downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampNTZType

from emberline.functions.times import to_iso_text


def export_json(report: DataFrame, path: str) -> None:
    """Write one JSON object per row to a new folder, with ISO timestamps and explicit nulls.

    Tasks write in parallel; reading the part files in name order preserves the report's sort order.
    """
    _format_for_export(report).write.json(
        str(path), mode="errorifexists", ignoreNullFields=False
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export using the report's schema, with string timestamps and the raw `json_line`."""
    empty_df = spark.range(0).select(inline(array(lit(None).cast(schema))))
    parsed = from_json("value", _format_for_export(empty_df).schema)
    return spark.read.text(str(path)).select(
        inline(array(parsed)), col("value").alias("json_line")
    )


def _format_for_export(report: DataFrame) -> DataFrame:
    # Reference columns by position, since a query can produce arbitrary column names.
    renamed_df = report.toDF(
        *(f"column_{index}" for index in range(len(report.columns)))
    )
    columns = (
        _format_timestamps(col(field.name), field.dataType)
        for field in renamed_df.schema
    )
    return renamed_df.select(*columns).toDF(*report.columns)


def _format_timestamps(value: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampNTZType():
            return to_iso_text(value)
        case ArrayType():
            return transform(
                value,
                lambda element: _format_timestamps(element, data_type.elementType),
            )
        case MapType():
            return transform_values(
                value,
                lambda _, map_value: _format_timestamps(map_value, data_type.valueType),
            )
        case StructType():
            fields = (
                _format_timestamps(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return when(value.isNotNull(), struct(*fields))
    return value
