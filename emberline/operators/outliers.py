"""Outlier detection on hourly metrics using per-service z-scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, avg, col, greatest, when

from emberline.functions.measures import stable_stddev, safe_ratio
from emberline.functions.times import to_epoch_hour, has_timestamp
from emberline.operators.grouping import SERVICE_COLUMN, service_column
from emberline.operators.selection import filter_by_service
from emberline.operators.skew import join_summary, sorted_evenly

THRESHOLD_STD = 2.0


def anomalies(
    metrics: DataFrame,
    service_name: str | None = None,
    threshold_std: float = THRESHOLD_STD,
) -> DataFrame:
    """Return rows whose error rate or latency has an absolute z-score above `threshold_std`."""
    metric_columns = ("error_rate", "response_time")
    service_metrics = filter_by_service(metrics, service_name).select(
        service_column(),
        "timestamp",
        "error_rate",
        col("avg_response_time").alias("response_time"),
    )
    abs_zscores = {name: F.abs(f"{name}_zscore") for name in metric_columns}
    anomaly_types = (
        when(abs_zscores[name] > threshold_std, name) for name in metric_columns
    )
    return (
        _with_zscores(service_metrics, metric_columns)
        .where(greatest(*abs_zscores.values()) > threshold_std)
        .select(
            SERVICE_COLUMN,
            "timestamp",
            array_compact(array(*anomaly_types)).alias("anomaly_type"),
            "error_rate",
            abs_zscores["error_rate"].alias("error_rate_zscore"),
            "response_time",
            abs_zscores["response_time"].alias("response_time_zscore"),
        )
        .transform(sorted_evenly, [SERVICE_COLUMN, "timestamp"])
    )


def error_spikes(metrics: DataFrame, threshold_std: float = THRESHOLD_STD) -> DataFrame:
    """Return the peak error rate and z-score for each service and epoch `hour` with a spike."""
    error_rates = metrics.select(service_column(), "timestamp", "error_rate")
    return (
        _with_zscores(error_rates, ["error_rate"])
        .where((col("error_rate_zscore") > threshold_std) & has_timestamp())
        .groupBy(SERVICE_COLUMN, to_epoch_hour().alias("hour"))
        .agg(
            F.max("error_rate").alias("peak_error_rate"),
            F.max("error_rate_zscore").alias("peak_zscore"),
        )
    )


def _with_zscores(df: DataFrame, metric_columns: Sequence[str]) -> DataFrame:
    """Add a signed per-service z-score for each metric, using 0 when the variance is zero."""
    baselines = df.groupBy(SERVICE_COLUMN).agg(
        *(avg(name).alias(f"{name}_mean") for name in metric_columns),
        *(stable_stddev(name).alias(f"{name}_std") for name in metric_columns),
    )
    return join_summary(df, baselines, [SERVICE_COLUMN]).withColumns(
        {
            f"{name}_zscore": safe_ratio(
                col(name) - col(f"{name}_mean"), col(f"{name}_std")
            )
            for name in metric_columns
        }
    )
