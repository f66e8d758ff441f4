"""Reports from models that are trained on the hourly table each time they run."""

from pyspark.sql import DataFrame, SparkSession

from emberline.models import issues, traffic_clusters
from emberline.models.traffic_forecast import forecast_quality, forecast_traffic
from emberline.plans.catalog import query
from emberline.sources.folder import read_metrics
from emberline.sources.scratch import checkpoint_rows


@query
def learned_issue_prediction(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict each service's breach probability for the latest day, training on earlier days.

    Logs evaluation metrics for the held-out day.
    """
    predictions = issues.predict_issues(read_metrics(spark, data_dir), **options)
    issues.evaluate_predictions(predictions)
    return predictions


@query
def traffic_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast each series' hourly requests for the latest day, training on earlier days.

    Logs the error on the held-out day for both the model and a baseline that predicts the mean.
    """
    forecast = checkpoint_rows(
        forecast_traffic(read_metrics(spark, data_dir), **options)
    )
    forecast_quality(forecast)
    return forecast.drop("baseline_requests")


@query
def traffic_profile_clusters(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Cluster services by their daily traffic profile."""
    return traffic_clusters.traffic_profile_clusters(
        read_metrics(spark, data_dir), **options
    )
