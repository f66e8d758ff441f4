"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Reports are read-only and forward their keyword options to the corresponding operator. Dry runs
(`loads`, `streams`) run a job on a working copy of the folder and return its output.
"""

from emberline.plans import (
    access,
    errors,
    feeds,
    fleet,
    loads,
    models,
    quality,
    slo,
    streams,
    trends,
)
from emberline.plans.catalog import QUERIES, run_query

__all__ = [
    "QUERIES",
    "access",
    "errors",
    "feeds",
    "fleet",
    "loads",
    "models",
    "quality",
    "run_query",
    "slo",
    "streams",
    "trends",
]
