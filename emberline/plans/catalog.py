"""Query registry for the CLI and other callers that select a report by name at runtime."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function with the signature `(spark, data_dir, **options)` under its name."""
    QUERIES[function.__name__] = function
    return function


def run_query(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Run the named query, raising `ValueError` for an unknown name or option."""
    if name not in QUERIES:
        raise ValueError(
            f"Unknown report {name!r}. Known reports: {', '.join(sorted(QUERIES))}"
        )
    try:
        return QUERIES[name](spark, data_dir, **options)
    except TypeError as error:
        for option in options:
            if f"unexpected keyword argument {option!r}" in str(error):
                raise ValueError(f"The report {name} has no option {option}") from error
        raise
