"""Helpers that collect Spark scan and shuffle metrics for performance assertions."""

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from emberline.sources.tables import Table


def track_scanned_rows(spark, monkeypatch) -> Accumulator:
    """Patch `Table._scan` and return an accumulator that counts scanned rows, including rescans."""
    scanned_rows = spark.sparkContext.accumulator(0)
    original_scan = Table._scan
    count_row = udf(lambda: scanned_rows.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        Table, "_scan", lambda *args: original_scan(*args).where(count_row())
    )
    return scanned_rows


def rows_per_shuffle(report: DataFrame) -> list[int]:
    """Execute the report and return the number of rows written by each shuffle in its plan."""

    def iter_shuffle_row_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_row_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    report.collect()
    return list(iter_shuffle_row_counts(report._jdf.queryExecution().executedPlan()))
