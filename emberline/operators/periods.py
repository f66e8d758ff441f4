"""Period-over-period comparison in a single scan."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from emberline.functions.measures import named_exprs
from emberline.functions.times import timestamp_literal_sql
from emberline.operators.selection import between


@dataclass(frozen=True)
class ComparisonPeriods:
    """The recent period `[end - length, end]` and the baseline `[end - 2 * length, end - length)`.

    `recent` and `baseline` mask a column for conditional aggregation, so a single aggregate over
    `rows` covers both periods without a join.
    """

    end: datetime
    length: timedelta
    time_column: str = "timestamp"

    @property
    def start(self) -> datetime:
        """The start of the baseline period."""
        return self.end - 2 * self.length

    @cached_property
    def is_recent(self) -> Column:
        """Whether a row falls after the baseline period."""
        return expr(self._is_recent)

    @property
    def _is_recent(self) -> str:
        return f"{self.time_column} >= {timestamp_literal_sql(self.end - self.length)}"

    def rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows in either period."""
        return between(df, self.start, self.end, self.time_column)

    def recent(self, column: str) -> Column:
        """Return the column's value for recent rows and null otherwise."""
        return when(self.is_recent, col(column))

    def baseline(self, column: str) -> Column:
        """Return the column's value for baseline rows and null otherwise."""
        return when(~self.is_recent, col(column))

    def means(self, prefix: str, column: str) -> list[Column]:
        """Build the column's per-period mean aggregates, `<prefix>_recent` and `<prefix>_baseline`."""
        predicates = {
            f"{prefix}_recent": self._is_recent,
            f"{prefix}_baseline": f"NOT {self._is_recent}",
        }
        return named_exprs(
            **{
                alias: f"avg(if({predicate}, {column}, NULL))"
                for alias, predicate in predicates.items()
            }
        )

    def presence(self) -> list[Column]:
        """Build aggregates `in_recent` and `in_baseline`, true if a group has rows in that period."""
        is_recent_sql = self._is_recent
        return named_exprs(
            in_recent=f"bool_or({is_recent_sql})",
            in_baseline=f"bool_or(NOT {is_recent_sql})",
        )
