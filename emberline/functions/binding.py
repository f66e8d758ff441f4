"""Helpers that avoid re-evaluating expensive expressions.

A Column is an unevaluated expression: referencing it twice evaluates it twice, and the optimizer
inlines it into every predicate that it pushes down.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), body)[0]


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns so that a `select` of them blocks predicate pushdown.

    The columns are emitted by a generator that yields exactly one row per input row.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
