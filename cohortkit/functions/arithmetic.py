"""Expressions for summing across rows and columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.names import quote_identifier


def is_set(flag_column: str) -> Column:
    """Return whether a 0/1 flag column equals 1. Null and all other values evaluate to false."""
    return F.col(flag_column).eqNullSafe(1)


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 instead of null if there are no values."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, column)), F.lit(0)
    )


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return the weighted sum of `columns` plus `offset`, as a double."""
    terms = [
        f"{float(weight)!r}D * {quote_identifier(name)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return F.expr(" + ".join([f"{float(offset)!r}D", *terms]))
