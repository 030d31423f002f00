"""Aggregate expressions with explicit missing-value rules.

All of them are plain Spark aggregates, so they work in ``groupBy().agg()``
with map-side partial aggregation, and over windows where a stage needs the
group value on every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotshift.functions.columns import as_col


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL when any input is NULL."""
    c = as_col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def present_sum(c: Column | str) -> Column:
    """Sum of the non-NULL inputs; 0 when none is left."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0))


def count_levels(c: Column | str) -> Column:
    """Exact number of distinct values, NULL counting as one value."""
    return F.count_distinct(F.struct(as_col(c)))


def any_match(pred: Column) -> Column:
    """At least one row satisfies ``pred``; never NULL."""
    return F.count_if(F.coalesce(pred, F.lit(False))) > 0


def any_strict(subset: Column, test: Column) -> Column:
    """"Some row of the subset passes ``test``", NULL when the test is NULL on
    any row of the subset, FALSE for an empty subset."""
    subset = F.coalesce(subset, F.lit(False))
    return F.when(F.count_if(subset & test.isNull()) == 0, F.count_if(subset & F.coalesce(test, F.lit(False))) > 0)


def median_where(pred: Column, c: Column | str) -> Column:
    """Exact median of ``c`` over rows where ``pred`` holds, NULLs ignored; the
    mean of the middle two for an even count; NULL when nothing is left."""
    return F.median(F.when(pred, as_col(c)))


def value_at_first(c: Column | str, pred: Column, position: Column) -> Column:
    """Value of ``c`` (even NULL) on the matching row with the smallest position."""
    return F.min_by(as_col(c), F.when(pred, position))


def value_at_last(c: Column | str, pred: Column, position: Column) -> Column:
    """Value of ``c`` (even NULL) on the matching row with the largest position."""
    return F.max_by(as_col(c), F.when(pred, position))
