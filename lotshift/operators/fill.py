"""Filling bad values from a key's newest valid row.

The donor of a key is its first row in ``NEWEST`` order among rows that pass
a validity test.  It may be later than the row it repairs, so this is not an
as-of join.  One donor row supplies all filled columns.

Donors are found with one partial aggregation per key (``max_by`` over the
row's position), which combines map-side and so tolerates a key that holds a
large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotshift.operators.ordering import NEWEST, Order, position


def donor_row(valid: Column, columns: Sequence[str], prefix: str = "donor_", order: Order = NEWEST) -> Column:
    """Aggregate: a struct of ``prefix + column`` for each column, taken from the
    first valid row in ``order``; NULL if no row is valid."""
    values = F.struct(*[F.col(c).alias(prefix + c) for c in columns])
    # The first row in `order` is the smallest position.
    return F.min_by(values, F.when(valid, position(order)))


def area_donor() -> Column:
    """The newest row with building area above 0: its building, residential and
    office area and year."""
    return donor_row(F.col("bldg_area") > 0, ["bldg_area", "res_area", "office_area", "year"])


def coordinate_donor() -> Column:
    """The newest row with a latitude: its latitude and longitude."""
    return donor_row(F.col("lat").isNotNull(), ["lat", "lon"])


def donors_of(df: DataFrame, key: str, donor: Column) -> DataFrame:
    """One row per ``key`` that has a donor: ``key`` and the donor's columns."""
    return df.groupBy(key).agg(donor.alias("__donor")).where(F.col("__donor").isNotNull()).select(key, "__donor.*")


def area_donors(panel: DataFrame, key: str = "lot_key") -> DataFrame:
    return donors_of(panel, key, area_donor())


def coordinate_donors(panel: DataFrame, key: str = "lot_key") -> DataFrame:
    return donors_of(panel, key, coordinate_donor())
