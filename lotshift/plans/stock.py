"""The current building stock of a borough: lots whose newest row is from the
stock year, with repaired areas and coordinates and their neighborhoods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotshift.config import SCRIPT, Rules
from lotshift.functions.columns import member_of
from lotshift.operators.fill import area_donor, area_donors, coordinate_donor, coordinate_donors
from lotshift.operators.ordering import NEWEST, keep_first, rows_of
from lotshift.operators.spatial import locate_points
from lotshift.plans.conversions import area_fixes, repair_areas
from lotshift.schema import LOT_COLUMNS
from lotshift.session import cut_lineage


def current_stock(panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Each lot's newest row, kept when it is from ``rules.stock_year`` and in
    ``rules.borough``.  A lot with any later row drops out.

    Rows from before that year decide nothing, so they are neither sorted nor shuffled."""
    return keep_first(panel.where(F.col("year") >= rules.stock_year), ["lot_key"], NEWEST).where(in_stock(rules)).select(*LOT_COLUMNS)


def in_stock(rules: Rules) -> Column:
    """Whether a lot's newest row puts it in the stock."""
    return (F.col("year") == rules.stock_year) & member_of("borough", [rules.borough])


def repair_stock_area(stock: DataFrame, panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Stock rows whose building or residential area is exactly 0 take the
    values of the lot's newest row with building area above 0, plus
    ``donor_year``.  Office area is left as it is unless ``repair_office_area``."""
    donors = area_donors(panel.join(stock.select("lot_key"), "lot_key", "left_semi"))
    return repair_areas(stock, donors, rules, office=rules.repair_office_area)


def repair_stock_coords(stock: DataFrame, panel: DataFrame) -> DataFrame:
    """Missing latitude and longitude, each on its own, from the lot's newest
    row with a latitude (whose longitude may itself be missing)."""
    donors = coordinate_donors(panel.join(stock.select("lot_key"), "lot_key", "left_semi"))
    return stock.join(donors, "lot_key", "left").withColumns(coordinate_fixes()).select(*stock.columns)


def coordinate_fixes() -> dict[str, Column]:
    """The repaired coordinates of rows that carry their donor's columns."""
    return {"lat": F.coalesce("lat", "donor_lat"), "lon": F.coalesce("lon", "donor_lon")}


def locate_stock(stock: DataFrame, zones: DataFrame, **spatial) -> DataFrame:
    """One row per containing zone, with ``zone_id`` and ``neighborhood``; a
    row without a zone or without coordinates appears once with NULLs.  A lot
    on a shared border therefore appears once per zone."""
    return locate_points(stock, zones, how="left", **spatial).select(*stock.columns, "zone_id", "neighborhood")


def repaired_stock(panel: DataFrame, rules: Rules = SCRIPT, only: Column | None = None) -> DataFrame:
    """The stock with repaired areas and coordinates under ``rules``.

    ``only`` is a test on columns that are not repaired; rows that fail it are left out first.

    Gives the same rows as chaining :func:`current_stock`,
    :func:`repair_stock_area` and :func:`repair_stock_coords`, but one
    aggregation over the rows of the stock's lots finds both donors.
    """
    stock = current_stock(panel, rules)
    # It is read twice: to find its lots' donors, and to be repaired.
    stock = cut_lineage(stock if only is None else stock.where(only))
    lots = rows_of(panel, stock.select("lot_key"), "lot_key").groupBy("lot_key")
    donors = lots.agg(area_donor().alias("__area"), coordinate_donor().alias("__point")).select("lot_key", "__area.*", "__point.*")
    stock = stock.join(donors, "lot_key", "left").withColumns(area_fixes(rules, office=rules.repair_office_area))
    if rules.repair_stock_coords:
        stock = stock.withColumns(coordinate_fixes())
    return stock.select(*LOT_COLUMNS, "donor_year")


def stock_rows(panel: DataFrame, zones: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """The located, repaired stock under ``rules``."""
    return locate_stock(repaired_stock(panel, rules), zones)
