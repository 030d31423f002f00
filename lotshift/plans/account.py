"""Yearly account of office floor area per neighborhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotshift.config import SCRIPT, Rules
from lotshift.functions.aggregates import strict_sum
from lotshift.plans.conversions import lot_neighborhoods

FLOWS = ["opening_area", "entered_area", "gained_area", "converted_area", "lost_area", "closing_area"]


def site_figures(panel: DataFrame) -> DataFrame:
    """Office and residential area of each site in the years that tell both for all its lots.

    A lot with several rows in a year counts once, with its largest known areas.
    """
    lots = panel.groupBy("site_key", "lot_key", "year").agg(F.max("office_area").alias("office"), F.max("res_area").alias("res"))
    sites = lots.groupBy("site_key", "year").agg(strict_sum("office").alias("office"), strict_sum("res").alias("res"))
    return sites.where(F.col("office").isNotNull() & F.col("res").isNotNull())


def office_area_account(panel: DataFrame, zones: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Office area at the start and end of each year, and what changed it in between.

    The figures of a site hold until its next complete year; before its first, the
    site is absent.  Area enters with a site that was absent the year before.  A
    site that has less than before counts as converted if its residential area
    rose, and as lost otherwise.  In every row ``opening + entered + gained -
    converted - lost = closing``.  Years run from the panel's second to the stock
    year; a site's neighborhood is that of its newest located row, or NULL.
    """
    first_year = panel.agg(F.min("year")).first()[0]
    if first_year is None:
        first_year = rules.stock_year
    years = Window.partitionBy("site_key").orderBy("year")
    figures = site_figures(panel).where(F.col("year") <= rules.stock_year)
    figures = figures.select(
        "site_key", "year", "office", "res", F.lag("office").over(years).alias("office_before"), F.lag("res").over(years).alias("res_before"),
        (F.coalesce(F.lead("year").over(years), F.lit(rules.stock_year + 1)) - 1).alias("until"))

    # A site has one row for each year it is present, so at most as many as it has panel years.
    held = figures.withColumn("held_year", F.explode(F.sequence("year", "until"))).where(F.col("held_year") > first_year)
    is_new = F.col("held_year") == F.col("year")
    change = F.when(is_new, F.col("office") - F.col("office_before")).otherwise(0.0)  # NULL where the site enters
    to_housing = F.col("res") > F.col("res_before")
    flows = held.select(
        "site_key", F.col("held_year").alias("year"),
        F.when(is_new, F.col("office_before")).otherwise(F.col("office")).alias("opening_area"),
        F.when(is_new & F.col("office_before").isNull(), F.col("office")).alias("entered_area"),
        F.when(change > 0, change).alias("gained_area"),
        F.when((change < 0) & to_housing, -change).alias("converted_area"),
        F.when((change < 0) & ~to_housing, -change).alias("lost_area"),
        F.col("office").alias("closing_area"))
    place = lot_neighborhoods(panel, zones, key="site_key").select("site_key", "neighborhood")
    totals = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in FLOWS]
    return flows.join(place, "site_key", "left").groupBy("neighborhood", "year").agg(*totals)
