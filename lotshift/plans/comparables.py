"""Comparables: converted buildings close to the offices of today's stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotshift.functions.columns import is_office_class
from lotshift.operators.nearest import nearest_points
from lotshift.operators.ordering import NEWEST, join_back, keep_first
from lotshift.plans.reports import conversion_events, label_events, site_labels
from lotshift.session import cut_lineage

NEAREST_COLUMNS = ["lot_key", "rank", "site_key", "distance_m", "address", "conv_year", "conv_area"]


def nearest_conversions(stock: DataFrame, history: DataFrame, count: int = 5) -> DataFrame:
    """For each office of ``stock``, the ``count`` nearest conversions of ``history``, its own site left out.

    A conversion stands where its newest row with both coordinates puts it.  No
    distance is too far, and equal distances go by site key.  ``address``,
    ``conv_year`` and ``conv_area`` are those of the conversion's event.
    """
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    sites = keep_first(history.where(placed).select("site_key", "year", "src_row", "lon", "lat"), ["site_key"], NEWEST)
    # Read twice: for the places to search from, and for the lots that stand there.
    offices = cut_lineage(stock.where(placed & is_office_class()).select("lot_key", F.col("site_key").alias("own_site"), "lon", "lat"))
    # One more than asked for, as one of them may be the office's own site.
    found = nearest_points(offices, sites, count + 1)
    # Many lots can stand at one spot, which has a few rows here.
    pairs = join_back(offices, found, ["lon", "lat"]).where(~F.col("site_key").eqNullSafe(F.col("own_site")))
    nearest = Window.partitionBy("lot_key").orderBy("distance_m", "site_key")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
    events = label_events(conversion_events(history), site_labels(history))
    return ranked.join(events.select("site_key", "address", "conv_year", "conv_area"), "site_key", "left").select(*NEAREST_COLUMNS)
