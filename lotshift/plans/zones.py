"""Neighborhood-level views of the whole panel.

Every lot gets one neighborhood: the smallest containing zone of its newest
located row (:func:`lotshift.plans.conversions.lot_neighborhoods`).  The
lot-to-zone table has one row per lot and is joined back to the panel on the
lot key, so the spatial test runs once per lot, not once per lot-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotshift.functions.aggregates import present_sum
from lotshift.functions.columns import member_of
from lotshift.operators.spatial import locate_points
from lotshift.plans.conversions import lot_neighborhoods
from lotshift.plans.summaries import newest_row_per_lot
from lotshift.sources.zones import geometry_type


def lots_in_zones(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Every located row once per containing zone, or once with NULL zone."""
    points = panel.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("src_row", "lon", "lat")
    return locate_points(points, zones, how="left").select("src_row", "zone_id", "neighborhood")


def with_lot_zone(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Panel rows plus ``neighborhood`` of their lot (NULL if none)."""
    zone = lot_neighborhoods(panel, zones).select("lot_key", "neighborhood")
    return panel.join(zone, "lot_key", "left")


def zone_use_area_by_year(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows, floor area by use and office rows per neighborhood and year."""
    rows = with_lot_zone(panel, zones)
    return rows.groupBy("neighborhood", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        present_sum("office_area").alias("office_area"),
        present_sum("res_area").alias("res_area"),
        present_sum("retail_area").alias("retail_area"),
        present_sum("bldg_area").alias("bldg_area"),
        F.count_if(member_of("class_group", ["O"])).alias("n_office_rows"),
    )


def approx_area_quantiles_by_zone(panel: DataFrame, zones: DataFrame, year: int = 2017, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of building area of the lots whose newest row
    is from ``year``, per neighborhood; rank error at most ``1 / accuracy``."""
    newest = newest_row_per_lot(panel).where(F.col("year") == year)
    zone = lot_neighborhoods(panel, zones).select("lot_key", "neighborhood")
    rows = newest.join(zone, "lot_key", "left")
    q = F.percentile_approx("bldg_area", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n_lots"), q.alias("__q")).select(
        "neighborhood", "n_lots", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75")
    )


def approx_distinct_lots_by_zone(panel: DataFrame, zones: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows (exact) and approximate distinct lots and sites per neighborhood and year."""
    rows = with_lot_zone(panel, zones)
    return rows.groupBy("neighborhood", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("lot_key", rsd).alias("n_lots"),
        F.approx_count_distinct("site_key", rsd).alias("n_sites"),
    )


def zone_layer_checks(features: DataFrame, zones: DataFrame) -> DataFrame:
    """Per feature: geometry type, part, ring and vertex counts, whether
    every ring is closed, the smallest ring and the number of holes."""
    rings = F.flatten(F.col("parts"))
    typed = features.select("zone_id", geometry_type(F.col("feature")).alias("__type"))
    checks = zones.join(typed, "zone_id", "left").select(
        "zone_id",
        "neighborhood",
        F.when(F.col("parts").isNotNull(), F.col("__type")).alias("geometry_type"),
        "n_parts",
        "n_rings",
        F.coalesce(F.aggregate(rings, F.lit(0), lambda a, r: a + F.size(r)), F.lit(0)).alias("n_vertices"),
        F.forall(rings, lambda r: (F.size(r) > 0) & (r[0] == F.element_at(r, -1))).alias("all_closed"),
        F.array_min(F.transform(rings, lambda r: F.size(r))).alias("min_ring_size"),
        F.coalesce(F.aggregate("parts", F.lit(0), lambda a, p: a + F.size(p) - 1), F.lit(0)).alias("n_holes"),
    )
    return checks.select(
        "zone_id",
        "neighborhood",
        "geometry_type",
        F.col("n_parts").cast("int"),
        F.col("n_rings").cast("int"),
        F.col("n_vertices").cast("int"),
        "all_closed",
        F.col("min_ring_size").cast("int"),
        F.col("n_holes").cast("int"),
    )
