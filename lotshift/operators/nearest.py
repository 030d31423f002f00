"""Exact nearest neighbours of places on the globe, as a series of joins.

The points searched are sorted along a space-filling curve and packed into a tree:
runs of neighbouring points form leaves, runs of leaves form nodes, and each node
has the box that bounds its points.  All places go down the tree together, one
join a level.  A place keeps the nodes that may hold one of its nearest points: the
boxes nearest to it already promise enough points within some distance, and boxes
that begin beyond it are left out.  So a place far from everything opens few nodes,
crowded spots fill more leaves instead of larger ones, and no radius is guessed.

Boxes lie in space, on the unit sphere, where distances along the ground and
straight ones have the same order; the poles and the date line need no care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotshift.functions.columns import as_col
from lotshift.operators.ordering import global_rank
from lotshift.session import cut_lineage

EARTH_RADIUS_M = 6_371_000.0
LEAF_POINTS, FANOUT = 16, 16
#: Levels of up to so many nodes, of under 100 bytes each, are sent to every task.
BROADCAST_NODES = 1 << 15
#: Rounding in the last digits never rules a node out (this is about 1 cm).
SLACK = 2e-9
_AXES = ("x", "y", "z")


def great_circle_m(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str) -> Column:
    """Distance in metres along the ground between two places in degrees."""
    lon1, lat1, lon2, lat2 = (F.radians(as_col(c)) for c in (lon1, lat1, lon2, lat2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _in_space(df: DataFrame) -> DataFrame:
    lon, lat = F.radians("lon"), F.radians("lat")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _along_curve() -> Column:
    """Place of a point on the Z-order curve: the bits of longitude and latitude in turn."""
    def spread(degrees: Column, span: int) -> Column:
        bits = F.floor((F.least(F.greatest(degrees / span, F.lit(-0.5)), F.lit(0.5)) + 0.5) * ((1 << 31) - 1)).cast("long")
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return spread(F.col("lon"), 360).bitwiseOR(F.shiftleft(spread(F.col("lat"), 180), 1))


def nearest_points(places: DataFrame, points: DataFrame, count: int, key: str = "site_key") -> DataFrame:
    """The ``count`` points nearest to each place, or all if there are fewer.

    ``places`` has ``lon`` and ``lat``; repeated places count once.  ``points`` has
    the unique ``key``, ``lon`` and ``lat``.  Equal distances go by ``key``.  Returns
    ``lon`` and ``lat`` of the place, ``key`` and ``distance_m``.  Rows without both
    coordinates, or with one that is no number, take no part.
    """
    known = F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat")
    # Of the points at one spot only the first few keys can be among the nearest.
    here = Window.partitionBy("lon", "lat").orderBy("key")
    points = points.where(known).select(F.col(key).alias("key"), "lon", "lat")
    points = points.withColumn("nth", F.row_number().over(here)).where(F.col("nth") <= count).drop("nth")
    ranked = global_rank(points.withColumn("curve", _along_curve()), (("curve", "asc"), ("key", "asc")), "rank")
    points = cut_lineage(_in_space(ranked).withColumn("node", F.floor((F.col("rank") - 1) / LEAF_POINTS)).drop("curve", "rank"))

    leaves = points.groupBy("node").agg(
        F.count("*").alias("n"), *[F.min(a).alias(f"low_{a}") for a in _AXES], *[F.max(a).alias(f"high_{a}") for a in _AXES])
    levels, size = [cut_lineage(leaves)], -(-points.count() // LEAF_POINTS)
    sizes = [size]
    while size > 1:
        above = levels[-1].groupBy(F.floor(F.col("node") / FANOUT).alias("node"))
        levels.append(above.agg(F.sum("n").alias("n"), *[F.min(f"low_{a}").alias(f"low_{a}") for a in _AXES], *[F.max(f"high_{a}").alias(f"high_{a}") for a in _AXES]))
        size = -(-size // FANOUT)
        sizes.append(size)

    found = _in_space(places.where(known).select("lon", "lat").distinct()).withColumn("node", F.lit(0).cast("long"))
    for nodes, size in reversed(list(zip(levels[:-1], sizes[:-1]))):
        found = _descend(found, F.broadcast(nodes) if size <= BROADCAST_NODES else nodes, count)
    others = points.select("node", "key", F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    pairs = found.join(others, "node").select("lon", "lat", "key", great_circle_m("lon", "lat", "lon2", "lat2").alias("distance_m"))
    first = Window.partitionBy("lon", "lat").orderBy("distance_m", "key")
    return pairs.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= count).select("lon", "lat", F.col("key").alias(key), "distance_m")


def _descend(found: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """From the nodes of each place to those of their children that may hold one of its nearest points."""
    children = nodes.withColumnRenamed("node", "child").withColumn("node", F.floor(F.col("child") / FANOUT))
    near = sum(F.pow(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)), 2) for a in _AXES)
    far = sum(F.pow(F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a)), 2) for a in _AXES)
    boxes = found.join(children, "node").select("lon", "lat", *_AXES, F.col("child").alias("node"), "n", F.sqrt(near).alias("near"), F.sqrt(far).alias("far"))
    place = Window.partitionBy("lon", "lat")
    boxes = boxes.withColumn("within", F.sum("n").over(place.orderBy("far")))
    boxes = boxes.withColumn("reach", F.min(F.when(F.col("within") >= count, F.col("far"))).over(place))
    return boxes.where(F.col("reach").isNull() | (F.col("near") <= F.col("reach") + SLACK)).select("lon", "lat", *_AXES, "node")
