"""Point-in-polygon join of located rows to the zone layer.

Spark has no spatial predicate, so the join is expressed with built-in
expressions and stays inside the JVM:

1. Each zone's bounding box is cut into grid cells of ``1 / cells_per_degree``
   degrees.  ``cells_per_degree`` is a power of two, so cell numbers are exact
   in floating point and a point on a cell border lands in the same cell as
   the zone edge through it.  Each cell keeps only the zone edges a ray from
   one of its points can meet.
2. A point has exactly one cell, so an equi join on the cell yields each
   candidate zone at most once.  The index is broadcast only after its size
   has been measured against ``broadcast_limit``; a larger layer is joined by
   shuffling both sides on the cell.
3. The residual predicate is an exact test on the zone's edges: the point
   matches when it lies on an edge (boundaries and vertices count) or when a
   ray from it crosses an odd number of edges of one part, which also rules
   out holes.  Coordinates are planar lon/lat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edges of each part as (x1, y1, x2, y2) structs, over all rings of the part.
_PART_EDGES = (
    "transform(parts, p -> flatten(transform(filter(p, r -> size(r) >= 2), "
    "r -> transform(sequence(0, size(r) - 2), "
    "i -> named_struct('x1', r[i][0], 'y1', r[i][1], 'x2', r[i + 1][0], 'y2', r[i + 1][1])))))"
)


def _cross(x: str, y: str) -> str:
    return f"((e.x2 - e.x1) * ({y} - e.y1) - ({x} - e.x1) * (e.y2 - e.y1))"


def contains(edges: str, x: str, y: str) -> Column:
    """True when the zone whose part edges are in column ``edges`` contains
    the point in columns ``x``, ``y`` (boundary included)."""
    cross = _cross(x, y)
    on_edge = (
        f"{cross} = 0 AND {x} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
        f"AND {y} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)"
    )
    crosses = f"((e.y1 > {y}) <> (e.y2 > {y})) AND (({cross} > 0) = (e.y2 > e.y1))"
    return F.expr(
        f"exists({edges}, part -> exists(part, e -> {on_edge}) "
        f"OR size(filter(part, e -> {crosses})) % 2 = 1)"
    )


def zone_index(zones: DataFrame, cells_per_degree: int = 128) -> DataFrame:
    """One row per (zone, grid cell) its bounding box touches."""
    if cells_per_degree <= 0 or cells_per_degree & (cells_per_degree - 1):
        raise ValueError("cells_per_degree must be a positive power of two")
    cpd = float(cells_per_degree)
    readable = zones.where(F.col("parts").isNotNull())
    return readable.select(
        F.col("zone_id").alias("__zone_id"),
        F.col("neighborhood").alias("__neighborhood"),
        F.expr(_PART_EDGES).alias("__edges"),
        F.explode(F.sequence(F.floor(F.col("min_lon") * cpd), F.floor(F.col("max_lon") * cpd))).alias("__zcx"),
        F.col("min_lat"),
        F.col("max_lat"),
    ).select(
        "__zone_id",
        "__neighborhood",
        "__edges",
        "__zcx",
        F.explode(F.sequence(F.floor(F.col("min_lat") * cpd), F.floor(F.col("max_lat") * cpd))).alias("__zcy"),
    ).withColumn("__edges", _edges_for_cell(cpd))


def _edges_for_cell(cpd: float) -> Column:
    """The part edges a point of the cell can lie on or whose crossing it can
    count: those reaching into the cell's latitude band and reaching at least
    the cell's west side.  A ray cast east from a point of the cell meets no
    other edge, so the test stays exact while each cell keeps only the edges
    near it (a large polygon no longer costs every point all its edges)."""
    south = F.col("__zcy") / F.lit(cpd)
    north = (F.col("__zcy") + 1) / F.lit(cpd)
    west = F.col("__zcx") / F.lit(cpd)

    def near(e: Column) -> Column:
        return (
            (F.greatest(e["y1"], e["y2"]) >= south)
            & (F.least(e["y1"], e["y2"]) <= north)
            & (F.greatest(e["x1"], e["x2"]) >= west)
        )

    return F.transform("__edges", lambda part: F.filter(part, near))


# Measured index sizes per zone-layer plan, so one session measures a layer once.
_WEIGHTS: dict[tuple[int, int], int] = {}


def index_weight(index: DataFrame, zones: DataFrame, cells_per_degree: int) -> int:
    """Edges times cells of the zone index: the work and memory a broadcast of
    it costs.  Measured with one small job and remembered for the layer."""
    key = (zones.semanticHash(), cells_per_degree)
    if key not in _WEIGHTS:
        weight = index.select(F.coalesce(F.sum(F.aggregate("__edges", F.lit(0), lambda a, p: a + F.size(p))), F.lit(0)))
        _WEIGHTS[key] = int(weight.first()[0])
    return _WEIGHTS[key]


def locate_points(
    points: DataFrame,
    zones: DataFrame,
    x: str = "lon",
    y: str = "lat",
    how: str = "left",
    cells_per_degree: int = 128,
    broadcast_limit: int = 2_000_000,
) -> DataFrame:
    """Join every row of ``points`` to each zone containing its point.

    Adds ``zone_id`` and ``neighborhood``.  With ``how="left"`` a row without a
    containing zone (or without coordinates) appears once with NULL zone.
    ``broadcast_limit`` caps the broadcast index, counted as edges times
    cells, so the broadcast is bounded by a measured size and not by a guess.
    """
    cpd = float(cells_per_degree)
    index = zone_index(zones, cells_per_degree)
    right = F.broadcast(index) if index_weight(index, zones, cells_per_degree) <= broadcast_limit else index
    left = points.withColumns({"__pcx": F.floor(F.col(x) * cpd), "__pcy": F.floor(F.col(y) * cpd)})
    cond = (
        (left["__pcx"] == right["__zcx"])
        & (left["__pcy"] == right["__zcy"])
        & contains("__edges", f"`{x}`", f"`{y}`")
    )
    joined = left.join(right, cond, how)
    return joined.withColumnsRenamed({"__zone_id": "zone_id", "__neighborhood": "neighborhood"}).drop(
        "__pcx", "__pcy", "__zcx", "__zcy", "__edges"
    )


def first_zone(points: DataFrame, zones: DataFrame, key: str, **kwargs) -> DataFrame:
    """Per ``key`` of ``points`` (one located point per key): the containing
    zone with the smallest ``zone_id`` and its neighborhood, NULL if none."""
    located = locate_points(points, zones, how="left", **kwargs)
    return located.groupBy(key).agg(
        F.min("zone_id").alias("zone_id"),
        F.min_by("neighborhood", "zone_id").alias("neighborhood"),
    )
