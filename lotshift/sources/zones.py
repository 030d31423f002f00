"""Neighborhood polygon layer: GeoJSON features to rows of polygon parts.

A zone row holds ``parts``: a list of polygons, each a list of closed rings
(outer ring first, then holes), each a list of ``[lon, lat]`` pairs.  A
Polygon becomes a one-part list; a MultiPolygon keeps its part order.  The
parsing is done with Spark's JSON functions, so it runs in the executors and
the layer may be as large as the cluster allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotshift.schema import ZONE_FEATURES_SCHEMA, conform

POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"

ZONE_COLUMNS = [
    "zone_id",
    "neighborhood",
    "borough",
    "parts",
    "n_parts",
    "n_rings",
    "min_lon",
    "min_lat",
    "max_lon",
    "max_lat",
]

# Every part is a non-empty list of rings; every vertex holds two numbers.
_READABLE = (
    "forall(__parts, p -> p IS NOT NULL AND size(p) > 0 AND forall(p, r -> r IS NOT NULL AND "
    "forall(r, v -> v IS NOT NULL AND size(v) >= 2 AND try_element_at(v, 1) IS NOT NULL "
    "AND try_element_at(v, 2) IS NOT NULL)))"
)


def geometry_type(feature: Column) -> Column:
    return F.get_json_object(feature, "$.geometry.type")


def feature_parts(feature: Column) -> Column:
    """Polygon parts of a GeoJSON Feature text; NULL when they cannot be read."""
    gtype = geometry_type(feature)
    coords = F.get_json_object(feature, "$.geometry.coordinates")
    polygon = F.from_json(coords, POLYGON_TYPE)
    return F.when((gtype == "Polygon") & polygon.isNotNull(), F.array(polygon)).when(
        gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_TYPE)
    )


def parse_zone_features(features: DataFrame) -> DataFrame:
    """One zone row per feature row (``zone_id``, ``feature`` text).

    ``neighborhood`` and ``borough`` are the feature's properties of those
    names.  A feature without a readable geometry keeps its row with NULL
    parts and bounds and zero counts.
    """
    f = F.col("feature")
    staged = features.select(
        F.col("zone_id").cast("int").alias("zone_id"),
        F.get_json_object(f, "$.properties.neighborhood").alias("neighborhood"),
        F.get_json_object(f, "$.properties.borough").alias("borough"),
        feature_parts(f).alias("__parts"),
    )
    parts = F.when(F.col("__parts").isNotNull() & F.expr(_READABLE), F.col("__parts"))
    staged = staged.withColumn("parts", parts).drop("__parts")
    vertices = F.flatten(F.flatten(F.col("parts")))
    return staged.select(
        "zone_id",
        "neighborhood",
        "borough",
        "parts",
        F.coalesce(F.size("parts"), F.lit(0)).cast("int").alias("n_parts"),
        F.coalesce(F.aggregate("parts", F.lit(0), lambda acc, p: acc + F.size(p)), F.lit(0))
        .cast("int")
        .alias("n_rings"),
        F.array_min(F.transform(vertices, lambda v: v[0])).alias("min_lon"),
        F.array_min(F.transform(vertices, lambda v: v[1])).alias("min_lat"),
        F.array_max(F.transform(vertices, lambda v: v[0])).alias("max_lon"),
        F.array_max(F.transform(vertices, lambda v: v[1])).alias("max_lat"),
    )


def read_zone_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table (``zone_id``, ``feature``) stored as Parquet."""
    return conform(spark.read.parquet(path), ZONE_FEATURES_SCHEMA, "zone_features").select("zone_id", "feature")


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of a GeoJSON FeatureCollection file, numbered in file order.

    Each feature stays the text it was, so kinds of geometry can be mixed and
    coordinates keep every digit; entries that are ``null`` stay as NULL.  One
    task reads the file, which suits a neighborhood layer; a large layer is
    better stored as a table of features, see :func:`read_zone_features`.
    """
    doc = spark.read.schema("features array<string>").option("multiLine", "true").json(path)
    return doc.select(F.posexplode("features").alias("zone_id", "feature"))


def unreadable_features(features: DataFrame, zones: DataFrame) -> DataFrame:
    """The features whose geometry :func:`parse_zone_features` could not read."""
    return features.join(zones.where(F.col("parts").isNull()).select("zone_id"), "zone_id", "left_semi")
