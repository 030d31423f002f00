"""Small cases of the row rules, on rows made up for each test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lotshift import jobs
from lotshift.functions.aggregates import any_strict, present_sum, strict_sum
from lotshift.functions.columns import borough_digit, compose_key, lenient_long, member_of, parse_mdy, unpack_key
from lotshift.operators.spatial import locate_points
from lotshift.plans.panel import use_category
from lotshift.plans.stock import stock_rows
from lotshift.sources.zones import parse_zone_features
from tests.conftest import data_dir


def one_col(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_keys_and_numbers(spark):
    df = spark.createDataFrame(
        [("BX", "2000", 1000160100, "00012"), ("QN", "4", 0, "12.0"), ("si", "5", None, "x"), (None, "1", 1, " 12")],
        "borough string, bbl string, app_bbl long, text string",
    )
    assert one_col(df, borough_digit("borough", "bbl")) == ["2", "4", "5", None]
    assert one_col(df, unpack_key("app_bbl")) == ["1_16_100", None, None, "1_NA_1"]
    assert one_col(df, lenient_long("text")) == [12, 12, None, None]
    parts = spark.createDataFrame([("1", "00016", None)], "a string, b string, c string")
    assert one_col(parts, compose_key("a", "b", "c")) == ["1_16_NA"]


def test_split_dates(spark):
    df = spark.createDataFrame([("1/2/68",), ("1/2/69",), ("01/02/1999",), ("2/30/1999",), ("",), ("1-2-99",)], "d string")
    assert one_col(df, parse_mdy("d")) == [
        dt.date(2068, 1, 2),
        dt.date(1969, 1, 2),
        dt.date(1999, 1, 2),
        None,
        None,
        None,
    ]


def test_missing_value_rules(spark):
    df = spark.createDataFrame([(1, 1.0, "O"), (1, None, None)], "g int, x double, c string")
    row = df.groupBy("g").agg(strict_sum("x"), present_sum("x")).first()
    assert row[1] is None and row[2] == 1.0
    assert one_col(df, member_of("c", ["O"])) == [True, False]
    built = spark.createDataFrame([(1, True, 2010), (1, True, None), (2, False, 2010)], "g int, res boolean, yb int")
    got = dict(built.groupBy("g").agg(any_strict(F.col("res"), F.col("yb") > 2003)).collect())
    assert got == {1: None, 2: False}
    halves = spark.createDataFrame([(2.5,), (3.5,)], "x double")
    assert one_col(halves, F.bround("x", 0)) == [2.0, 4.0]


def test_use_category(spark):
    cols = "bldg_class string, class_group string, office_area double, res_area double, garage_area double, " \
        "factory_area double, retail_area double, com_area double, storage_area double, units_res int"
    rows = [
        ("O4", "O", 100.0, 0.0, 0.0, 0.0, 100.0, 0.0, 0.0, 0),   # office equal to retail: not office
        ("RK", "R", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 50),      # group R non-residential code
        ("C1", "C", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 3),
        ("C1", "C", 0.0, 2501.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0),
        ("C1", "C", 0.0, 100.0, 0.0, 0.0, 0.0, None, 0.0, 0),     # unknown commercial area: unknown use
        ("O4", "O", 500.0, 0.0, 0.0, 0.0, 0.0, 500.0, 0.0, 0),
    ]
    df = spark.createDataFrame(rows, cols)
    assert one_col(df, use_category()) == ["OTHER", "OTHER", "RES", "RES", None, "OFF"]


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_point_in_polygon_cases(spark):
    g = 1 / 256
    # Made-up layer: a square with a hole, and a concave "C" shape.
    holed = {"type": "Polygon", "coordinates": [square(0, 0, 16 * g, 16 * g), square(4 * g, 4 * g, 8 * g, 8 * g)]}
    concave = {
        "type": "Polygon",
        "coordinates": [[[20 * g, 0], [30 * g, 0], [30 * g, 4 * g], [24 * g, 4 * g], [24 * g, 8 * g],
                         [30 * g, 8 * g], [30 * g, 12 * g], [20 * g, 12 * g], [20 * g, 0]]],
    }
    features = [
        (0, json.dumps({"type": "Feature", "properties": {"neighborhood": "Holed"}, "geometry": holed})),
        (1, json.dumps({"type": "Feature", "properties": {"neighborhood": "Notched"}, "geometry": concave})),
    ]
    zones = parse_zone_features(spark.createDataFrame(features, "zone_id int, feature string"))
    points = spark.createDataFrame(
        [
            (1, 0.0, 0.0),           # vertex
            (2, 4 * g, 6 * g),       # edge of the hole
            (3, 6 * g, 6 * g),       # inside the hole
            (4, 27 * g, 6 * g),      # in the notch of the concave zone
            (5, 22 * g, 6 * g),      # inside the concave zone
            (6, 16 * g, 2 * g),      # right edge of the square
            (7, None, 1.0),          # no longitude
        ],
        "pid int, lon double, lat double",
    )
    got = {r.pid: r.zone_id for r in locate_points(points, zones).collect()}
    assert got == {1: 0, 2: 0, 3: None, 4: None, 5: 1, 6: 0, 7: None}
    assert locate_points(points, zones, cells_per_degree=1024).count() == 7


def _inside(poly_rings, x, y):
    """Direct test: on an edge of any ring, or an odd number of ray crossings."""
    crossings = 0
    for ring in poly_rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 > y) != (y2 > y) and (cross > 0) == (y2 > y1):
                crossings += 1
    return crossings % 2 == 1


def test_many_edge_polygon_matches_direct_test(spark):
    import math
    import random

    # Made-up layer: a 1500-vertex star with a star-shaped hole, spanning many
    # grid cells, so each cell keeps only part of the edges.
    def star(cx, cy, r_out, r_in, n):
        pts = []
        for i in range(n):
            r = r_out if i % 2 == 0 else r_in
            a = 2 * math.pi * i / n
            pts.append([round(cx + r * math.cos(a), 9), round(cy + r * math.sin(a), 9)])
        return pts + [pts[0]]

    outer = star(0.1, 0.1, 0.09, 0.07, 1500)
    hole = star(0.1, 0.1, 0.03, 0.02, 300)
    feature = {"type": "Feature", "properties": {"neighborhood": "Star"},
               "geometry": {"type": "Polygon", "coordinates": [outer, hole]}}
    zones = parse_zone_features(spark.createDataFrame([(0, json.dumps(feature))], "zone_id int, feature string"))
    rng = random.Random(5)
    pts = [(i, rng.uniform(0.0, 0.2), rng.uniform(0.0, 0.2)) for i in range(3000)]
    pts += [(3000 + i, outer[i][0], outer[i][1]) for i in range(0, 1500, 50)]  # vertices
    points = spark.createDataFrame(pts, "pid int, lon double, lat double")
    got = {r.pid for r in locate_points(points, zones).where("zone_id = 0").collect()}
    want = {pid for pid, x, y in pts if _inside([outer, hole], x, y)}
    assert got == want


def test_stock_reads_the_panel_once(spark):
    folder = data_dir("sf0.001")
    stock = stock_rows(jobs.lot_panel(spark, folder), jobs.zone_layer(spark, folder))
    assert stock._jdf.queryExecution().optimizedPlan().toString().count("Relation [src_row") == 1
