"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lotshift.operators.nearest import EARTH_RADIUS_M, nearest_points


def nearest(places, points, count):
    """The nearest points of every distinct place, by distance and then by key."""
    out = {}
    for lon, lat in set(places):
        found = []
        for key, lon2, lat2 in points:
            a, b, c, d = np.radians([lon, lat, lon2, lat2])
            half = np.sin((d - b) / 2) ** 2 + np.cos(b) * np.cos(d) * np.sin((c - a) / 2) ** 2
            found.append((2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(min(half, 1.0))), key))
        out[lon, lat] = sorted(found)[:count]
    return out


def check(spark, places, points, count=3):
    rows = nearest_points(
        spark.createDataFrame([(*p, 1) for p in places], "lon double, lat double, key int"),
        spark.createDataFrame(points, "site_key string, lon double, lat double"), count).collect()
    got = {}
    for r in rows:
        got.setdefault((r.lon, r.lat), []).append((r.distance_m, r.site_key))
    expected = {place: found for place, found in nearest(places, points, count).items() if found}
    assert got.keys() == expected.keys()
    for place, found in got.items():
        assert [key for _, key in sorted(found)] == [key for _, key in expected[place]]
        assert np.allclose(sorted(d for d, _ in found), [d for d, _ in expected[place]], atol=1e-6)


def test_crowded_and_empty_areas(spark):
    rng = np.random.default_rng(1)
    city, country = rng.normal([-74, 40.7], 0.01, (900, 2)), rng.uniform([-75, 40], [-73, 41.5], (60, 2))
    points = [(f"s{k}", float(x), float(y)) for k, (x, y) in enumerate(np.vstack([city, country]))]
    # From the middle of the crowd, from between, and from the other side of the world.
    places = [tuple(map(float, p)) for p in np.vstack([city[:20] + 1e-4, rng.uniform([-80, 30], [-60, 50], (20, 2)), [[106, -40.7], [0, 0]]])]
    check(spark, places, points)


def test_date_line_and_pole(spark):
    points = [("a", 179.9, 10.0), ("b", -179.8, 10.0), ("c", 170.0, 10.0), ("d", 0.0, 89.9), ("e", 180.0, 89.0), ("f", 90.0, 80.0)]
    check(spark, [(-179.95, 10.0), (0.0, 90.0), (45.0, 85.0)], points)


def test_equal_distances_and_points_at_one_spot(spark):
    points = [(f"s{k:03}", 1.0, 2.0) for k in range(300)] + [("a", 1.0, 2.5), ("b", 1.0, 1.5), ("z", 0.0, 0.0)]
    check(spark, [(1.0, 2.0), (1.0, 2.0), (0.0, 0.0)], points[::-1], count=4)


@pytest.mark.parametrize("points", [[], [("a", 1.0, 1.0)]])
def test_fewer_points_than_asked_for(spark, points):
    check(spark, [(0.0, 0.0), (1.0, 1.0)], points)


def test_rows_without_a_place_take_no_part(spark):
    schema = "site_key string, lon double, lat double"
    rows = spark.createDataFrame([("a", None, 1.0), ("b", 1.0, None), ("c", float("nan"), 1.0), ("d", 1.0, 1.0)], schema)
    assert [(r.lon, r.site_key, r.distance_m) for r in nearest_points(rows, rows, 2).collect()] == [(1.0, "d", 0.0)]
