"""The office account and the permits, on lots made up for each case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotshift import jobs
from lotshift.plans.account import FLOWS, office_area_account
from lotshift.plans.permits import identify_buildings, match_permits, plain_address
from tests.conftest import data_dir

LOTS = "site_key string, lot_key string, year int, src_row bigint, office_area double, res_area double, lon double, lat double"


def account(spark, rows):
    """Flows by year of one site without a place; rows are (lot, year, office, residential)."""
    panel = spark.createDataFrame([("s", lot, year, k, office, res, None, None) for k, (lot, year, office, res) in enumerate(rows)], LOTS)
    zones = jobs.zone_layer(spark, data_dir("sf0.001"))
    found = office_area_account(panel, zones).where("year <= 2008").orderBy("year").collect()
    for r in found:
        assert r.opening_area + r.entered_area + r.gained_area - r.converted_area - r.lost_area == r.closing_area
    return {r.year: tuple(r[c] for c in FLOWS) for r in found}


@pytest.mark.parametrize("rows, expected", [
    # Grows, turns partly into housing, loses the rest.
    ([("a", 2003, 10.0, 0.0), ("a", 2004, 15.0, 0.0), ("a", 2005, 5.0, 9.0), ("a", 2006, 0.0, 9.0)],
     {2004: (10, 0, 5, 0, 0, 15), 2005: (15, 0, 0, 10, 0, 5), 2006: (5, 0, 0, 0, 5, 0), 2007: (0,) * 6, 2008: (0,) * 6}),
    # A missing year and one without all figures change nothing; the next complete year tells the difference.
    ([("a", 2003, 10.0, 0.0), ("a", 2005, None, 9.0), ("a", 2006, 4.0, None), ("a", 2007, 4.0, 3.0)],
     {2004: (10, 0, 0, 0, 0, 10), 2005: (10, 0, 0, 0, 0, 10), 2006: (10, 0, 0, 0, 0, 10), 2007: (10, 0, 0, 6, 0, 4), 2008: (4, 0, 0, 0, 0, 4)}),
    # One lot lacks a value, so the site is absent until both are known; repeated rows count once.
    ([("a", 2003, 1.0, 1.0), ("b", 2003, None, 1.0), ("a", 2006, 2.0, 1.0), ("a", 2006, 2.0, None), ("b", 2006, 3.0, 1.0), ("b", 2006, 3.0, 1.0)],
     {2006: (0, 5, 0, 0, 0, 5), 2007: (5, 0, 0, 0, 0, 5), 2008: (5, 0, 0, 0, 0, 5)}),
])
def test_flows_of_one_site(spark, rows, expected):
    assert account(spark, rows) == expected


def test_an_empty_panel_has_no_account(spark):
    assert office_area_account(spark.createDataFrame([], LOTS), jobs.zone_layer(spark, data_dir("sf0.001"))).collect() == []


def test_addresses_are_spelled_alike(spark):
    rows = spark.createDataFrame([("  5 w  42 St ",), ("12 EAST AVE W",), ("STEVE ST ST",), ("  ",), (None,)], "a string")
    assert [r[0] for r in rows.select(plain_address("a")).collect()] == ["5 WEST 42 STREET", "12 EAST AVENUE WEST", "STEVE STREET STREET", None, None]


PERMITS = "permit_id bigint, completed_on date, work string, building_id bigint, bbl bigint, address string, zip_code string"


def permits(spark, *rows):
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], PERMITS)


def test_permits_find_their_site(spark):
    panel = spark.createDataFrame(
        [("1_2_3", "1 MAIN ST", "10001"), ("1_2_4", "2 MAIN ST", "10001"), ("1_2_5", "2 Main Street", "10001"), ("NA_NA_NA", "3 MAIN ST", "10001")],
        "site_key string, address string, zip_code string")
    rows = permits(
        spark, (None, "", 1, 1000020003, "2 MAIN ST", "10001"), (None, "", 1, None, "1 main street", "10001"), (None, "", 1, 1000029999, "2 MAIN ST", "10001"),
        (None, "", 1, None, "3 MAIN ST", "10001"), (None, "", 1, None, "1 MAIN ST", None), (None, "", 1, None, None, None))
    found = match_permits(rows, panel).orderBy("permit_id").collect()
    assert [(r.site_key, r.match) for r in found] == [
        ("1_2_3", "bbl"), ("1_2_3", "address"), (None, "ambiguous"), (None, "none"), (None, "none"), (None, "none")]


def test_a_rebuilt_lot_changes_its_building(spark):
    day = lambda year: dt.date(year, 6, 1)
    rows = permits(
        spark, (day(2005), "demolition ", 7, None, None, None), (day(2007), "NEW BUILDING", 8, None, None, None),
        (None, "DEMOLITION", 8, None, None, None), (day(2001), "REPAIR", 9, None, None, None), (day(2005), "DEMOLITION", None, None, None, None))
    matched = rows.withColumn("site_key", F.lit("s"))
    panel = spark.createDataFrame([(k, year, site) for k, (year, site) in enumerate([(2004, "s"), (2005, "s"), (2006, "s"), (2007, "s"), (2007, "t")])], "src_row bigint, year int, site_key string")
    found = identify_buildings(panel, matched).orderBy("src_row").collect()
    assert [r.building_ids for r in found] == [[7, 9], [7, 9], [9], [8, 9], []]
