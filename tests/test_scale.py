"""How the panel's jobs divide their work, on a few made-up rows."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lotshift import jobs
from lotshift.operators import ordering
from lotshift.plans import permits, stock, summaries, updates
from lotshift.plans.panel import normalize_lots
from lotshift.schema import PANEL_SCHEMA
from lotshift.sources.tables import read_panel_csv
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("made-up") / "tables")
    rows = [{"src_row": k, "year": 2015 + k % 3, "borough": "MN", "block": 1, "lot": k // 3, "bbl": f"1{k // 3}", "address": "1 Main St", "zip_code": "1"} for k in range(30)]
    spark.createDataFrame([tuple(r.get(f.name) for f in PANEL_SCHEMA) for r in rows], PANEL_SCHEMA).repartition(3).write.parquet(f"{at}/tax_lots.parquet")
    return at


@pytest.fixture(scope="module")
def panel(spark, folder):
    return normalize_lots(spark.read.parquet(f"{folder}/tax_lots.parquet"))


def test_the_stock_reads_no_earlier_years(panel):
    assert "year" in plan_of(stock.current_stock(panel)) and ">= 2017" in plan_of(stock.current_stock(panel))
    assert stock.current_stock(panel).count() == 10


def test_both_donors_come_from_lots_of_the_stock(panel):
    assert "LeftSemi" in plan_of(stock.repaired_stock(panel)) and stock.repaired_stock(panel).count() == 10


def test_only_the_wanted_stock_is_repaired(panel):
    assert [r.lot for r in stock.repaired_stock(panel, only=F.col("lot") == 1).collect()] == [1]


def test_offices_are_found_once_for_their_comparables(spark):
    assert "Relation [src_row" not in plan_of(jobs.nearest_conversions(spark, data_dir("sf0.001")))


def test_years_of_a_lot_come_together_before_they_are_sorted(panel):
    assert "RebalancePartitions" in plan_of(summaries.newest_row_per_lot(panel))


def test_only_repeated_lot_years_are_compared(panel):
    assert "LeftSemi" in plan_of(summaries.duplicate_lot_years(panel))


def test_a_year_is_written_by_one_task(spark, folder):
    jobs.ingest_lot_panel(spark, folder)
    assert len(spark.table("lot_panel").inputFiles()) == 3


def test_panel_files_are_numbered_without_a_shuffle(spark, tmp_path):
    names = [f.name for f in PANEL_SCHEMA if f.name != "src_row"]
    for k in range(3):
        (tmp_path / f"{k}.csv").write_text("\n".join([",".join(names), *(",".join([str(2000 + k), *["NA"] * (len(names) - 1)]) for _ in range(k + 2))]))
    found = read_panel_csv(spark, str(tmp_path))
    assert "row_number" not in plan_of(found)
    assert sorted((r.src_row, r.year) for r in found.collect()) == list(enumerate([2000] * 2 + [2001] * 3 + [2002] * 4, 1))


def test_few_keys_are_sent_to_the_rows(panel, monkeypatch):
    keys = panel.where("lot < 4").select("lot_key")
    few = ordering.rows_of(panel, keys, "lot_key")
    monkeypatch.setattr(ordering, "BROADCAST_KEYS", 0)
    many = ordering.rows_of(panel, keys, "lot_key")
    assert "broadcast" in plan_of(few) and "broadcast" not in plan_of(many)
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == 12


def test_a_merge_writes_its_rows_once(spark, folder):
    table = updates.create_panel_table(spark.read.parquet(f"{folder}/tax_lots.parquet"), "panel_merged_once")
    changes = spark.table(table).where("lot = 1").withColumns({"update_id": F.lit(1).cast("long"), "received_at": F.current_timestamp(), "lat": F.lit(1.0)})
    root = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = set(os.listdir(root))
    updates.merge_into_table(spark, table, changes)
    assert set(os.listdir(root)) <= before
    assert spark.table(table).count() == 30 and spark.table(table).where("lat = 1").count() == 3


def test_addresses_are_put_together_before_they_are_spelled_out(spark, panel):
    filings = spark.createDataFrame([(1, None, "1 main street", "1", 5)], "permit_id int, bbl long, address string, zip_code string, building_id int")
    plan = plan_of(permits.match_permits(filings, panel))
    before = plan[plan.rindex("Aggregate [address") :].split("\n", 1)[1]
    assert "address" in before and "STREET" not in before
    assert [r.match for r in permits.match_permits(filings, panel).collect()] == ["ambiguous"]


def test_permits_take_one_pass_over_the_panel(spark, panel):
    filings = spark.createDataFrame([(1, None, "1 main street", "1", 5)], "permit_id int, bbl long, address string, zip_code string, building_id int")
    assert "Relation [" not in plan_of(permits.match_permits(filings, panel))
