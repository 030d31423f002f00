"""Reports kept current over streamed deliveries equal reports of the merged panel."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from lotshift import jobs
from lotshift.plans.conversions import history_rows
from lotshift.plans.panel import normalize_lots
from lotshift.plans.reports import REPORT_TABLES, write_reports
from lotshift.plans.stock import stock_rows
from lotshift.streaming.refresh import affected_slice, buckets_of, panel_with_deliveries, refresh_reports, replace_buckets
from lotshift.streaming.updates import new_checkpoint, progress_of
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_matches_batch_reports(spark, folder):
    source = data_dir(folder)
    folder = tempfile.mkdtemp(prefix="refresh-input-")
    for name in ("tax_lots", "zone_features"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    updates = jobs.updates(spark, source)
    out = os.path.join(folder, "lot_updates.parquet")
    # Newest deliveries first, in three files, so later batches hold older rows.
    updates.repartitionByRange(3, updates["received_at"].desc()).write.parquet(out)
    for i, f in enumerate(sorted(p for p in os.listdir(out) if p.endswith(".parquet"))):
        os.utime(os.path.join(out, f), (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))

    progress = new_checkpoint(spark, "refresh")
    counts = refresh_reports(spark, folder, progress, prefix="live_", max_files_per_trigger=1)
    assert progress_of(spark, "live_panel", out) == progress
    # Without new deliveries, a later run leaves the reports as they are.
    assert refresh_reports(spark, folder, progress, prefix="live_") == counts

    panel = normalize_lots(panel_with_deliveries(jobs.raw_panel(spark, source), updates))
    zones = jobs.zone_layer(spark, source)
    write_reports(panel, zones, prefix="batch_")
    for table, _ in REPORT_TABLES.values():
        spark.catalog.refreshTable(f"live_{table}")
        assert rows_of_spark(spark.table(f"live_{table}")) == rows_of_spark(spark.table(f"batch_{table}"))
    # The history and stock patched batch by batch equal those of the merged panel.
    assert rows_of_spark(spark.table("live_history").drop("bucket")) == rows_of_spark(history_rows(panel, zones))
    assert rows_of_spark(spark.table("live_stock").drop("bucket")) == rows_of_spark(stock_rows(panel, zones))
    shutil.rmtree(folder)


def test_affected_slice_is_the_connected_part(spark):
    # Made-up keys: lots a, b share site S; b also has rows in site T; c sits
    # alone in U; d in T.  From lot a the whole of {S, T} x {a, b, d} is reached.
    edges = [("a", "S"), ("b", "S"), ("b", "T"), ("d", "T"), ("c", "U"), ("a", "S")]
    panel = spark.createDataFrame(edges, "lot_key string, site_key string")
    seeds_lots = spark.createDataFrame([("a",)], "lot_key string")
    seeds_sites = spark.createDataFrame([("V",)], "site_key string")
    sites, lots = affected_slice(panel, seeds_lots, seeds_sites)
    assert {r[0] for r in sites.collect()} == {"S", "T", "V"}
    assert {r[0] for r in lots.collect()} == {"a", "b", "d"}


def test_only_buckets_with_rows_of_the_sites_are_read(spark):
    # Made-up keys: the rows of site S lie in two buckets, W has none.
    links = spark.createDataFrame([("a", "S", 3), ("b", "S", 0), ("c", "T", 5)], "lot_key string, site_key string, bucket int")
    chosen = lambda *sites: buckets_of(links, spark.createDataFrame([(s,) for s in sites], "site_key string"))
    assert (chosen("S", "W"), chosen("T"), chosen("W")) == ([0, 3], [5], [])


def test_replace_buckets_clears_emptied_buckets(spark):
    rows = spark.createDataFrame([(i, i % 4) for i in range(12)], "id long, bucket int")
    rows.write.mode("overwrite").partitionBy("bucket").format("parquet").saveAsTable("bucket_probe")
    # Bucket 1 gets new rows, bucket 3 loses all of its rows, 0 and 2 are untouched.
    fresh = spark.createDataFrame([(101, 1), (105, 1)], "id long, bucket int")
    replace_buckets(fresh, "default.bucket_probe", [1, 3])
    got = sorted(tuple(r) for r in spark.table("bucket_probe").collect())
    assert got == sorted([(0, 0), (4, 0), (8, 0), (2, 2), (6, 2), (10, 2), (101, 1), (105, 1)])
