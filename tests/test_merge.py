"""The in-place merge keeps untouched partitions and can be rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotshift import jobs
from lotshift.plans.updates import MERGED_COLUMNS, create_panel_table, merge_into_table, merge_updates
from lotshift.sources import sinks
from tests.conftest import data_dir, rows_of_spark


def test_merge_touching_some_years(spark):
    path = data_dir("sf0.001")
    panel = jobs.raw_panel(spark, path)
    updates = jobs.updates(spark, path).where(F.col("year").isin(2005, 2018))
    table = create_panel_table(panel, "merge_some_years")
    merge_into_table(spark, table, updates)
    expected = rows_of_spark(merge_updates(panel, updates).select(*MERGED_COLUMNS))
    assert rows_of_spark(spark.table(table).select(*MERGED_COLUMNS)) == expected
    merge_into_table(spark, table, updates)
    assert rows_of_spark(spark.table(table).select(*MERGED_COLUMNS)) == expected


def _files_by_partition(spark, table):
    """Data files of the table grouped by their year partition folder."""
    out = {}
    for path in spark.table(table).inputFiles():
        year = int(path.split("year=")[1].split("/")[0])
        out.setdefault(year, set()).add(path)
    return out


def test_merge_rewrites_only_touched_partitions(spark):
    path = data_dir("odd")
    panel = jobs.raw_panel(spark, path)
    updates = jobs.updates(spark, path).where(F.col("year") == 2010)
    table = create_panel_table(panel, "merge_touched_only", buckets=8)
    before = _files_by_partition(spark, table)
    merge_into_table(spark, table, updates, buckets=8)
    spark.catalog.refreshTable(table)
    after = _files_by_partition(spark, table)
    assert before.keys() == after.keys()
    assert all(after[year] == before[year] for year in before if year != 2010)
    assert after[2010] != before[2010]
    expected = rows_of_spark(merge_updates(panel, updates).select(*MERGED_COLUMNS))
    assert rows_of_spark(spark.table(table).select(*MERGED_COLUMNS)) == expected


def test_a_merge_that_stops_loses_nothing(spark, monkeypatch):
    path = data_dir("sf0.001")
    panel = jobs.raw_panel(spark, path)
    updates = jobs.updates(spark, path).where(F.col("year").isin(2005, 2018))
    table = create_panel_table(panel, "merge_stopped", buckets=2)
    point = sinks.point_partition

    def stop_at_2018(session, table, values, *place):
        if "year=2018" in values:
            raise RuntimeError("stopped")
        point(session, table, values, *place)

    monkeypatch.setattr(sinks, "point_partition", stop_at_2018)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_into_table(spark, table, updates, buckets=2)
    spark.catalog.refreshTable(table)
    keys = ["bbl", "year"]
    assert jobs.raw_panel(spark, path).select(*keys).exceptAll(spark.table(table).select(*keys)).distinct().join(
        updates.select(*keys), keys, "left_anti").isEmpty()
    monkeypatch.undo()
    merge_into_table(spark, table, updates, buckets=2)
    assert rows_of_spark(spark.table(table).select(*MERGED_COLUMNS)) == rows_of_spark(merge_updates(panel, updates).select(*MERGED_COLUMNS))
