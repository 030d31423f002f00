"""The delivery streams give the same result for any batch split and after a restart."""

from __future__ import annotations

import os
import tempfile

import pytest

from lotshift import jobs
from lotshift.sources import sinks
from lotshift.streaming import updates as stream
from tests.conftest import data_dir, rows_of_spark


def split_files(spark, parts: int, newest_first: bool = True) -> tuple[str, list[str]]:
    """The smallest delivery table written as `parts` files, by default with
    the newest deliveries in the first file (the worst arrival order)."""
    updates = jobs.updates(spark, data_dir("sf0.001"))
    order = updates["received_at"].desc() if newest_first else updates["received_at"].asc()
    folder = tempfile.mkdtemp(prefix="deliveries-")
    out = os.path.join(folder, "all")
    updates.repartitionByRange(parts, order).write.parquet(out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    # The file source takes files oldest first; give them distinct times.
    for i, f in enumerate(files):
        os.utime(os.path.join(out, f), (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    return out, files


def test_current_deliveries_any_batch_split(spark):
    whole = stream.current_deliveries(
        spark, os.path.join(data_dir("sf0.001"), "lot_updates.parquet"), "t_whole", stream.new_checkpoint(spark, "w")
    )
    expected = rows_of_spark(stream.current_deliveries_table(spark, whole))
    folder, files = split_files(spark, 4)
    assert len(files) > 1
    split = stream.current_deliveries(spark, folder, "t_split", stream.new_checkpoint(spark, "s"), max_files_per_trigger=1)
    assert rows_of_spark(stream.current_deliveries_table(spark, split)) == expected


def test_current_deliveries_restart(spark):
    folder, files = split_files(spark, 4)
    live = tempfile.mkdtemp(prefix="arrivals-")
    progress = stream.new_checkpoint(spark, "r")
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(live, f))
    stream.current_deliveries(spark, live, "t_restart", progress)
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(live, f))
    restarted = stream.current_deliveries(spark, live, "t_restart", progress)
    whole = stream.current_deliveries(spark, folder, "t_all", stream.new_checkpoint(spark, "a"))
    assert rows_of_spark(stream.current_deliveries_table(spark, restarted)) == rows_of_spark(stream.current_deliveries_table(spark, whole))


@pytest.mark.parametrize("job, table", [(jobs.stream_lot_updates, "lot_updates_current"), (jobs.update_arrivals_by_week, "update_arrivals")])
def test_jobs_go_on_where_they_stopped(spark, job, table):
    folder, files = split_files(spark, 4)
    tables = tempfile.mkdtemp(prefix="arrivals-")
    live = os.path.join(tables, "lot_updates.parquet")
    os.mkdir(live)
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(live, f))
    job(spark, tables)
    progress = stream.progress_of(spark, table, live)
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(live, f))
    resumed = rows_of_spark(job(spark, tables))
    assert stream.progress_of(spark, table, live) == progress
    assert stream.progress_of(spark, table, folder) != progress
    # Another source replaces the table.
    whole = rows_of_spark(job(spark, data_dir("sf0.001")))
    assert resumed == whole


def test_weekly_arrivals_any_batch_split(spark):
    folder, _ = split_files(spark, 4)
    stream.arrivals_by_week(spark, folder, "wk_split", stream.new_checkpoint(spark, "ws"), max_files_per_trigger=1)
    split = rows_of_spark(stream.weekly_result(spark, "wk_split"))
    stream.arrivals_by_week(spark, folder, "wk_whole", stream.new_checkpoint(spark, "ww"))
    whole = rows_of_spark(stream.weekly_result(spark, "wk_whole"))
    assert split == whole


def test_each_week_stands_once_when_deliveries_arrive_in_order(spark):
    folder, _ = split_files(spark, 4, newest_first=False)
    stream.arrivals_by_week(spark, folder, "wk_ordered", stream.new_checkpoint(spark, "wo"), max_files_per_trigger=1)
    ordered = rows_of_spark(spark.table("wk_ordered").select(*stream.WEEK_COLUMNS))
    stream.arrivals_by_week(spark, folder, "wk_once", stream.new_checkpoint(spark, "w1"))
    assert ordered == rows_of_spark(stream.weekly_result(spark, "wk_once"))
    assert sum(ordered.values()) == len({row[0] for row in ordered})


@pytest.mark.parametrize("run, read", [
    (stream.current_deliveries, stream.current_deliveries_table), (stream.arrivals_by_week, stream.weekly_result)])
def test_a_stop_while_buckets_are_replaced_loses_nothing(spark, monkeypatch, run, read):
    folder, _ = split_files(spark, 3)
    name, progress = f"t_stopped_{run.__name__}", stream.new_checkpoint(spark, "x")
    point, left = sinks.point_partition, [3]

    def stop_later(*args):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("stopped")
        point(*args)

    monkeypatch.setattr(sinks, "point_partition", stop_later)
    with pytest.raises(Exception, match="stopped"):
        run(spark, folder, name, progress, max_files_per_trigger=1, buckets=8)
    monkeypatch.undo()
    run(spark, folder, name, progress, max_files_per_trigger=1, buckets=8)
    run(spark, folder, f"{name}_whole", stream.new_checkpoint(spark, "y"))
    assert rows_of_spark(read(spark, name)) == rows_of_spark(read(spark, f"{name}_whole"))
