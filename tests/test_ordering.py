"""Ordered operators against plain windows, with one key holding most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotshift.operators.ordering import (
    CHRONO,
    NEWEST,
    flag_first,
    global_rank,
    join_back,
    keep_first,
    median_by_key,
    previous_values_balanced,
    sequence_number_balanced,
    sort_columns,
)
from tests.conftest import rows_of_spark


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key "hot" holds about 60% of them; years repeat and some values are NULL.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(200)}"
        value = None if rnd.random() < 0.1 else float(rnd.randrange(1000))
        rows.append((i, key, 2003 + rnd.randrange(16), value))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "src_row long, key string, year int, value double")


def test_sequence_number_balanced(skewed):
    w = Window.partitionBy("key").orderBy(*sort_columns(CHRONO))
    expected = skewed.withColumn("seq", F.row_number().over(w))
    got = sequence_number_balanced(skewed, ["key"], CHRONO, "seq", partitions=13)
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)


def test_previous_values_balanced(skewed):
    w = Window.partitionBy("key").orderBy(*sort_columns(CHRONO))
    expected = skewed.withColumns({"prev": F.lag("value").over(w), "prev_row": F.lag("src_row").over(w)})
    got = previous_values_balanced(skewed, ["key"], CHRONO, {"prev": "value", "prev_row": "src_row"}, partitions=13)
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)


def test_first_rows(skewed):
    w = Window.partitionBy("key").orderBy(*sort_columns(NEWEST))
    expected = skewed.withColumn("first", F.row_number().over(w) == 1)
    assert rows_of_spark(flag_first(skewed, ["key"], NEWEST, "first")) == rows_of_spark(expected)
    kept = keep_first(skewed, ["key"], NEWEST)
    assert rows_of_spark(kept) == rows_of_spark(expected.where("first").drop("first"))


def test_global_rank(skewed):
    order = (("value", "desc"), ("src_row", "asc"))
    expected = skewed.withColumn("rank", F.row_number().over(Window.orderBy(*sort_columns(order))))
    got = global_rank(skewed, order, "rank", partitions=9)
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)


@pytest.mark.parametrize("keys", [["key"], ["key", "year"]])
def test_median_by_key(spark, skewed, keys):
    # Made-up extras: a key without values and a NULL key.
    more = spark.createDataFrame([(-1, "none", 2003, None), (-2, None, 2003, 4.0), (-3, None, 2003, 7.0)], skewed.schema)
    rows = skewed.unionByName(more)
    expected = rows.groupBy(*keys).agg(F.median("value").alias("median"))
    assert rows_of_spark(median_by_key(rows, keys, "value", partitions=13)) == rows_of_spark(expected)


def test_join_back_splits_a_large_key(spark, skewed):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        counts = skewed.groupBy("key").agg(F.count("*").alias("n"))
        joined = join_back(skewed.repartition(8), counts, ["key"])
        assert len(joined.collect()) == 3000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
