"""Upserting late panel deliveries into the panel.

A delivery restates a lot-year, identified by the raw key ``bbl`` and ``year``
compared exactly.  For each key the winning delivery is the one received
last, ties going to the smaller ``update_id``; it replaces every panel row of
that key, repeats and second rows included.  Rows without ``bbl`` never
match anything and are kept as they are.

Winners are found with one partial aggregation per key, and the panel side
uses an anti join and a grouped minimum, so a key holding many panel rows is
split by adaptive execution instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotshift.schema import PANEL_COLUMNS, SNAPSHOT_COLUMNS
from lotshift.session import table_name
from lotshift.sources.sinks import switch_partitions, write_table

MERGED_COLUMNS = ["src_row", "update_id", *SNAPSHOT_COLUMNS]
KEY = ["bbl", "year"]


def latest_deliveries(updates: DataFrame, with_count: bool = False, keyless: bool = False) -> DataFrame:
    """One row per non-NULL (bbl, year): the columns of the winning delivery,
    and with ``with_count`` the number of deliveries of the key.  With
    ``keyless``, also one row per distinct content of deliveries without
    ``bbl``."""
    cols = ["update_id", "received_at", *SNAPSHOT_COLUMNS]
    order = F.struct(F.col("received_at"), (-F.col("update_id")).alias("u"))
    aggs = [F.max_by(F.struct(*cols), order).alias("__w")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_deliveries"))
    if keyless:
        won = updates.groupBy(*KEY, F.when(F.col("bbl").isNull(), content_hash()).alias("__content")).agg(*aggs)
    else:
        won = updates.where(F.col("bbl").isNotNull()).groupBy(*KEY).agg(*aggs)
    out = [F.col(f"__w.{c}").alias(c) for c in cols]
    return won.select(*out, *(["n_deliveries"] if with_count else []))


def content_hash() -> F.Column:
    """Hash of a row's snapshot columns; a NULL counts as different from every value at its place."""
    return F.xxhash64(*(F.struct(F.lit(i), c) for i, c in enumerate(SNAPSHOT_COLUMNS)))


def merge_updates(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """The panel (``src_row``, optional ``update_id``, snapshot columns) with
    the deliveries applied.

    Untouched rows keep their ``src_row`` (``update_id`` NULL unless already
    set); each updated key becomes one row with the winner's columns and
    ``update_id`` and the smallest ``src_row`` it replaced (NULL for a key new
    to the panel).  Deliveries without ``bbl`` are added once per distinct
    content.  Applying the same deliveries again changes nothing.
    """
    if "update_id" not in panel.columns:
        panel = panel.withColumn("update_id", F.lit(None).cast("long"))
    winners = latest_deliveries(updates)
    kept = panel.join(winners.select(*KEY), KEY, "left_anti").select(*MERGED_COLUMNS)
    replaced = panel.where(F.col("bbl").isNotNull()).groupBy(*KEY).agg(F.min("src_row").alias("src_row"))
    updated = winners.join(replaced, KEY, "left").select(*MERGED_COLUMNS)
    keyless = (
        updates.where(F.col("bbl").isNull())
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(F.min("update_id").alias("update_id"))
        .select(F.lit(None).cast("long").alias("src_row"), "update_id", *SNAPSHOT_COLUMNS)
    )
    already = panel.where(F.col("bbl").isNull() & F.col("update_id").isNotNull()).select(content_hash().alias("__content"))
    keyless = keyless.withColumn("__content", content_hash()).join(already, "__content", "left_anti").select(*MERGED_COLUMNS)
    return kept.unionByName(updated).unionByName(keyless)


def key_bucket(buckets: int) -> F.Column:
    """Hash bucket of the raw key ``bbl`` (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64("bbl"), F.lit(buckets)).cast("int").alias("bucket")


def create_panel_table(panel: DataFrame, name: str, buckets: int = 8) -> str:
    """Write the raw panel as table ``name`` partitioned by year and by a hash
    bucket of ``bbl``, with an empty ``update_id`` column; returns the
    qualified name.  Size ``buckets`` so a (year, bucket) partition holds
    about a gigabyte: the default suits a small panel, a very large one wants
    hundreds or thousands."""
    full = table_name(panel.sparkSession, name)
    rows = panel.select(*PANEL_COLUMNS).withColumn("update_id", F.lit(None).cast("long")).select(*MERGED_COLUMNS)
    rows = rows.withColumn("bucket", key_bucket(buckets))
    write_table(rows.write.mode("overwrite").partitionBy("year", "bucket").format("parquet"), panel.sparkSession, full)
    return full


def merge_into_table(spark: SparkSession, table: str, updates: DataFrame, buckets: int = 8) -> str:
    """Apply ``updates`` to the panel table made by :func:`create_panel_table`
    (with the same ``buckets``) in place.

    Only the (year, bucket) partitions holding a delivered key are read and
    rewritten; every other partition is left as it is.  The merged partitions
    are written once, to a new folder.  Each partition is switched to its new
    files once all are written, so a stop never loses rows, and because the
    merge is idempotent, a rerun after a stop leaves the same table.
    """
    touched = updates.select("year", key_bucket(buckets)).distinct()
    # At most (distinct years) x buckets rows.
    pairs = touched.collect()
    if not pairs:
        return table
    years = sorted({r["year"] for r in pairs})
    ids = sorted({r["bucket"] for r in pairs})
    stored = spark.table(table).where(F.col("year").isin(years) & F.col("bucket").isin(ids))
    current = stored.join(F.broadcast(touched), ["year", "bucket"], "left_semi")
    merged = merge_updates(current, updates).withColumn("bucket", key_bucket(buckets))
    switch_partitions(merged, table)
    return table
