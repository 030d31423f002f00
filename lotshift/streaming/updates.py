"""Structured Streaming jobs over the feed of panel deliveries.

Both jobs keep their progress in a checkpoint folder, so a stopped job
restarts where it left off.  Each trigger emits only the keys it changed, and
:func:`upsert_buckets` writes them into a table partitioned by a hash of the
key, rewriting only the touched buckets; a micro-batch replayed after a
failure writes the same rows again.

* :func:`current_deliveries` keeps, per (bbl, year), the delivery received
  last (ties to the smaller ``update_id``) and the number of deliveries.
  Spark's state store holds one row per key; the winner is chosen with
  ``max_by`` over (received_at, -update_id), which is order-independent, so
  the result does not depend on arrival order or batch boundaries.  Each
  trigger upserts only the changed keys into the output table.
* :func:`arrivals_by_week` counts deliveries per calendar week of arrival
  (weeks start Monday 00:00 UTC), separating restatements of years before
  ``new_year`` from new-year rows, and counts the distinct keys per week from
  a state of one row per (week, key).  Each trigger corrects the weeks that it
  changed in the output table, however late their deliveries come.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotshift.plans.updates import latest_deliveries
from lotshift.schema import SNAPSHOT_COLUMNS, UPDATES_SCHEMA
from lotshift.session import checkpoint_dir, cut_lineage, table_name
from lotshift.sources.sinks import switch_partitions, write_table

DELIVERY_COLUMNS = ["update_id", "received_at", *SNAPSHOT_COLUMNS, "n_deliveries"]
WEEK_COLUMNS = ["week_start", "n_updates", "n_restated", "n_new_year", "n_keys"]
KEY_COLUMNS = ["week_start", "bbl", "year", "n", "n_restated", "n_new_year"]

SOURCE_PROPERTY, PROGRESS_PROPERTY = "lotshift.source", "lotshift.progress"

# Spark's tumbling windows start at the Unix epoch, a Thursday; shifting them
# by four days makes each window a Monday-to-Monday week.
WEEK = "7 days"
MONDAY_SHIFT = "4 days"


def read_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery files under ``path`` as a stream with the declared schema.

    ``path`` is normally a folder that receives new files; a single file is
    read as a one-file source.
    """
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(location).isFile():
        # A file source lists a folder; a glob that matches just this file
        # keeps the folder as the base of the listing.
        reader = reader.option("basePath", os.path.dirname(path))
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh progress folder for a job that should start from the beginning."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def progress_of(spark: SparkSession, table: str, source: str) -> str:
    """The progress folder to go on with: the one that ``table`` was last filled
    from ``source`` with, or a new one if it is missing or holds another source."""
    full = table_name(spark, table)
    if spark.catalog.tableExists(full):
        noted = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
        if noted.get(SOURCE_PROPERTY) == source and PROGRESS_PROPERTY in noted:
            return noted[PROGRESS_PROPERTY]
    return new_checkpoint(spark, table)


def note_progress(spark: SparkSession, full: str, source: str, progress: str) -> None:
    """Note with table ``full`` which source fills it and where the progress is kept."""
    values = {SOURCE_PROPERTY: source, PROGRESS_PROPERTY: progress}
    quoted = ", ".join("'{}' = '{}'".format(k, v.replace("\\", "\\\\").replace("'", "\\'")) for k, v in values.items())
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ({quoted})")


def upsert_buckets(batch: DataFrame, full: str, keys: list[str], columns: list[str], buckets: int, batch_id: int) -> None:
    """Upsert the changed rows of one micro-batch into table ``full``.

    The table is partitioned by a hash bucket of ``keys``; only the buckets
    the batch touches are read, merged (changed keys replaced) and rewritten.
    Batch 0 of a fresh stream replaces the table.  A bucket is whole at all
    times, before or after the batch, and replaying a batch writes the same rows
    again, so a restart after a stop at any moment gives the same table.
    """
    session = batch.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    changed = batch.select(*columns, bucket)
    if batch_id == 0 or not session.catalog.tableExists(full):
        write_table(changed.write.mode("overwrite").partitionBy("bucket").format("parquet"), session, full)
        return
    # At most `buckets` values.
    touched = [r[0] for r in changed.select("bucket").distinct().collect()]
    if not touched:
        return
    current = session.table(full).where(F.col("bucket").isin(touched))
    kept = current.join(changed.select(*keys), [current[k].eqNullSafe(changed[k]) for k in keys], "left_anti")
    switch_partitions(cut_lineage(kept.unionByName(changed)), full)


def current_deliveries(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> str:
    """Run the current-delivery stream over all available input and stop.

    The stream emits only the keys each micro-batch changes (update mode);
    they are upserted into ``table``, partitioned by a hash of the key, so a
    trigger rewrites only the buckets it touches.  ``progress`` is the
    checkpoint folder of the stream.
    """
    full = table_name(spark, table)
    agg = latest_deliveries(read_deliveries(spark, source, max_files_per_trigger), with_count=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upsert_buckets(batch, full, ["bbl", "year"], DELIVERY_COLUMNS, buckets, batch_id)
        batch.unpersist()
        if batch_id == 0:
            note_progress(batch.sparkSession, full, source, progress)

    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", progress)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The sink wrote through the stream's own session; drop cached listings.
    spark.catalog.refreshTable(full)
    return full


def current_deliveries_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-delivery table (plain or qualified name) without its bucket column."""
    name = table if "." in table else table_name(spark, table)
    return spark.table(name).select(*DELIVERY_COLUMNS)


def weekly_counts(keys: DataFrame) -> DataFrame:
    """Per week: deliveries, restatements, new-year rows and distinct keys,
    from per-(week, bbl, year) counts."""
    return keys.groupBy("week_start").agg(
        F.sum("n").alias("n_updates"),
        F.sum("n_restated").alias("n_restated"),
        F.sum("n_new_year").alias("n_new_year"),
        F.count(F.lit(1)).alias("n_keys"),
    )


def arrivals_by_week(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    new_year: int = 2018,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> str:
    """Run the weekly-arrivals stream over all available input and stop.

    ``table`` holds each week once, with the counts of all deliveries so far.
    They come from table ``<table>_keys``, one row per week and key.
    """
    full = table_name(spark, table)
    keys_table = table_name(spark, f"{table}_keys")
    rows = read_deliveries(spark, source, max_files_per_trigger)
    week = F.window("received_at", WEEK, WEEK, MONDAY_SHIFT).getField("start").alias("week_start")
    per_key = rows.groupBy(week, "bbl", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("year") < new_year).alias("n_restated"),
        F.count_if(F.col("year") >= new_year).alias("n_new_year"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upsert_buckets(batch, keys_table, ["week_start", "bbl", "year"], KEY_COLUMNS, buckets, batch_id)
        changed = batch.sparkSession.table(keys_table).join(batch.select("week_start").distinct(), "week_start", "left_semi")
        upsert_buckets(weekly_counts(changed), full, ["week_start"], WEEK_COLUMNS, 1, batch_id)
        batch.unpersist()
        if batch_id == 0:
            note_progress(batch.sparkSession, full, source, progress)

    query = (
        per_key.writeStream.outputMode("update")
        .option("checkpointLocation", progress)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The sink wrote through the stream's own session; drop cached listings.
    spark.catalog.refreshTable(keys_table)
    if spark.catalog.tableExists(full):
        spark.catalog.refreshTable(full)
    return full


def weekly_result(spark: SparkSession, table: str) -> DataFrame:
    """All weeks seen so far, as in the output table."""
    return spark.table(table_name(spark, table)).select(*WEEK_COLUMNS)
