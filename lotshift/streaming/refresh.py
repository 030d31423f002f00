"""Reports kept current while panel deliveries stream in.

A Structured Streaming aggregation holds the winning delivery of every
(bbl, year) in Spark's state store; the winner is order-independent, so any
arrival order and batch split lead to the same state.  Each micro-batch holds
only the keys whose winner the batch changed (update mode), and the work it
does grows with what those keys touch, not with the panel:

1. The merged panel is kept as table ``<prefix>panel``, partitioned by a hash
   bucket of ``bbl``.  Only the buckets of the changed keys are read and
   merged.
2. A changed lot-year can alter any site that holds a row of its lot, and a
   site's history reads every row of its lots (area donors, the lot's
   neighborhood, the first row per lot-year).  The affected sites and lots
   are closed under "shares a row" until nothing new is added, starting from
   the lots and sites of the changed rows before and after the change.  The
   closure reads table ``<prefix>links``, the distinct (lot, site) pairs the
   panel has held, with the bucket of their rows: one row per pair instead of
   one per lot-year.  Pairs are only ever added; a pair a later delivery made
   stale can only widen the slice, and a wider slice is recomputed just as
   exactly.  Only the buckets that hold rows of the slice are read.
3. The repaired history and the located stock are recomputed for that slice
   only and replace it in tables ``<prefix>history`` (bucketed by site) and
   ``<prefix>stock`` (bucketed by lot), rewriting only the buckets of the
   slice; the four reports are rebuilt from those two tables, which hold only
   gated sites and stock-year lots.

Every write replaces whole tables or partitions with rows computed from the
tables as they were before the batch, and the panel is written last, so a
micro-batch replayed after a failure at any step writes the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotshift.config import SCRIPT, Rules
from lotshift.plans.conversions import history_rows
from lotshift.plans.panel import normalize_lots
from lotshift.plans.reports import build_reports, save_reports
from lotshift.plans.stock import stock_rows
from lotshift.plans.updates import KEY, MERGED_COLUMNS, latest_deliveries, merge_updates
from lotshift.schema import PANEL_COLUMNS
from lotshift.session import cut_lineage, table_name
from lotshift.sources.sinks import switch_partitions, write_table
from lotshift.sources.tables import read_panel, table_path
from lotshift.sources.zones import parse_zone_features, read_zone_features
from lotshift.streaming.updates import note_progress, read_deliveries

# Rows of lot-years new to the panel sort after every input row: their
# position is this offset plus their delivery id.
NEW_ROW_OFFSET = 1 << 62


def panel_with_deliveries(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """The raw panel with the winning deliveries applied, every row with a
    position (``src_row``) so "first row" rules stay exact."""
    return positioned(merge_updates(panel, winners))


def positioned(merged: DataFrame) -> DataFrame:
    """Merged panel rows (``src_row`` NULL for lot-years new to the panel) as
    raw panel rows with a position."""
    position = F.coalesce(F.col("src_row"), F.lit(NEW_ROW_OFFSET) + F.col("update_id"))
    return merged.withColumn("src_row", position).select(*PANEL_COLUMNS)


def key_bucket(buckets: int, key: str = "bbl") -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def replace_buckets(rows: DataFrame, table: str, touched: list[int]) -> None:
    """Make the ``touched`` buckets of ``table`` hold exactly ``rows`` (which
    carry a ``bucket`` column and lie in those buckets).

    The rows are materialized first, each bucket is switched to its new files,
    and touched buckets left without rows are dropped, so a bucket whose last
    site or lot went away does not keep stale rows.
    """
    session = rows.sparkSession
    staged = cut_lineage(rows)
    # At most len(touched) values.
    present = {r[0] for r in staged.select("bucket").distinct().collect()}
    switch_partitions(staged, table)
    for bucket in sorted(set(touched) - present):
        session.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (bucket = {int(bucket)})")
    session.catalog.refreshTable(table)


def _save_bucketed(rows: DataFrame, table: str, key: str, buckets: int) -> None:
    bucketed = rows.withColumn("bucket", key_bucket(buckets, key))
    write_table(bucketed.write.mode("overwrite").partitionBy("bucket").format("parquet"), rows.sparkSession, table)


def _patch(table: DataFrame, name: str, key: str, changed: DataFrame, fresh: DataFrame, buckets: int) -> None:
    """Replace the rows of the ``changed`` keys in bucketed table ``name``
    with ``fresh``, rewriting only the buckets those keys hash to."""
    # At most `buckets` values.
    touched = [r[0] for r in changed.select(key_bucket(buckets, key)).distinct().collect()]
    if not touched:
        return
    kept = table.where(F.col("bucket").isin(touched)).join(changed, key, "left_anti").select(*table.columns)
    replace_buckets(kept.unionByName(fresh.withColumn("bucket", key_bucket(buckets, key))), name, touched)


def affected_slice(links: DataFrame, seed_lots: DataFrame, seed_sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sites, lots) reachable from the seeds through ``links`` (``lot_key``,
    ``site_key`` pairs: panel rows, or the distinct pairs they hold): a site
    brings in the lots linked to it and a lot its sites, until a round adds
    nothing.  Each round is two semi joins against the links; the sets are
    checkpointed so rounds do not stack lineage."""
    edges = links.select("lot_key", "site_key")
    sites = cut_lineage(seed_sites.select("site_key").distinct())
    lots = cut_lineage(seed_lots.select("lot_key").distinct())
    sizes = (sites.count(), lots.count())
    while True:
        lots = cut_lineage(
            lots.unionByName(edges.join(sites, "site_key", "left_semi").select("lot_key")).distinct()
        )
        sites = cut_lineage(
            sites.unionByName(edges.join(lots, "lot_key", "left_semi").select("site_key")).distinct()
        )
        grown = (sites.count(), lots.count())
        if grown == sizes:
            return sites, lots
        sizes = grown


def panel_links(panel: DataFrame, buckets: int) -> DataFrame:
    """The distinct lots and sites of normalized panel rows, and the buckets that hold their rows."""
    return panel.select("lot_key", "site_key", key_bucket(buckets)).distinct()


def buckets_of(links: DataFrame, sites: DataFrame) -> list[int]:
    """The panel buckets that hold rows of ``sites``; at most as many values as there are buckets."""
    return sorted(r[0] for r in links.join(sites, "site_key", "left_semi").select("bucket").distinct().collect())


def _rebuild_all(
    session: SparkSession, base: DataFrame, winners: DataFrame, zones: DataFrame, names: dict[str, str], rules: Rules, buckets: int
) -> None:
    merged = merge_updates(base, winners).select(*MERGED_COLUMNS, key_bucket(buckets))
    write_table(merged.write.mode("overwrite").partitionBy("bucket").format("parquet"), session, names["panel"])
    panel = normalize_lots(positioned(session.table(names["panel"])))
    write_table(panel_links(panel, buckets).write.mode("overwrite").format("parquet"), session, names["links"])
    _save_bucketed(history_rows(panel, zones, rules), names["history"], "site_key", buckets)
    _save_bucketed(stock_rows(panel, zones, rules), names["stock"], "lot_key", buckets)


def _apply_changes(
    session: SparkSession, winners: DataFrame, zones: DataFrame, names: dict[str, str], rules: Rules, buckets: int
) -> None:
    # At most `buckets` values.
    touched = [r[0] for r in winners.select(key_bucket(buckets)).distinct().collect()]
    if not touched:
        return
    stored = session.table(names["panel"])
    current = stored.where(F.col("bucket").isin(touched))
    merged = cut_lineage(merge_updates(current, winners).select(*MERGED_COLUMNS, key_bucket(buckets)))
    keys = winners.select(*KEY)
    before = normalize_lots(positioned(current.join(keys, KEY, "left_semi")))
    # Deliveries without a key replace nothing, but their rows can bring in sites too.
    added = merged.where(F.col("bbl").isNull()).join(winners.where(F.col("bbl").isNull()).select("update_id"), "update_id", "left_semi")
    after_rows = normalize_lots(positioned(merged.join(keys, KEY, "left_semi").unionByName(added.select(*merged.columns))))
    seed_lots = before.select("lot_key").unionByName(after_rows.select("lot_key"))
    seed_sites = before.select("site_key").unionByName(after_rows.select("site_key"))

    new_links = cut_lineage(panel_links(after_rows, buckets))
    links = session.table(names["links"]).unionByName(new_links)
    sites, lots = affected_slice(links, seed_lots, seed_sites)
    others = stored.where(F.col("bucket").isin([b for b in buckets_of(links, sites) if b not in touched]))
    panel = normalize_lots(positioned(others.unionByName(merged)))
    rows = cut_lineage(panel.join(sites, "site_key", "left_semi"))
    history = session.table(names["history"])
    stock = session.table(names["stock"])
    _patch(history, names["history"], "site_key", sites, history_rows(rows, zones, rules), buckets)
    _patch(stock, names["stock"], "lot_key", lots, stock_rows(rows, zones, rules), buckets)
    new_links.write.mode("append").insertInto(names["links"])
    switch_partitions(merged, names["panel"])


def refresh_reports(
    spark: SparkSession,
    tables_dir: str,
    progress: str,
    rules: Rules = SCRIPT,
    prefix: str = "live_",
    max_files_per_trigger: int | None = None,
    buckets: int = 16,
) -> dict[str, int]:
    """Run the refresh over all deliveries available now and stop; returns
    the report row counts after the last delivery.

    The first micro-batch of a fresh ``progress`` folder builds the tables
    from the panel; later ones apply only what changed.  ``buckets`` sets how
    finely the panel, history and stock tables are split: more buckets mean
    less rewritten per trigger and more files; a very large panel wants
    hundreds or thousands.
    """
    source = table_path(tables_dir, "lot_updates")
    deliveries = read_deliveries(spark, source, max_files_per_trigger)
    current = latest_deliveries(deliveries, keyless=True)
    names = {part: table_name(spark, f"{prefix}{part}") for part in ("panel", "links", "history", "stock")}
    counts: dict[str, int] = {}

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changes = cut_lineage(batch)  # read several times
        zones = cut_lineage(parse_zone_features(read_zone_features(session, table_path(tables_dir, "zone_features"))))
        if batch_id == 0 or not session.catalog.tableExists(names["panel"]):
            base = read_panel(session, table_path(tables_dir, "tax_lots"))
            _rebuild_all(session, base, changes, zones, names, rules, buckets)
            note_progress(session, names["panel"], source, progress)
        else:
            _apply_changes(session, changes, zones, names, rules, buckets)
        publish(session)

    def publish(session: SparkSession) -> None:
        for name in names.values():
            session.catalog.refreshTable(name)
        history = session.table(names["history"]).drop("bucket")
        stock = session.table(names["stock"]).drop("bucket")
        counts.update(save_reports(build_reports(history, stock, rules), prefix))

    query = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", progress)
        .foreachBatch(refresh)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for name in names.values():
        spark.catalog.refreshTable(name)
    if not counts:  # nothing new was delivered
        publish(spark)
    return counts
