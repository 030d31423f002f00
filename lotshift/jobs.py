"""Runnable jobs: one function per named query, each taking a Spark session and
the folder that holds the input tables (``tax_lots.parquet``,
``lot_updates.parquet``, ``zone_features.parquet``) and returning a DataFrame.

Jobs that the data team runs for their side effects (ingesting the panel,
writing the reports, merging updates) also write their tables to the session
catalog; see :mod:`lotshift.sources.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotshift.config import NOTEBOOK, SCRIPT, Rules
from lotshift.functions.columns import (
    borough_digit,
    class_group,
    is_office_class,
    lenient_long,
    parse_mdy,
    replace_zero,
    unpack_key,
    zero_to_null,
)
from lotshift.operators.ordering import CHRONO, NEWEST, global_rank
from lotshift.plans import account as acc
from lotshift.plans import comparables as comp
from lotshift.plans import conversions as conv
from lotshift.plans import likelihood as likely
from lotshift.plans import lineage as lin
from lotshift.plans import panel as pan
from lotshift.plans import permits as per
from lotshift.plans import quality as qual
from lotshift.plans import reports as rep
from lotshift.plans import stock as stk
from lotshift.plans import summaries as summ
from lotshift.plans import updates as upd
from lotshift.plans import zones as zq
from lotshift.schema import LOT_COLUMNS
from lotshift.session import cut_lineage
from lotshift.sources import sinks
from lotshift.sources.tables import read_panel, read_permits, read_updates, table_path
from lotshift.sources.zones import ZONE_COLUMNS, parse_zone_features, read_geojson, read_zone_features, unreadable_features
from lotshift.streaming import refresh as live
from lotshift.streaming import updates as stream

# ---------------------------------------------------------------- inputs


def raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_panel(spark, table_path(tables_dir, "tax_lots"))


def lot_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with its derived keys (see :func:`lotshift.plans.panel.normalize_lots`)."""
    return pan.normalize_lots(raw_panel(spark, tables_dir))


def zone_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_zone_features(read_zone_features(spark, table_path(tables_dir, "zone_features")))


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_updates(spark, table_path(tables_dir, "lot_updates"))


# ---------------------------------------------------------------- ingestion


def ingest_lot_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the panel, derive its keys and write it as table ``lot_panel``
    partitioned by year; returns the written table."""
    # Tasks of even size, of a year or a part of one, have little to sort and write few files.
    name = sinks.save_table(lot_panel(spark, tables_dir).hint("rebalance", "year"), "lot_panel", partition_by=["year"])
    return spark.table(name).select(*LOT_COLUMNS)


def ingest_zone_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the polygon layer into table ``zone_layer``; features whose
    geometry cannot be read go to table ``zone_layer_rejects``."""
    features = read_zone_features(spark, table_path(tables_dir, "zone_features"))
    zones = parse_zone_features(features)
    sinks.save_table(unreadable_features(features, zones), "zone_layer_rejects")
    name = sinks.save_table(zones, "zone_layer")
    return spark.table(name).select(*ZONE_COLUMNS)


def load_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Zones of a GeoJSON file; features whose geometry cannot be read go to
    table ``zone_file_rejects``."""
    features = read_geojson(spark, path)
    zones = parse_zone_features(features)
    sinks.save_table(unreadable_features(features, zones), "zone_file_rejects")
    return zones.select(*ZONE_COLUMNS)


# ---------------------------------------------------------------- column rules


def borough_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough digit of each row (exact codes, else the raw key's first character)."""
    return raw_panel(spark, tables_dir).select("src_row", "borough", borough_digit("borough", "bbl").alias("boro_code"))


def unpack_parent_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed parent keys decoded into ``digit_block_lot``."""
    return raw_panel(spark, tables_dir).select("src_row", "app_bbl", unpack_key("app_bbl").alias("parent_key"))


def parse_split_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split dates read as month/day/year with a two-digit-year pivot."""
    rows = raw_panel(spark, tables_dir).where(F.col("app_date").isNotNull())
    dt = parse_mdy("app_date")
    return rows.select("src_row", "app_date", dt.alias("app_dt"), F.year(dt).alias("app_year"))


def bbl_as_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text key read leniently as a whole number."""
    return raw_panel(spark, tables_dir).select("src_row", "bbl", lenient_long("bbl").alias("bbl_num"))


def class_group_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class group (first character) and the rest of each building class."""
    c = F.col("bldg_class")
    return raw_panel(spark, tables_dir).select(
        "src_row", "bldg_class", class_group(c).alias("class_group"), c.substr(F.lit(2), F.length(c)).alias("class_tail")
    )


def zero_area_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building area, units and parent key with the 0 sentinel as NULL."""
    return raw_panel(spark, tables_dir).select(
        "src_row",
        zero_to_null("bldg_area").alias("bldg_area"),
        zero_to_null("units_res").alias("units_res"),
        zero_to_null("app_bbl").alias("app_bbl"),
    )


def replace_zero_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residential area of exactly 0 replaced by the row's building area."""
    return raw_panel(spark, tables_dir).select("src_row", replace_zero("res_area", "bldg_area").alias("res_area_filled"))


def office_class_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each row's class is an office class; never NULL."""
    flag = is_office_class("bldg_class")
    return raw_panel(spark, tables_dir).select("src_row", flag.alias("is_office"), (~flag).alias("not_office"))


# ---------------------------------------------------------------- panel stages


def changed_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pan.changed_sites(lot_panel(spark, tables_dir))


def classify_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pan.classify_use(lot_panel(spark, tables_dir))


def site_year_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pan.site_year_area(lot_panel(spark, tables_dir))


def site_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.site_profile(site_year_area(spark, tables_dir)).select(*conv.PROFILE_COLUMNS)


def select_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cut_lineage(site_year_area(spark, tables_dir))
    return conv.select_conversions(rows, conv.site_profile(rows))


def conversion_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.conversion_history(select_conversions(spark, tables_dir))


def locate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.locate_history(conversion_history(spark, tables_dir), zone_layer(spark, tables_dir))


def repair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.history_rows(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir), SCRIPT)


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stk.current_stock(lot_panel(spark, tables_dir))


def repair_stock_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = lot_panel(spark, tables_dir)
    return stk.repair_stock_area(stk.current_stock(panel), panel)


def repair_stock_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = lot_panel(spark, tables_dir)
    return stk.repair_stock_coords(stk.repair_stock_area(stk.current_stock(panel), panel), panel)


def locate_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stk.stock_rows(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir))


# ---------------------------------------------------------------- reports


def _history_and_stock(spark: SparkSession, tables_dir: str, rules: Rules = SCRIPT):
    """The repaired history and the located stock, each materialized once
    because every report reads them more than once."""
    panel = lot_panel(spark, tables_dir)
    zones = zone_layer(spark, tables_dir)
    history = cut_lineage(conv.history_rows(panel, zones, rules))
    return history, cut_lineage(stk.stock_rows(panel, zones, rules))


def _history(spark: SparkSession, tables_dir: str, rules: Rules = SCRIPT) -> DataFrame:
    return cut_lineage(conv.history_rows(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir), rules))


def listed(spark: SparkSession, tables_dir: str, rules: Rules = SCRIPT) -> DataFrame:
    panel = lot_panel(spark, tables_dir)
    return rep.listed_conversions(conv.history_rows(panel, zone_layer(spark, tables_dir), rules), rules)


def converted_buildings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1, also written as CSV table ``converted_buildings``."""
    report = cut_lineage(rep.converted_buildings(listed(spark, tables_dir)))
    sinks.save_report(report, "converted_buildings", order_by=["rank"])
    return report


def conversion_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2, also written as tab-separated table ``conversion_share``."""
    report = cut_lineage(_share(spark, tables_dir, SCRIPT))
    sinks.save_report(report, "conversion_share", sep="\t")
    return report


def _share(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    history, stock = _history_and_stock(spark, tables_dir, rules)
    listed_rows = rep.listed_conversions(history, rules)
    if rules.share_uses_res_area:
        numerator = rep.listed_residential_area(listed_rows)
    else:
        numerator = rep.converted_by_zone(stock, listed_rows)
    return rep.conversion_share(numerator, rep.office_by_zone(stock, rules))


def conversion_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3, also written as tab-separated table ``conversion_events``."""
    history = _history(spark, tables_dir)
    report = cut_lineage(rep.conversion_events_report(history, SCRIPT))
    sinks.save_report(report, "conversion_events", sep="\t")
    return report


def converted_by_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4, also written as tab-separated table ``converted_by_year``."""
    history = _history(spark, tables_dir)
    report = cut_lineage(rep.converted_by_year(history, SCRIPT))
    sinks.save_report(report, "converted_by_year", sep="\t")
    return report


def listed_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.listed_by_zone(listed(spark, tables_dir))


def listed_area_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.listed_area_totals(listed(spark, tables_dir))


def converted_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, stock = _history_and_stock(spark, tables_dir)
    return rep.converted_by_zone(stock, rep.listed_conversions(history))


def office_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = lot_panel(spark, tables_dir)
    return rep.office_by_zone(stk.stock_rows(panel, zone_layer(spark, tables_dir)))


def latest_office_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.latest_office_totals(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir))


def converted_area_by_class_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted floor area per conversion year, previous and new building class."""
    return rep.converted_area_by_class_pair(_history(spark, tables_dir))


def history_labels_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site events labelled with address and neighborhood, all sites."""
    history = _history(spark, tables_dir)
    return rep.label_events(rep.conversion_events(history), rep.site_labels(history))


def candidate_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site with both uses, and the rule that keeps it off report 1 (or ``listed``)."""
    panel = lot_panel(spark, tables_dir)
    profile = conv.site_profile(pan.site_year_area(panel))
    history = cut_lineage(conv.history_rows(panel, zone_layer(spark, tables_dir), SCRIPT))
    return rep.candidate_outcomes(profile, history, panel)


def nearest_conversions(spark: SparkSession, tables_dir: str, count: int = 5) -> DataFrame:
    """For every office of the stock, the nearest buildings that were converted to housing."""
    stock = stk.repaired_stock(lot_panel(spark, tables_dir), only=is_office_class())
    return comp.nearest_conversions(stock, _history(spark, tables_dir), count)


def office_area_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly balance of office area per neighborhood: what entered, grew, became housing or was lost."""
    return acc.office_area_account(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir))


def notebook_converted_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.converted_buildings(listed(spark, tables_dir, NOTEBOOK))


def notebook_conversion_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _share(spark, tables_dir, NOTEBOOK)


def notebook_conversion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = _history(spark, tables_dir, NOTEBOOK)
    return rep.conversion_events(history, NOTEBOOK)


# ---------------------------------------------------------------- per-lot and per-site summaries


def site_year_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.site_year_sums(lot_panel(spark, tables_dir))


def new_building_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.new_building_test(lot_panel(spark, tables_dir))


def median_area_by_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.median_area_by_use(lot_panel(spark, tables_dir))


def year_bounds_by_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.year_bounds_by_use(lot_panel(spark, tables_dir))


def boundary_row_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.boundary_row_values(lot_panel(spark, tables_dir))


def office_before_res(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.office_before_res(lot_panel(spark, tables_dir))


def sites_with_residential_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pan.sites_with(classify_use(spark, tables_dir), conv.is_res())


def lot_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.lot_sequence(lot_panel(spark, tables_dir))


def site_year_lot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.site_year_lot_count(lot_panel(spark, tables_dir))


def latest_site_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.latest_site_rows(lot_panel(spark, tables_dir))


def newest_row_per_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.newest_row_per_lot(lot_panel(spark, tables_dir))


def office_rows_first_of_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.office_rows_first_of_site(lot_panel(spark, tables_dir))


def class_before_first_res(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.class_before_first_res(lot_panel(spark, tables_dir))


def fill_area_from_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.fill_area_from_latest(lot_panel(spark, tables_dir))


def rounded_median_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.rounded_median_area(lot_panel(spark, tables_dir))


def area_change_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.area_change_ratios(lot_panel(spark, tables_dir))


def class_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.class_transition_counts(lot_panel(spark, tables_dir))


def lot_use_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive years in which a lot keeps its use and class group."""
    return summ.lot_use_spells(lot_panel(spark, tables_dir))


def lot_year_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.lot_year_gaps(lot_panel(spark, tables_dir))


def duplicate_lot_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.duplicate_lot_years(lot_panel(spark, tables_dir))


def panel_period_order(spark: SparkSession, tables_dir: str, direction: str = "newest") -> DataFrame:
    """Every row's rank in the panel, newest year first (or oldest first),
    ties by input position."""
    order = NEWEST if direction == "newest" else CHRONO
    rows = raw_panel(spark, tables_dir).select("src_row", "year")
    return global_rank(rows, order, "rank").select("src_row", "year", "rank")


def sorted_area_listing(spark: SparkSession, tables_dir: str, year: int = 2017) -> DataFrame:
    """Rows of one year ranked by borough, then building area descending,
    missing values last."""
    rows = raw_panel(spark, tables_dir).where(F.col("year") == year).select("src_row", "borough", "bldg_area")
    order = (("borough", "asc"), ("bldg_area", "desc"), ("src_row", "asc"))
    return global_rank(rows, order, "rank").select("src_row", "borough", "bldg_area", "rank")


def lot_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = lot_panel(spark, tables_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return rows.select("src_row", "lot_key", F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")).alias("point"))


def conversion_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 without writing it: converted floor area per neighborhood over
    its office stock."""
    return _share(spark, tables_dir, SCRIPT)


# ---------------------------------------------------------------- building permits


def _matched_permits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per.match_permits(read_permits(spark, table_path(tables_dir, "building_permits")), lot_panel(spark, tables_dir))


def match_permits_to_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site of every building permit, by lot key or else by address."""
    return _matched_permits(spark, tables_dir).select("permit_id", "site_key", "match")


def identify_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The buildings that stood on the site of every panel row in its year."""
    return per.identify_buildings(lot_panel(spark, tables_dir), _matched_permits(spark, tables_dir))


def check_conversions_by_permits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change from office to housing: was the building converted or replaced, and does report 1 list it?"""
    used = ["site_key", "year", "src_row", "category", "site_area", "class_group", "year_built", "year_alter1"]
    rows = cut_lineage(site_year_area(spark, tables_dir).select(*used))
    return per.check_conversions(rows, conv.site_profile(rows), _matched_permits(spark, tables_dir), listed(spark, tables_dir))


# ---------------------------------------------------------------- neighborhoods


def lots_in_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zq.lots_in_zones(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir))


def lot_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.lot_neighborhoods(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir)).select(
        "lot_key", "located_year", "zone_id", "neighborhood"
    )


def zone_use_area_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zq.zone_use_area_by_year(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir))


def approx_area_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zq.approx_area_quantiles_by_zone(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir))


def approx_distinct_lots_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zq.approx_distinct_lots_by_zone(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir))


def zone_layer_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = read_zone_features(spark, table_path(tables_dir, "zone_features"))
    return zq.zone_layer_checks(features, parse_zone_features(features))


# ---------------------------------------------------------------- data quality


def quarantine_bad_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows no job can key or place, with reasons; clean and quarantined
    rows are written to tables ``lot_panel_clean`` and ``lot_panel_quarantine``."""
    clean, bad = qual.split_bad_lots(lot_panel(spark, tables_dir))
    sinks.save_table(clean, "lot_panel_clean")
    name = sinks.save_table(bad, "lot_panel_quarantine")
    return spark.table(name).select("src_row", "year", "bbl", "reasons")


def panel_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.panel_null_profile(raw_panel(spark, tables_dir))


# ---------------------------------------------------------------- deliveries


def merge_lot_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build table ``lot_panel_current`` from the panel and merge the
    deliveries into it in place; returns the merged table."""
    table = upd.create_panel_table(raw_panel(spark, tables_dir), "lot_panel_current")
    upd.merge_into_table(spark, table, updates(spark, tables_dir))
    return spark.table(table).select(*upd.MERGED_COLUMNS)


def stream_lot_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the deliveries as a stream into table ``lot_updates_current``.

    A later run over the same folder takes only the files that are new."""
    source = table_path(tables_dir, "lot_updates")
    progress = stream.progress_of(spark, "lot_updates_current", source)
    stream.current_deliveries(spark, source, "lot_updates_current", progress)
    return stream.current_deliveries_table(spark, "lot_updates_current")


def update_arrivals_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deliveries into weekly arrival counts (table ``update_arrivals``).

    A later run over the same folder takes only the files that are new."""
    source = table_path(tables_dir, "lot_updates")
    progress = stream.progress_of(spark, "update_arrivals", source)
    stream.arrivals_by_week(spark, source, "update_arrivals", progress)
    return stream.weekly_result(spark, "update_arrivals")


# ---------------------------------------------------------------- lineage and the full run


def site_lineage_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lot's root lot, following parent keys through any number of hops."""
    return lin.lineage_roots(lot_panel(spark, tables_dir))


def run_all_reports(spark: SparkSession, tables_dir: str, rules: Rules = SCRIPT) -> DataFrame:
    """Build and write the four reports in one run; one row per report with
    the number of rows written.  See :func:`lotshift.plans.reports.write_reports`."""
    counts = rep.write_reports(lot_panel(spark, tables_dir), zone_layer(spark, tables_dir), rules)
    return spark.createDataFrame(list(counts.items()), "report string, n_rows long")


def refresh_reports_on_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the four reports current while deliveries stream in; returns the
    row counts of the reports after the last delivery.

    A later run over the same folder takes only the files that are new."""
    progress = stream.progress_of(spark, "live_panel", table_path(tables_dir, "lot_updates"))
    counts = live.refresh_reports(spark, tables_dir, progress)
    return spark.createDataFrame(list(counts.items()), "report string, n_rows long")


# ---------------------------------------------------------------- forward-looking model


def conversion_likelihood_model(spark: SparkSession, tables_dir: str, rules: Rules = SCRIPT) -> DataFrame:
    """Office sites of the stock year scored by the learned likelihood that
    they turn residential within the next years; the held-out quality of the
    model is written to table ``conversion_model_metrics``.  See
    :mod:`lotshift.plans.likelihood`."""
    scores, metrics = likely.conversion_likelihood(lot_panel(spark, tables_dir), rules)
    sinks.save_table(spark.createDataFrame(sorted(metrics.items()), "metric string, value double"), "conversion_model_metrics")
    return scores
