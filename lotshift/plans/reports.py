"""The four reports and the summaries they are built from.

1. Converted buildings: each converted site in a focus neighborhood, with
   address, repaired building area and zip code.
2. Conversion share: converted floor area per neighborhood over the floor
   area of its office stock.
3. Conversion events: year, previous class, new class and area of each
   site's conversion.
4. Converted area by year and neighborhood.

Every literal (focus zones, borough, stock year, thresholds) comes from
:class:`lotshift.config.Rules`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotshift.config import SCRIPT, Rules
from lotshift.functions.aggregates import median_where, present_sum, strict_sum, value_at_first
from lotshift.functions.columns import member_of
from lotshift.operators.ordering import CHRONO, NEWEST, flag_first, global_rank, keep_first, position
from lotshift.operators.spatial import first_zone
from lotshift.plans.conversions import history_rows, is_res
from lotshift.plans.stock import stock_rows
from lotshift.session import cut_lineage
from lotshift.sources import sinks

STOCK_ORDER = (("year", "desc"), ("src_row", "asc"), ("zone_id", "asc"))
LISTING_ORDER = (("neighborhood", "asc"), ("bldg_area", "desc"), ("year", "desc"), ("src_row", "asc"))

CONVERTED_BUILDINGS_COLUMNS = ["site_key", "address", "bldg_area", "neighborhood", "zip_code", "rank"]
SHARE_COLUMNS = ["neighborhood", "n_converted", "converted_area", "office_bldg_area", "office_area", "converted_ratio"]
EVENT_COLUMNS = ["site_key", "conv_year", "conv_from", "conv_to", "conv_area"]
EVENT_REPORT_COLUMNS = ["address", "site_key", "conv_year", "conv_from", "conv_to", "conv_area", "neighborhood"]


def in_focus(rules: Rules) -> F.Column:
    return member_of("neighborhood", rules.focus_zones)


def listed_conversions(history: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Each site's first row of its latest year (smallest ``src_row``), kept
    when that row lies in a focus neighborhood; all history columns."""
    return keep_first(history, ["site_key"], NEWEST).where(in_focus(rules))


def converted_buildings(listed: DataFrame) -> DataFrame:
    """Report 1 from the listed rows, ranked by neighborhood, then building
    area descending (unknown last), then newest row first."""
    ranked = global_rank(listed, LISTING_ORDER, "rank")
    return ranked.select(*CONVERTED_BUILDINGS_COLUMNS[:-1], F.col("rank").cast("int").alias("rank"))


def listed_by_zone(listed: DataFrame) -> DataFrame:
    """Count and floor area (unknown areas skipped) of the listed sites per neighborhood."""
    return listed.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_sites"), present_sum("bldg_area").alias("listed_area")
    )


def listed_area_totals(listed: DataFrame) -> DataFrame:
    """Count and strict building and residential area sums of the listed sites."""
    return listed.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_sites"),
        strict_sum("bldg_area").alias("bldg_area_sum"),
        strict_sum("res_area").alias("res_area_sum"),
    )


def converted_by_zone(stock: DataFrame, listed: DataFrame) -> DataFrame:
    """Count and building area of the located stock rows whose lot is a
    listed conversion, by the stock row's neighborhood (NULL a group)."""
    lots = listed.select("lot_key").distinct()
    hits = stock.join(lots, "lot_key", "left_semi")
    return hits.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_converted"), present_sum("bldg_area").alias("converted_area")
    )


def office_stock(stock: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Office rows of the located stock, picked in two passes.

    Rows are ordered newest first, then by ``src_row`` and zone.  Pass 1 keeps
    a row that is its site's first row and of class group O, and every row of
    the office codes RB, RC and R5.  Pass 2 keeps, among those, each site's
    first row when it lies in a focus neighborhood.
    """
    flagged = flag_first(stock, ["site_key"], STOCK_ORDER, "__first")
    office_codes = member_of("bldg_class", ["RB", "RC", "R5"])
    first_pass = flagged.where((F.col("__first") & member_of("class_group", ["O"])) | office_codes).drop("__first")
    again = flag_first(first_pass, ["site_key"], STOCK_ORDER, "__first")
    return again.where(F.col("__first") & in_focus(rules)).drop("__first")


def office_by_zone(stock: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Per focus neighborhood: office rows, their building area (unknown
    skipped, or strict under ``strict_office_bldg_area``) and strict office area."""
    bldg = strict_sum("bldg_area") if rules.strict_office_bldg_area else present_sum("bldg_area")
    return office_stock(stock, rules).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_office"),
        bldg.alias("office_bldg_area"),
        strict_sum("office_area").alias("office_area"),
    )


def conversion_share(numerator: DataFrame, offices: DataFrame) -> DataFrame:
    """Report 2: numerator rows left-joined on neighborhood (NULL matching
    NULL) to the office stock; the ratio is NULL for a divisor NULL or 0."""
    o = offices.select(
        F.col("neighborhood").alias("__nb"), "office_bldg_area", "office_area"
    )
    joined = numerator.join(o, numerator["neighborhood"].eqNullSafe(o["__nb"]), "left")
    return joined.select(
        "neighborhood",
        "n_converted",
        "converted_area",
        "office_bldg_area",
        "office_area",
        F.try_divide(F.col("converted_area"), F.col("office_bldg_area")).alias("converted_ratio"),
    )


def listed_residential_area(listed: DataFrame) -> DataFrame:
    """Numerator of the lighter share report: listed sites and the strict sum
    of their repaired residential area per neighborhood."""
    return listed.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_converted"), strict_sum("res_area").alias("converted_area")
    )


def conversion_events(history: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """One row per site of the history: year and class of its first RES row,
    class of the row just before it (NULL if none), and the event area - the
    median building area of the RES rows rounded half to even, or under the
    lighter rules the area on the first RES row.  All NULL without a RES row.

    The previous row is found by joining each site's first RES position back
    to its rows and taking the latest earlier one, so no site is sorted whole.
    """
    res = is_res()
    pos = position(CHRONO)
    area = (
        F.bround(median_where(res, "bldg_area"), 0)
        if rules.event_area_is_median
        else value_at_first("bldg_area", res, pos)
    )
    firsts = history.groupBy("site_key").agg(
        F.min(F.when(res, pos)).alias("__first_res"),
        value_at_first("year", res, pos).alias("conv_year"),
        value_at_first("bldg_class", res, pos).alias("conv_to"),
        area.alias("conv_area"),
    )
    starts = firsts.where(F.col("__first_res").isNotNull()).select("site_key", "__first_res")
    earlier = (
        history.select("site_key", pos.alias("__pos"), "bldg_class")
        .join(starts, "site_key", "inner")
        .where(F.col("__pos") < F.col("__first_res"))
        .groupBy("site_key")
        .agg(F.max_by("bldg_class", "__pos").alias("conv_from"))
    )
    return firsts.join(earlier, "site_key", "left").select(*EVENT_COLUMNS)


def site_labels(history: DataFrame) -> DataFrame:
    """Address and neighborhood of each site's first row (newest first)."""
    return keep_first(history.select("site_key", "year", "src_row", "address", "neighborhood"), ["site_key"], NEWEST).select(
        "site_key", "address", "neighborhood"
    )


def label_events(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Events left-joined to the labels on all shared column names."""
    shared = [c for c in events.columns if c in labels.columns]
    joined = events.join(labels, shared, "left")
    return joined.select(*EVENT_COLUMNS, "address", "neighborhood")


def conversion_events_report(history: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Report 3: labelled events of sites whose label neighborhood is a focus zone."""
    labelled = label_events(conversion_events(history, rules), site_labels(history))
    return labelled.where(in_focus(rules)).select(*EVENT_REPORT_COLUMNS)


def converted_by_year(history: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Report 4: strict sum of event area per conversion year and neighborhood,
    for sites with any history row in a focus neighborhood; the neighborhood
    is attached once, from the site's label."""
    focus_sites = history.where(in_focus(rules)).select("site_key").distinct()
    events = conversion_events(history, rules).join(focus_sites, "site_key", "left_semi")
    labelled = events.join(site_labels(history).select("site_key", "neighborhood"), "site_key", "left")
    return labelled.groupBy("conv_year", "neighborhood").agg(strict_sum("conv_area").alias("area_converted"))


def converted_area_by_class_pair(history: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Conversion events of all gated sites grouped by conversion year,
    previous class and new class: number of sites, strict sum of the event
    area (NULL if any is unknown) and the sum of the known areas."""
    events = conversion_events(history, rules)
    return events.groupBy("conv_year", "conv_from", "conv_to").agg(
        F.count(F.lit(1)).alias("n_sites"),
        strict_sum("conv_area").alias("area_converted"),
        present_sum("conv_area").alias("area_known"),
    )


def latest_office_totals(panel: DataFrame, zones: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Lots whose newest row is of class group O and lies in a focus zone
    (smallest containing zone): count and strict building area per zone."""
    newest = keep_first(panel, ["lot_key"], NEWEST).where(member_of("class_group", ["O"]))
    located = newest.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    zone = first_zone(located.select("lot_key", "lon", "lat"), zones, "lot_key")
    rows = located.join(zone, "lot_key", "inner").where(in_focus(rules))
    return rows.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_lots"), strict_sum("bldg_area").alias("bldg_area_sum")
    )


def candidate_outcomes(profile: DataFrame, history: DataFrame, panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """One row per site of ``profile`` with both uses: ``outcome`` names the first
    rule that keeps it off report 1, or is ``listed``; with the address of the
    site's newest panel row and the measures that the rules compare."""
    mark = lambda rows, name: rows.select("site_key").distinct().withColumn(name, F.lit(True))
    sites = profile.where("has_both").join(mark(history, "__kept"), "site_key", "left")
    sites = sites.join(mark(listed_conversions(history, rules), "__listed"), "site_key", "left")
    outcome = (
        F.when(~F.col("converted"), "order")
        .when(F.col("ever_vacant"), "vacant")
        .when(F.abs("area_change") > rules.max_area_change, "area")
        .when(F.col("res_median").isNull() | (F.col("res_median") < rules.min_res_median), "small")
        .when(F.coalesce("newly_built", F.lit(True)), "new")
        .when(F.col("__kept").isNull(), "borough")
        .when(F.col("__listed").isNull(), "zone")
        .otherwise("listed")
    )
    newest = keep_first(panel.select("site_key", "year", "src_row", "address", "zip_code"), ["site_key"], NEWEST)
    return sites.withColumn("outcome", outcome).join(newest, "site_key").select(
        "site_key", "outcome", "address", "zip_code", "off_last", "res_median", "area_change")


REPORT_TABLES = {
    "converted_buildings_report": ("converted_buildings", ","),
    "conversion_share_report": ("conversion_share", "\t"),
    "conversion_events_report": ("conversion_events", "\t"),
    "converted_by_year_report": ("converted_by_year", "\t"),
}


def build_reports(history: DataFrame, stock: DataFrame, rules: Rules = SCRIPT) -> dict[str, DataFrame]:
    """The four reports from the repaired history and the located stock."""
    listed = listed_conversions(history, rules)
    numerator = listed_residential_area(listed) if rules.share_uses_res_area else converted_by_zone(stock, listed)
    return {
        "converted_buildings_report": converted_buildings(listed),
        "conversion_share_report": conversion_share(numerator, office_by_zone(stock, rules)),
        "conversion_events_report": conversion_events_report(history, rules),
        "converted_by_year_report": converted_by_year(history, rules),
    }


def save_reports(reports: dict[str, DataFrame], prefix: str = "") -> dict[str, int]:
    """Replace the report tables (``prefix`` plus the report table name);
    returns rows per report."""
    counts = {}
    for report, df in reports.items():
        table, sep = REPORT_TABLES[report]
        df = cut_lineage(df)
        sinks.save_report(df, prefix + table, sep=sep, order_by=["rank"] if "rank" in df.columns else ())
        counts[report] = df.count()
    return counts


def write_reports(panel: DataFrame, zones: DataFrame, rules: Rules = SCRIPT, prefix: str = "") -> dict[str, int]:
    """Build the four reports from a normalized panel and replace their tables
    (named ``prefix`` plus the report table name); returns rows per report.

    The repaired history and the located stock feed several reports, so each
    is computed once and checkpointed.
    """
    history = cut_lineage(history_rows(panel, zones, rules))
    stock = cut_lineage(stock_rows(panel, zones, rules))
    return save_reports(build_reports(history, stock, rules), prefix)
