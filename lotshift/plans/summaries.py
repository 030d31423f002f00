"""Per-lot and per-site summaries of the panel.

They answer the questions the conversion detection is built from (which use
came first, what the boundary rows hold, when a lot turned residential) and
serve as building blocks and checks on their own.  Order-dependent answers
compare ``(year, src_row)`` positions inside aggregates and join one row per
key back, so no key is ever sorted whole in one task; only the three queries
that need each row's predecessor (:func:`lot_sequence`,
:func:`area_change_ratios`, :func:`class_transition_counts`) range-partition
the rows first, so a lot with a large share of the rows spans many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotshift.config import RESIDENTIAL_GROUPS, SCRIPT, Rules
from lotshift.functions.aggregates import any_strict, count_levels, present_sum, strict_sum, value_at_first, value_at_last
from lotshift.functions.columns import member_of
from lotshift.operators.fill import area_donors
from lotshift.operators.ordering import (
    CHRONO,
    NEWEST,
    flag_first,
    join_back,
    keep_first,
    median_by_key,
    position,
    previous_values_balanced,
    sequence_number_balanced,
)
from lotshift.plans.conversions import is_off, is_res
from lotshift.plans.panel import changed_sites, use_category
from lotshift.schema import LOT_COLUMNS, SNAPSHOT_COLUMNS


def site_year_sums(panel: DataFrame) -> DataFrame:
    """Rows and strict and lenient building-area sums per site and year."""
    return panel.groupBy("site_key", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        strict_sum("bldg_area").alias("area_strict"),
        present_sum("bldg_area").alias("area_present"),
    )


def site_year_lot_count(panel: DataFrame) -> DataFrame:
    """Distinct lots of the row's site and year, on every row."""
    counts = panel.groupBy("site_key", "year").agg(F.count_distinct("lot_key").alias("lot_count"))
    return join_back(panel.select("src_row", "site_key", "year"), counts, ["site_key", "year"])


def latest_site_rows(panel: DataFrame) -> DataFrame:
    """All rows of each site's latest year, repeated rows included."""
    latest = panel.groupBy("site_key").agg(F.max("year").alias("year"))
    return join_back(panel, latest, ["site_key", "year"], "left_semi").select(*LOT_COLUMNS)


def newest_row_per_lot(panel: DataFrame) -> DataFrame:
    """Each lot's first row, newest year first, ties by input position."""
    # First the years of a lot come together, in tasks of even size: little is sorted at a time,
    # and one row a lot goes on.  A lot with very many rows spans several tasks.
    together = panel.withColumn("__lot", F.xxhash64("lot_key")).hint("rebalance", "__lot")
    return keep_first(together, ["lot_key"], NEWEST).select(*LOT_COLUMNS)


def office_rows_first_of_site(panel: DataFrame) -> DataFrame:
    """Rows that are (their site's first row and of group O) or of the office
    codes RB, RC, R5, with the first-row flag computed over all rows."""
    flagged = flag_first(panel, ["site_key"], NEWEST, "first_of_site")
    keep = (F.col("first_of_site") & member_of("class_group", ["O"])) | member_of("bldg_class", ["RB", "RC", "R5"])
    return flagged.where(keep).select("src_row", "site_key", "first_of_site")


def _of_changed_sites(panel: DataFrame, *measures: Column, rules: Rules = SCRIPT) -> DataFrame:
    """``measures`` over the rows of each site whose class changed.

    The use category depends on the row alone, so the aggregation that computes
    the measures also tells which sites changed, and the panel is read once.
    """
    rows = panel.withColumn("category", use_category(rules))
    found = rows.groupBy("site_key").agg(count_levels("bldg_class").alias("__n_classes"), *measures)
    return found.where(F.col("__n_classes") > 1).drop("__n_classes")


def new_building_test(panel: DataFrame, built_after: int = 2003) -> DataFrame:
    """RES rows of each changed site, and whether one was built after that year
    (NULL if a building year is missing)."""
    res = is_res()
    return _of_changed_sites(panel, F.count_if(res).alias("n_res"), any_strict(res, F.col("year_built") > built_after).alias("newly_built"))


def median_area_by_use(panel: DataFrame) -> DataFrame:
    """Median building area of the OFF rows and of the RES rows of each changed site."""
    medians = median_by_key(panel.withColumn("category", use_category()), ["site_key", "category"], "bldg_area")
    by_site = medians.groupBy("site_key").agg(
        F.max(F.when(is_off(), F.col("median"))).alias("off_median"),
        F.max(F.when(is_res(), F.col("median"))).alias("res_median"),
    )
    return by_site.join(changed_sites(panel), "site_key", "left_semi")


def year_bounds_by_use(panel: DataFrame) -> DataFrame:
    """First and last year of the OFF rows and of the RES rows of each changed site."""
    off, res = F.when(is_off(), F.col("year")), F.when(is_res(), F.col("year"))
    return _of_changed_sites(
        panel, F.min(off).alias("first_off_year"), F.max(off).alias("last_off_year"), F.min(res).alias("first_res_year"), F.max(res).alias("last_res_year"))


def boundary_row_values(panel: DataFrame) -> DataFrame:
    """Class and area on the last OFF row and first RES row of each changed site."""
    off, res, pos = is_off(), is_res(), position(CHRONO)
    return _of_changed_sites(
        panel,
        value_at_last("bldg_class", off, pos).alias("off_last_class"),
        value_at_last("bldg_area", off, pos).alias("off_last_area"),
        value_at_first("bldg_class", res, pos).alias("res_first_class"),
        value_at_first("bldg_area", res, pos).alias("res_first_area"),
    )


def office_before_res(panel: DataFrame) -> DataFrame:
    """Whether both uses occur at a changed site and every OFF row precedes every RES row; never NULL."""
    off, res, pos = is_off(), is_res(), position(CHRONO)
    before = F.max(F.when(off, pos)) < F.min(F.when(res, pos))
    return _of_changed_sites(panel, F.coalesce(before, F.lit(False)).alias("office_first"))


def class_before_first_res(panel: DataFrame) -> DataFrame:
    """Per lot with a residential-class (group C or D) row: the first such
    row's year and class, and the class and year of the row just before it."""
    res_class = member_of("class_group", RESIDENTIAL_GROUPS)
    pos = position(CHRONO)
    firsts = (
        panel.groupBy("lot_key")
        .agg(
            F.min(F.when(res_class, pos)).alias("__first"),
            value_at_first("year", res_class, pos).alias("first_res_year"),
            value_at_first("bldg_class", res_class, pos).alias("res_class"),
        )
        .where(F.col("__first").isNotNull())
    )
    before = (
        join_back(panel.select("lot_key", pos.alias("__pos"), "bldg_class", "year"), firsts.select("lot_key", "__first"), ["lot_key"])
        .where(F.col("__pos") < F.col("__first"))
        .groupBy("lot_key")
        .agg(F.max_by("bldg_class", "__pos").alias("prev_class"), F.max_by("year", "__pos").alias("prev_year"))
    )
    return firsts.join(before, "lot_key", "left").select("lot_key", "first_res_year", "res_class", "prev_class", "prev_year")


def lot_sequence(panel: DataFrame) -> DataFrame:
    rows = panel.select("src_row", "lot_key", "year")
    return sequence_number_balanced(rows, ["lot_key"], CHRONO, "seq").select("src_row", "lot_key", "seq")


def fill_area_from_latest(panel: DataFrame) -> DataFrame:
    """Building area of exactly 0 from the lot's newest row with area above 0."""
    donors = area_donors(panel)
    joined = join_back(panel.select("src_row", "lot_key", "bldg_area"), donors, ["lot_key"], "left")
    filled = F.when(F.col("bldg_area") == 0, F.col("donor_bldg_area")).otherwise(F.col("bldg_area"))
    return joined.select("src_row", "lot_key", filled.alias("bldg_area_filled"), "donor_year")


def rounded_median_area(panel: DataFrame) -> DataFrame:
    """Median building area of each lot, rounded half to even."""
    return median_by_key(panel, ["lot_key"], "bldg_area").select("lot_key", F.bround("median", 0).alias("median_area"))


def area_change_ratios(panel: DataFrame) -> DataFrame:
    """Per row: residential plus office area, the lot's previous building
    area, the relative and absolute change, and the office share."""
    rows = panel.select("src_row", "lot_key", "year", "bldg_area", "res_area", "office_area")
    prev = previous_values_balanced(rows, ["lot_key"], CHRONO, {"prev_area": "bldg_area"})
    rel = F.try_divide(F.col("bldg_area") - F.col("prev_area"), F.col("prev_area"))
    return prev.select(
        "src_row",
        "lot_key",
        (F.col("res_area") + F.col("office_area")).alias("use_total"),
        "prev_area",
        rel.alias("rel_change"),
        F.abs(rel).alias("abs_change"),
        F.try_divide(F.col("office_area"), F.col("bldg_area")).alias("office_share"),
    )


def class_transition_counts(panel: DataFrame) -> DataFrame:
    """Year-to-year class-group changes of lots (NULL a group of its own),
    counted by the later row's year and the two groups."""
    pairs = previous_values_balanced(
        panel.select("lot_key", "year", "src_row", "class_group"),
        ["lot_key"],
        CHRONO,
        {"from_group": "class_group", "__prev_row": "src_row"},
    )
    changed = pairs.where(F.col("__prev_row").isNotNull() & ~F.col("from_group").eqNullSafe(F.col("class_group")))
    return changed.groupBy("year", "from_group", F.col("class_group").alias("to_group")).agg(
        F.count_distinct("lot_key").alias("n_lots"), F.count(F.lit(1)).alias("n_pairs")
    )


def lot_year_gaps(panel: DataFrame) -> DataFrame:
    """Lots with missing snapshot years inside their span, and those years."""
    spans = panel.groupBy("lot_key").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"),
        F.collect_set("year").alias("__years"),
    )
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), F.col("__years")))
    return spans.where(F.col("last_year") - F.col("first_year") + 1 > F.col("n_years")).select(
        "lot_key", "first_year", "last_year", "n_years", missing.alias("missing_years")
    )


def duplicate_lot_years(panel: DataFrame) -> DataFrame:
    """Lot-years with more than one row; how many of them differ in content."""
    content = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    # Whole rows are compared only where there are several.
    repeated = panel.groupBy("lot_key", "year").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = join_back(panel, repeated, ["lot_key", "year"], "left_semi").groupBy("lot_key", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(content).alias("n_distinct"),
        F.min("src_row").alias("min_src_row"),
    )
    return groups.select(
        "lot_key", "year", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"), "min_src_row"
    )


def lot_use_spells(panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Per lot, the maximal runs of consecutive snapshot years with the same
    use category and class group (NULL counts as a value; a missing year ends
    a run): ``spell_no`` from 1, ``category``, ``class_group``, ``first_year``,
    ``last_year`` and ``n_years``.

    The use of a lot-year is that of its first row in input order.  One
    aggregation per (lot, year) comes first, combined map-side, so the window
    over a lot's years holds at most one row per year however many rows the
    lot has.
    """
    rows = panel.select("lot_key", "year", "src_row", use_category(rules).alias("category"), "class_group")
    per_year = rows.groupBy("lot_key", "year").agg(
        F.min_by(F.struct("category", "class_group"), "src_row").alias("__use")
    ).select("lot_key", "year", "__use.category", "__use.class_group")
    years = Window.partitionBy("lot_key").orderBy("year")
    start = (
        F.lag("year").over(years).isNull()
        | (F.lag("year").over(years) != F.col("year") - 1)
        | ~F.lag("category").over(years).eqNullSafe(F.col("category"))
        | ~F.lag("class_group").over(years).eqNullSafe(F.col("class_group"))
    )
    running = years.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = per_year.withColumn("__start", start.cast("int")).withColumn(
        "spell_no", F.sum("__start").over(running).cast("int")
    )
    return numbered.groupBy("lot_key", "spell_no").agg(
        F.min_by("category", "year").alias("category"),
        F.min_by("class_group", "year").alias("class_group"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
    )
