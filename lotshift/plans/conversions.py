"""Detection of office-to-residential conversions without teardown.

Stages, each a function from DataFrames to a DataFrame:

``site_profile``        one row per site summarizing its use history
``select_conversions``  rows of the borough's sites that pass the gate
``conversion_history``  the cleaned history of those sites
``locate_history``      plus each lot's neighborhood
``repair_history``      plus areas repaired from the lot's newest good row

Order-dependent measures ("last office row", "every office row precedes every
residential row") compare ``(year, src_row)`` positions inside ordinary
aggregates, so a site's profile is one partial aggregation and never needs
the site's rows sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotshift.config import HISTORY_GROUPS, OFF, RES, SCRIPT, Rules
from lotshift.functions.aggregates import any_strict, count_levels, median_where, strict_sum, value_at_first, value_at_last
from lotshift.functions.columns import member_of, replace_zero, zero_to_null
from lotshift.operators.fill import area_donors
from lotshift.operators.ordering import CHRONO, NEWEST, keep_first, position, rows_of
from lotshift.operators.spatial import first_zone
from lotshift.plans.panel import sites_with, use_category
from lotshift.session import cut_lineage

PROFILE_COLUMNS = [
    "site_key",
    "has_both",
    "off_median",
    "off_last",
    "res_median",
    "res_first",
    "median_change",
    "area_change",
    "ever_vacant",
    "newly_built",
    "alter_year_sum",
    "converted",
    "converted_standing",
]


def is_off() -> F.Column:
    return member_of("category", [OFF])


def is_res() -> F.Column:
    return member_of("category", [RES])


def site_profile(rows: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """One row per site of ``rows`` (the output of ``site_year_area``).

    Areas are the site-year totals with 0 read as unknown.  ``off_last`` and
    ``res_first`` are the totals on the last office and first residential
    row in chronological order; ``converted`` means both uses occur and every
    office row precedes every residential row; ``converted_standing`` adds
    that no year was vacant.  ``newly_built`` is unknown when a residential
    row lacks its building year.
    """
    off, res = is_off(), is_res()
    pos = position(CHRONO)
    area = zero_to_null("site_area")
    summary = rows.groupBy("site_key").agg(
        F.count_if(off).alias("__n_off"),
        F.count_if(res).alias("__n_res"),
        median_where(off, area).alias("off_median"),
        value_at_last(area, off, pos).alias("off_last"),
        median_where(res, area).alias("res_median"),
        value_at_first(area, res, pos).alias("res_first"),
        F.max(F.when(off, pos)).alias("__last_off"),
        F.min(F.when(res, pos)).alias("__first_res"),
        F.bool_or(member_of("class_group", ["V"])).alias("ever_vacant"),
        any_strict(res, F.col("year_built") > rules.built_after).alias("newly_built"),
        strict_sum(F.col("year_alter1").cast("long")).alias("alter_year_sum"),
    )
    has_both = (F.col("__n_off") > 0) & (F.col("__n_res") > 0)
    converted = has_both & F.coalesce(F.col("__last_off") < F.col("__first_res"), F.lit(False))
    return summary.select(
        "site_key",
        has_both.alias("has_both"),
        "off_median",
        "off_last",
        "res_median",
        "res_first",
        F.try_divide(F.col("res_median") - F.col("off_median"), F.col("off_median")).alias("median_change"),
        F.when(has_both, F.try_divide(F.col("res_first") - F.col("off_last"), F.col("off_last"))).alias(
            "area_change"
        ),
        "ever_vacant",
        "newly_built",
        "alter_year_sum",
        converted.alias("converted"),
        (converted & ~F.col("ever_vacant")).alias("converted_standing"),
    )


def passing_sites(profile: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Site keys that pass the conversion gate.

    Full rules: a standing conversion whose area changed by at most
    ``max_area_change`` (or by an unknown amount), whose median residential
    area reaches ``min_res_median`` and that was not newly built; an unknown
    median or building test rejects the site.  Lighter rules: a standing
    conversion.
    """
    gate = F.col("converted_standing")
    if rules.full_gate:
        gate = (
            gate
            & ((F.abs("area_change") <= rules.max_area_change) | F.col("area_change").isNull())
            & (F.col("res_median") >= rules.min_res_median)
            & (F.col("newly_built") == F.lit(False))
        )
    return profile.where(gate).select("site_key")


def select_conversions(rows: DataFrame, profile: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Rows in ``rules.borough`` of the sites that pass the gate.  The profile
    is built from all of a site's rows; the borough filter comes after."""
    in_borough = rows.where(member_of("borough", [rules.borough]))
    return in_borough.join(passing_sites(profile, rules), "site_key", "left_semi").select(*rows.columns)


def conversion_history(selected: DataFrame) -> DataFrame:
    """Sites that still have a RES row, rows of class groups C, D, O and R,
    and the first row (smallest ``src_row``) per lot, year and class."""
    with_res = sites_with(selected, is_res())
    in_groups = with_res.where(member_of("class_group", HISTORY_GROUPS))
    return keep_first(in_groups, ["lot_key", "year", "bldg_class"], NEWEST).select(*selected.columns)


def lot_neighborhoods(rows: DataFrame, zones: DataFrame, key: str = "lot_key", **spatial) -> DataFrame:
    """Per ``key`` with a located row: the zone of its newest located row.

    ``key``, ``located_year``, ``zone_id`` (smallest containing zone, NULL
    if none) and ``neighborhood``.  Older rows never override the newest one.
    """
    located = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    newest = keep_first(located.select(key, "year", "src_row", "lon", "lat"), [key], NEWEST)
    zone = first_zone(newest.select(key, "lon", "lat"), zones, key, **spatial)
    return newest.select(key, F.col("year").alias("located_year")).join(zone, key, "left")


def locate_history(history: DataFrame, zones: DataFrame, **spatial) -> DataFrame:
    """History rows plus ``neighborhood`` of the lot's newest located history row."""
    zone = lot_neighborhoods(history, zones, **spatial).select("lot_key", "neighborhood")
    return history.join(zone, "lot_key", "left").select(*history.columns, "neighborhood")


def repair_areas(rows: DataFrame, donors: DataFrame, rules: Rules = SCRIPT, office: bool = False) -> DataFrame:
    """Building and residential areas of exactly 0 taken from the lot's donor
    row (see :func:`lotshift.operators.fill.area_donors`), with ``donor_year``.

    NULL stays NULL unless ``rules.repair_null_area``; office area is repaired
    only when ``office`` is set.
    """
    return rows.join(donors, "lot_key", "left").withColumns(area_fixes(rules, office)).select(*rows.columns, "donor_year")


def area_fixes(rules: Rules = SCRIPT, office: bool = False) -> dict[str, F.Column]:
    """The repaired area columns of rows that carry their donor's columns."""
    bldg = replace_zero("bldg_area", "donor_bldg_area")
    if rules.repair_null_area:
        bldg = F.coalesce(bldg, F.col("donor_bldg_area"))
    fixes = {"bldg_area": bldg, "res_area": replace_zero("res_area", "donor_res_area")}
    if office:
        fixes["office_area"] = replace_zero("office_area", "donor_office_area")
    return fixes


def repair_history(located: DataFrame, panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Located history rows with areas repaired from the lot's newest panel
    row with building area above 0, plus ``donor_year``."""
    donors = area_donors(rows_of(panel, located.select("lot_key"), "lot_key"))
    return repair_areas(located, donors, rules)


def history_rows(panel: DataFrame, zones: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """The repaired, located conversion history of the panel under ``rules``.

    Gives the same rows as chaining :func:`lotshift.plans.panel.classify_use`,
    ``site_year_area``, :func:`site_profile`, :func:`select_conversions`,
    :func:`conversion_history`, :func:`locate_history` and
    :func:`repair_history`, with fewer passes over the data: the use
    category is a property of the row alone, so one aggregation tells which
    sites changed class, have both uses and keep a RES row inside the borough,
    and only their rows are joined and profiled.
    """
    in_borough = member_of("borough", [rules.borough])
    classified = panel.withColumn("category", use_category(rules))
    flags = classified.groupBy("site_key").agg(
        count_levels("bldg_class").alias("__n_classes"),
        F.count_if(is_off()).alias("__n_off"),
        F.count_if(is_res() & in_borough).alias("__n_res_here"),
    )
    # Only sites with both uses and a RES row in the borough can pass the gate.
    # The rest, unmatched records of all boroughs among them, go no further.
    keep = flags.where((F.col("__n_classes") > 1) & (F.col("__n_off") > 0) & (F.col("__n_res_here") > 0)).select("site_key")
    # What is left is read several times, the panel only twice.
    rows = cut_lineage(rows_of(panel, keep, "site_key").withColumn("category", use_category(rules)))
    if rules.null_zero_areas:
        rows = rows.withColumn("bldg_area", zero_to_null("bldg_area"))
        totals = rows.groupBy("site_key", "year").agg(
            strict_sum("bldg_area").alias("site_area"), F.count_distinct("lot_key").alias("lot_count")
        )
        rows = rows.join(totals, ["site_key", "year"], "inner").select(*classified.columns, "site_area", "lot_count")
    profile = site_profile(rows, rules) if rules.full_gate else lighter_profile(rows)
    gate = passing_sites(profile, rules)
    selected = rows.where(in_borough & member_of("class_group", HISTORY_GROUPS)).join(gate, "site_key", "left_semi")
    history = keep_first(selected, ["lot_key", "year", "bldg_class"], NEWEST)
    # Few rows are left, and they are read twice: to find their lots' donors, and to be repaired.
    located = cut_lineage(locate_history(history.select(*rows.columns), zones))
    return repair_history(located, panel, rules)


def lighter_profile(rows: DataFrame) -> DataFrame:
    """The four transition measures of the lighter rule set, per site."""
    off, res = is_off(), is_res()
    pos = position(CHRONO)
    summary = rows.groupBy("site_key").agg(
        F.count_if(off).alias("__n_off"),
        F.count_if(res).alias("__n_res"),
        F.max(F.when(off, pos)).alias("__last_off"),
        F.min(F.when(res, pos)).alias("__first_res"),
        F.bool_or(member_of("class_group", ["V"])).alias("ever_vacant"),
    )
    has_both = (F.col("__n_off") > 0) & (F.col("__n_res") > 0)
    converted = has_both & F.coalesce(F.col("__last_off") < F.col("__first_res"), F.lit(False))
    return summary.select(
        "site_key",
        has_both.alias("has_both"),
        "ever_vacant",
        converted.alias("converted"),
        (converted & ~F.col("ever_vacant")).alias("converted_standing"),
    )
