"""Panel preparation: keys, use categories and site-year totals.

A *lot* is a borough-block-lot key.  A *site* is a lot together with the lots
split from it (condominium units carry their parent's packed key), so the
site key is the parent key where there is one and the lot key otherwise.
Lineage is followed one hop, as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotshift.config import OFF, OTHER, RES, SCRIPT, Rules
from lotshift.functions.aggregates import count_levels, strict_sum
from lotshift.functions.columns import (
    borough_digit,
    class_group,
    compose_key,
    if_else,
    is_office_class,
    is_residential_class,
    member_of,
    parse_mdy,
    strict_add,
    unpack_key,
    zero_to_null,
)
from lotshift.operators.ordering import join_back
from lotshift.schema import LOT_COLUMNS


def normalize_lots(raw: DataFrame) -> DataFrame:
    """Adds the derived keys to every panel row; no row is dropped or merged.

    ``boro_code`` is the borough digit, ``lot_key`` the lot key with ``NA`` for
    missing parts, ``parent_key`` the decoded parent key (NULL without one),
    ``site_key`` the parent key else the lot key, ``app_year`` the year of the
    split date and ``class_group`` the first character of the class.  Text is
    not trimmed or case-folded.
    """
    with_boro = raw.withColumns(
        {
            "boro_code": borough_digit("borough", "bbl"),
            "parent_key": unpack_key("app_bbl"),
            "app_year": F.year(parse_mdy("app_date")),
            "class_group": class_group("bldg_class"),
        }
    )
    # The borough code is one character, and block and lot are integers by the schema.
    with_lot = with_boro.withColumn("lot_key", compose_key(whole=(F.col("boro_code").try_cast("long"), "block", "lot")))
    return with_lot.withColumn("site_key", F.coalesce("parent_key", "lot_key")).select(*LOT_COLUMNS)


def changed_sites(panel: DataFrame) -> DataFrame:
    """Sites whose building class takes more than one value (NULL is a value)
    over all their lots and years: ``site_key``, ``n_classes``."""
    counts = panel.groupBy("site_key").agg(count_levels("bldg_class").alias("n_classes"))
    return counts.where(F.col("n_classes") > 1)


def use_category(rules: Rules = SCRIPT) -> F.Column:
    """OFF, RES or OTHER by floor areas, class and units; NULL when the
    deciding test is unknown because a value it reads is missing."""
    oa = F.col("office_area")
    office_test = (
        is_office_class()
        & (oa > F.col("res_area"))
        & (oa > F.col("garage_area"))
        & (oa > F.col("factory_area"))
        & (oa > F.col("retail_area"))
    ) | (
        oa
        > strict_add(
            "com_area", "res_area", "office_area", "retail_area", "garage_area", "storage_area", "factory_area"
        )
    )
    res_test = is_residential_class() & (
        (F.col("units_res") > rules.min_res_units) | (F.col("res_area") > rules.min_res_area)
    )
    return if_else(office_test, F.lit(OFF), if_else(res_test, F.lit(RES), F.lit(OTHER)))


def classify_use(panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Rows of sites whose class changed, with ``category``."""
    changed = changed_sites(panel).select("site_key")
    return join_back(panel, changed, ["site_key"], "left_semi").select(*LOT_COLUMNS, use_category(rules).alias("category"))


def sites_with(df: DataFrame, predicate: F.Column, key: str = "site_key") -> DataFrame:
    """Whole groups of ``key`` in which some row satisfies ``predicate``."""
    keys = df.where(predicate).select(key).distinct()
    return join_back(df, keys, [key], "left_semi").select(*df.columns)


def site_year_area(panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """Classified rows of changed sites with an OFF or RES row, with site-year totals on every row.

    Under the full rule set a building area of 0 becomes NULL first.
    ``site_area`` is the strict sum of building area over the rows of the same
    site and year (NULL if any is NULL, repeated rows counting each time) and
    ``lot_count`` the number of distinct lots of that site and year.

    One aggregation per site and year finds the totals, and what its few rows a
    site say together decides which sites go on; the panel is joined back once.
    A site holding a large share of the rows is combined map-side.
    """
    rows = panel.withColumn("category", use_category(rules))
    if rules.null_zero_areas:
        rows = rows.withColumn("bldg_area", zero_to_null("bldg_area"))
    totals = rows.groupBy("site_key", "year").agg(
        strict_sum("bldg_area").alias("site_area"),
        F.count_distinct("lot_key").alias("lot_count"),
        F.min("bldg_class").alias("__low"),
        F.max("bldg_class").alias("__high"),
        F.bool_or(F.isnull("bldg_class")).alias("__unknown"),
        F.bool_or(member_of("category", [OFF, RES])).alias("__used"),
    )
    site = Window.partitionBy("site_key")
    low, high = F.min("__low").over(site), F.max("__high").over(site)
    # A missing class is a class of its own.
    changed = F.coalesce((low != high) | F.bool_or("__unknown").over(site), F.lit(False)) & low.isNotNull()
    kept = totals.withColumn("__keep", changed & F.bool_or("__used").over(site)).where("__keep")
    cols = [*LOT_COLUMNS, "category", "site_area", "lot_count"]
    return join_back(rows, kept.select("site_key", "year", "site_area", "lot_count"), ["site_key", "year"]).select(*cols)


__all__ = [
    "changed_sites",
    "classify_use",
    "normalize_lots",
    "site_year_area",
    "sites_with",
    "use_category",
]
