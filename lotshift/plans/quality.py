"""Data-quality checks of the panel.

Rows that no job can key or place are listed with their reasons, and the
panel's missing values and zero sentinels are profiled per year and column.
Both are single passes with map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotshift.config import BOROUGH_DIGITS
from lotshift.functions.columns import member_of
from lotshift.schema import AREA_COLUMNS, SNAPSHOT_FIELDS

# Problem codes and what they mean, in the order they are listed.
PROBLEMS = {
    "bad_app_date": "parent key set but its split date unreadable",
    "bad_borough": "borough not exactly one of MN, BX, BK, QN, SI",
    "negative_area": "an area column below 0",
    "no_class": "building class missing",
    "no_lot_key": "lot key has a missing part",
    "no_point": "latitude or longitude missing",
}


def problem_reasons(panel: DataFrame) -> F.Column:
    """Sorted list of the problem codes that apply to a normalized panel row."""
    checks = {
        "no_lot_key": F.col("lot_key").contains("NA"),
        "bad_borough": ~member_of("borough", [code for code, _ in BOROUGH_DIGITS]),
        "no_class": F.col("bldg_class").isNull(),
        "no_point": F.col("lat").isNull() | F.col("lon").isNull(),
        "bad_app_date": F.coalesce(F.col("app_bbl") != 0, F.lit(False)) & F.col("app_year").isNull(),
        "negative_area": F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in AREA_COLUMNS]),
    }
    flagged = F.array(*[F.when(test, F.lit(code)) for code, test in checks.items()])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def split_bad_lots(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reasons``) of a normalized panel."""
    tagged = panel.withColumn("reasons", problem_reasons(panel))
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad)


def quarantine_bad_lots(panel: DataFrame) -> DataFrame:
    _, bad = split_bad_lots(panel)
    return bad.select("src_row", "year", "bbl", "reasons")


def panel_null_profile(raw: DataFrame) -> DataFrame:
    """Per year and column: rows, NULL values and zero sentinels (0 for
    numbers, the empty string for text)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    names = []
    for field in SNAPSHOT_FIELDS:
        if field.name == "year":
            continue
        c = F.col(field.name)
        zero = c == F.lit("") if isinstance(field.dataType, T.StringType) else c == 0
        aggs += [F.count_if(c.isNull()).alias(f"{field.name}__null"), F.count_if(zero).alias(f"{field.name}__zero")]
        names.append(field.name)
    wide = raw.groupBy("year").agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__null`, `{n}__zero`" for n in names)
    long = wide.selectExpr("year", "n_rows", f"stack({len(names)}, {pairs}) AS (column_name, n_null, n_zero)")
    return long.select("year", "column_name", "n_rows", "n_null", "n_zero")
