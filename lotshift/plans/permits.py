"""Building permits beside the panel: whose they are, and what they say about a change of use.

The panel follows lots, which outlive their buildings.  Permits name the building
and its demolition, so they tell a converted office from one that was torn down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotshift.functions.columns import as_col, unpack_key
from lotshift.operators.ordering import join_back
from lotshift.plans.conversions import is_off, is_res
from lotshift.session import cut_lineage

# Words of addresses that are written in two ways.
SHORT_WORDS = {"ST": "STREET", "AVE": "AVENUE", "W": "WEST", "E": "EAST"}
ALTERATION, DEMOLITION, NEW_BUILDING = "ALTERATION", "DEMOLITION", "NEW BUILDING"


def plain_address(address: Column | str) -> Column:
    """An address in upper case with single spaces and long words; NULL if blank."""
    # Two spaces between words give each word spaces of its own, so plain replacement finds every one.
    text = F.concat(F.lit(" "), F.regexp_replace(F.upper(as_col(address)), " +", "  "), F.lit(" "))
    for short, long in SHORT_WORDS.items():
        text = F.replace(text, F.lit(f" {short} "), F.lit(f" {long} "))
    return F.nullif(F.trim(F.replace(text, F.lit("  "), F.lit(" "))), F.lit(""))


def kind_of_work(work: Column | str = "work") -> Column:
    return F.upper(F.trim(as_col(work)))


def match_permits(permits: DataFrame, panel: DataFrame) -> DataFrame:
    """``permits`` with ``site_key`` and ``match``, which tells how the site was found.

    ``bbl``: the permit's lot key is a site.  ``address``: exactly one site ever had
    its address and postal code.  ``ambiguous``: several did.  ``none``: none did.
    Sites whose key lacks a part are never matched.
    """
    # A site has the same few addresses year after year.  One row for each is all that is
    # looked up, and one pass over the panel finds them.
    rows = cut_lineage(panel.where(~F.contains("site_key", F.lit("NA"))).select("site_key", "address", "zip_code").distinct())
    sites = rows.select("site_key").distinct().withColumn("known", F.lit(True))
    # An address with many sites needs to tell only that it has more than one.
    # Rows that write it alike are put together before it is spelled out.
    written = rows.where("trim(zip_code) != ''").groupBy("address", "zip_code").agg(F.min("site_key").alias("site"), F.max("site_key").alias("last_site"))
    places = (
        written.withColumn("place", plain_address("address")).groupBy("place", "zip_code")
        # A blank address has no site.
        .agg(F.min(F.when(F.col("place").isNotNull(), F.col("site"))).alias("site"), F.max("last_site").alias("last_site")))
    keyed = permits.withColumns({"own_key": unpack_key("bbl"), "place": plain_address("address")})
    found = join_back(join_back(keyed, sites.withColumnRenamed("site_key", "own_key"), ["own_key"], "left"), places, ["place", "zip_code"], "left")
    one = F.col("site") == F.col("last_site")
    match = F.when(F.col("known"), "bbl").when(one, "address").when(F.col("site").isNotNull(), "ambiguous").otherwise("none")
    site = F.when(F.col("known"), F.col("own_key")).when(one, F.col("site"))
    return found.select(*permits.columns, site.alias("site_key"), match.alias("match"))


def buildings_of_sites(matched: DataFrame) -> DataFrame:
    """``buildings`` of each site: id, first and last year, NULL where no finished permit tells it."""
    done = lambda kind: F.when(kind_of_work() == kind, F.year("completed_on"))
    spans = (
        matched.where("site_key is not null and building_id is not null").groupBy("site_key", "building_id")
        .agg(F.min(done(NEW_BUILDING)).alias("since"), F.max(done(DEMOLITION)).alias("until")))
    return spans.groupBy("site_key").agg(F.array_sort(F.collect_list(F.struct("building_id", "since", "until"))).alias("buildings"))


def identify_buildings(panel: DataFrame, matched: DataFrame) -> DataFrame:
    """The buildings that stood on the site of each panel row in its year."""
    rows = join_back(panel.select("src_row", "year", "site_key"), buildings_of_sites(matched), ["site_key"], "left")
    year = F.col("year")
    stood = F.filter("buildings", lambda b: F.coalesce(b.since <= year, F.lit(True)) & F.coalesce(b.until >= year, F.lit(True)))
    ids = F.coalesce(F.transform(stood, lambda b: b.building_id), F.array().cast("array<bigint>"))
    return rows.select("src_row", "year", "site_key", ids.alias("building_ids"))


def check_conversions(rows: DataFrame, profile: DataFrame, matched: DataFrame, listed: DataFrame) -> DataFrame:
    """What permits say about every site of ``profile`` whose office use gave way to housing.

    ``outcome`` is ``rebuilt`` if a demolition or new building was finished between
    the last office year and the first residential one, else ``converted`` if an
    alteration was, else ``unproven``.  ``rows`` are those that the profile sums up;
    ``listed`` has the sites of the report on converted buildings.
    """
    changed = profile.where("converted").select("site_key")
    years = rows.groupBy("site_key").agg(F.max(F.when(is_off(), F.col("year"))).alias("off_year"), F.min(F.when(is_res(), F.col("year"))).alias("res_year"))
    sites = changed.join(years, "site_key")
    counted = matched.withColumn("work", kind_of_work()).where(F.col("work").isin(ALTERATION, DEMOLITION, NEW_BUILDING))
    counted = counted.join(sites, "site_key").where(F.year("completed_on").between(F.col("off_year"), F.col("res_year")))
    proof = counted.groupBy("site_key").agg(
        F.bool_or(F.col("work") != ALTERATION).alias("rebuilt"), F.array_sort(F.collect_set("building_id")).alias("building_ids"))
    found = sites.join(proof, "site_key", "left").join(listed.select("site_key").distinct().withColumn("listed", F.lit(True)), "site_key", "left")
    outcome = F.when(F.col("rebuilt"), "rebuilt").when(F.col("rebuilt").isNotNull(), "converted").otherwise("unproven")
    return found.select(
        "site_key", "off_year", "res_year", outcome.alias("outcome"), F.coalesce("building_ids", F.array().cast("array<bigint>")).alias("building_ids"),
        F.coalesce("listed", F.lit(False)).alias("listed"))
