"""The conversion-likelihood model: examples and labels checked against a
brute-force reading of small made-up panels, and held-out accuracy on
examples whose label follows a known rule."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lotshift import jobs
from lotshift.config import SCRIPT
from lotshift.plans import equivalent_sql as sql
from lotshift.plans.likelihood import FEATURES, ModelSettings, examples, fit_conversion_model, score_sites
from lotshift.plans.panel import normalize_lots
from lotshift.schema import PANEL_SCHEMA
from tests.conftest import assert_same, data_dir, duck_for

OFFICE = dict(bldg_class="O4", bldg_area=100000.0, office_area=90000.0, res_area=0.0, units_res=0)
HOUSING = dict(bldg_class="D4", bldg_area=100000.0, office_area=0.0, res_area=90000.0, units_res=80)
OTHER = dict(bldg_class="K1", bldg_area=100000.0, office_area=0.0, res_area=0.0, units_res=0)


def panel_row(src_row: int, year: int, block: int, lot: int, use: dict, **extra) -> Row:
    values = {f: None for f in PANEL_SCHEMA.fieldNames()}
    values.update(
        src_row=src_row, year=year, borough="MN", block=block, lot=lot, bbl=f"1{block or 0:05d}{lot or 0:04d}", app_bbl=0,
        com_area=0.0, retail_area=0.0, garage_area=0.0, storage_area=0.0, factory_area=0.0,
        year_built=1950, year_alter1=0, lon=-73.95, lat=40.6,
    )
    values.update(use)
    values.update(extra)
    return Row(**values)


def made_up_panel(spark):
    """Three made-up sites: one converts in 2010, one stays office, one is
    office after other use; plus a repeated row, a row without a key and a
    missing area."""
    uses = {
        1: {y: OFFICE if y < 2010 else HOUSING for y in range(2003, 2018)},
        2: {y: OFFICE for y in range(2003, 2018) if y != 2007},
        3: {y: OTHER if y < 2008 else OFFICE for y in range(2003, 2018)},
    }
    rows, n = [], 0
    for block, years in uses.items():
        for year, use in years.items():
            n += 1
            rows.append(panel_row(n, year, block, 1, use))
    rows.append(panel_row(n + 1, 2005, 1, 1, OFFICE))
    rows.append(panel_row(n + 2, 2006, 2, 1, OFFICE, bldg_area=None))
    rows.append(panel_row(n + 3, 2006, None, None, OFFICE, borough=None, bbl="0"))
    return rows


def brute_force_labels(rows, horizon: int, stock_year: int) -> dict[tuple[str, int], tuple[float, bool]]:
    """(site, year) -> (label, observable) of office site-years, from rows."""
    by_site: dict[str, dict[int, set[str]]] = {}
    for r in rows:
        if r.block is None:
            continue
        use = "OFF" if r.bldg_class == "O4" else "RES" if r.bldg_class == "D4" else "OTHER"
        by_site.setdefault(f"1_{r.block}_{r.lot}", {}).setdefault(r.year, set()).add(use)
    out = {}
    for site, years in by_site.items():
        for year, uses in years.items():
            res_before = any("RES" in years[y] for y in years if y < year)
            if "OFF" in uses and "RES" not in uses and not res_before:
                ahead = any("RES" in years.get(y, set()) for y in range(year + 1, year + horizon + 1))
                out[(site, year)] = (1.0 if ahead else 0.0, year + horizon <= stock_year)
    return out


def test_examples_match_brute_force(spark):
    rows = made_up_panel(spark)
    panel = normalize_lots(spark.createDataFrame(rows, PANEL_SCHEMA))
    settings = ModelSettings(horizon=5)
    got = {
        (r.site_key, r.as_of_year): (r.label, r.observable)
        for r in examples(panel, SCRIPT, settings).collect()
    }
    assert got == brute_force_labels(rows, settings.horizon, SCRIPT.stock_year)
    site1 = {r.as_of_year: r for r in examples(panel, SCRIPT, settings).where(F.col("site_key") == "1_1_1").collect()}
    # The repeated 2005 row doubles that year's area; the next year's change is -0.5.
    assert site1[2005].bldg_area == 200000.0
    assert site1[2006].area_change == -0.5
    assert site1[2009].office_years == 7.0


def synthetic_examples(spark, n_sites: int, seed: int):
    """Made-up examples: conversion is likely for old, mostly empty office
    buildings, with noise, so a fitted model must rank them higher."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_sites):
        values = {name: rng.gauss(0.0, 1.0) for name in FEATURES}
        values["office_share"] = rng.random()
        values["building_age"] = rng.uniform(0, 120)
        if i % 17 == 0:
            values["building_age"] = None
        if i % 23 == 0:
            values["area_change"] = float("inf")
        age = values["building_age"] if values["building_age"] is not None else 60.0
        logit = 3.0 * (age - 60.0) / 40.0 - 4.0 * (values["office_share"] - 0.5) - 1.0
        label = 1.0 if rng.random() < 1.0 / (1.0 + math.exp(-logit)) else 0.0
        rows.append(
            Row(
                site_key=f"s{i}", as_of_year=2010, bldg_area=1.0, office_area=1.0, **values,
                label=label, observable=True, held_out=(i % 5 == 0),
            )
        )
    return spark.createDataFrame(rows)


def test_held_out_accuracy(spark):
    data = synthetic_examples(spark, 2000, seed=3)
    model, metrics = fit_conversion_model(data, ModelSettings())
    assert metrics["n_test"] == 400 and metrics["n_train"] == 1600
    assert metrics["auc"] > 0.8
    scored = score_sites(model, data, 2010)
    assert scored.count() == 2000
    bounds = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    # Missing features are shown as they came in, not as filled.
    assert scored.where(F.col("building_age").isNull()).count() == len(range(0, 2000, 17))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_every_office_site_of_the_stock_year(spark, folder):
    path = data_dir(folder)
    scores = jobs.conversion_likelihood_model(spark, path)
    assert_same(scores.select("site_key"), duck_for(path), sql.OFFICE_SITES_SCORED)
    assert scores.where(F.col("score").isNull()).count() == 0
