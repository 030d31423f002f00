"""Approximate summaries against exact answers, within their stated bounds."""

from __future__ import annotations

from lotshift import jobs
from lotshift.plans import equivalent_sql as sql
from tests.conftest import data_dir, duck_for

LOT_ZONE_PANEL = sql._PANEL_ZONES.rstrip("\n") + sql._LOT_ZONE_CTE


def test_distinct_counts_within_five_percent(spark):
    path = data_dir("sf0.01")
    got = {(r.neighborhood, r.year): r for r in jobs.approx_distinct_lots_by_zone(spark, path).collect()}
    exact = duck_for(path).sql(
        LOT_ZONE_PANEL
        + """
        SELECT z.neighborhood, l.year, count(*) AS n_rows, count(DISTINCT l.lot_key) AS n_lots,
               count(DISTINCT l.site_key) AS n_sites
        FROM lots l LEFT JOIN lot_zone z ON l.lot_key = z.lot_key GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for nb, year, n_rows, n_lots, n_sites in exact:
        row = got[(nb, year)]
        assert row.n_rows == n_rows
        assert abs(row.n_lots - n_lots) <= max(1, 0.05 * n_lots)
        assert abs(row.n_sites - n_sites) <= max(1, 0.05 * n_sites)


def test_quartiles_within_one_percent_of_rank(spark):
    path = data_dir("sf0.01")
    got = {r.neighborhood: r for r in jobs.approx_area_quantiles_by_zone(spark, path).collect()}
    con = duck_for(path)
    groups = con.sql(
        LOT_ZONE_PANEL
        + """,
        newest AS (SELECT * FROM lots QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1)
        SELECT z.neighborhood, count(*) AS n, list_sort(list(n.bldg_area) FILTER (WHERE n.bldg_area IS NOT NULL)) AS areas
        FROM newest n LEFT JOIN lot_zone z ON n.lot_key = z.lot_key WHERE n.year = 2017 GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(groups)
    for nb, n, areas in groups:
        row = got[nb]
        assert row.n_lots == n
        for q, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if not areas:
                assert value is None
                continue
            target = q * len(areas)
            ranks = [i + 1 for i, a in enumerate(areas) if a == value]
            assert ranks, f"{value} is not a value of {nb}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
