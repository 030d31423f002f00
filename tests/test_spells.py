"""Use spells of lots against a direct walk over small made-up panels."""

from __future__ import annotations

from lotshift.plans.panel import normalize_lots
from lotshift.plans.summaries import lot_use_spells
from lotshift.schema import PANEL_SCHEMA
from tests.test_likelihood import HOUSING, OFFICE, OTHER, panel_row


def walk_spells(per_year: dict[str, dict[int, tuple]]) -> set[tuple]:
    """Spells by walking each lot's years in order."""
    out = set()
    for lot, years in per_year.items():
        spell, prev_year, prev_use, first = 0, None, None, None
        ordered = sorted(years)
        for i, year in enumerate(ordered):
            use = years[year]
            if prev_year is None or year != prev_year + 1 or use != prev_use:
                spell += 1
                first = year
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            if nxt is None or nxt != year + 1 or years[nxt] != use:
                out.add((lot, spell, use[0], use[1], first, year, year - first + 1))
            prev_year, prev_use = year, use
    return out


def test_spells_match_walk(spark):
    # Made-up lots: 1 goes office -> other -> housing with a missing year;
    # 2 has repeated years whose first row decides; 3 has a missing class
    # (use OTHER, group NULL) between office years.
    rows, n = [], 0
    plan = {
        1: {2003: OFFICE, 2004: OFFICE, 2005: OTHER, 2006: HOUSING, 2008: HOUSING, 2009: HOUSING},
        2: {2003: OFFICE, 2004: HOUSING, 2005: HOUSING},
        3: {2010: OFFICE, 2011: dict(OFFICE, bldg_class=None), 2012: OFFICE},
    }
    for block, years in plan.items():
        for year, use in years.items():
            n += 1
            rows.append(panel_row(n, year, block, 1, use))
    rows.append(panel_row(n + 1, 2004, 2, 1, OFFICE))  # later row of 2004: ignored
    rows.append(panel_row(0, 2005, 2, 1, OTHER))  # earliest row of 2005: decides
    panel = normalize_lots(spark.createDataFrame(rows, PANEL_SCHEMA))
    got = {tuple(r) for r in lot_use_spells(panel).select(
        "lot_key", "spell_no", "category", "class_group", "first_year", "last_year", "n_years").collect()}
    codes = {"O4": ("OFF", "O"), "D4": ("RES", "D"), "K1": ("OTHER", "K"), None: ("OTHER", None)}
    per_year: dict[str, dict[int, tuple]] = {}
    decided: dict[tuple, int] = {}
    for r in rows:
        key = (f"1_{r.block}_{r.lot}", r.year)
        if key not in decided or r.src_row < decided[key]:
            decided[key] = r.src_row
            per_year.setdefault(key[0], {})[r.year] = codes[r.bldg_class]
    assert got == walk_spells(per_year)
    assert ("1_3_1", 2, "OTHER", None, 2011, 2011, 1) in got
    assert ("1_1_1", 4, "RES", "D", 2008, 2009, 2) in got
