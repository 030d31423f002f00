"""Lineage roots against a plain walk of the parent pointers."""

from __future__ import annotations

from lotshift import jobs
from lotshift.plans.lineage import lineage_roots
from tests.conftest import data_dir


def walk(nxt: dict[str, str], key: str) -> tuple[str, int, bool]:
    seen: list[str] = []
    cur = key
    while cur in nxt and cur not in seen:
        seen.append(cur)
        cur = nxt[cur]
    if cur in seen:
        cycle = seen[seen.index(cur):]
        root = min(cycle)
        return root, seen.index(root), True
    return cur, len(seen), False


def expected(rows: list[tuple[str, str | None]]) -> dict[str, tuple[str, int, bool]]:
    nxt: dict[str, str] = {}
    for lot, parent in rows:
        if parent is not None:
            nxt[lot] = min(parent, nxt.get(lot, parent))
    return {lot: walk(nxt, lot) for lot, _ in rows}


def check(df, rows):
    got = {r.lot_key: (r.root_key, r.hops, r.cyclic) for r in df.collect()}
    assert got == expected(rows)


def test_chains_parents_and_cycles(spark):
    rows = [
        ("c", "b"), ("b", "a"), ("a", None),          # two hops
        ("d", "x"), ("d", "b"),                        # two parents: follow the smaller key
        ("p", "q"), ("q", "r"), ("r", "p"), ("s", "q"),  # cycle p-q-r and a tail into it
        ("z", "z"),                                    # a lot that names itself
        ("lone", None),
    ]
    panel = spark.createDataFrame(rows, "lot_key string, parent_key string")
    check(lineage_roots(panel), rows)


def test_panel_lineage(spark):
    df = jobs.site_lineage_roots(spark, data_dir("sf0.001"))
    panel = jobs.lot_panel(spark, data_dir("sf0.001")).select("lot_key", "parent_key").collect()
    check(df, [(r.lot_key, r.parent_key) for r in panel])
