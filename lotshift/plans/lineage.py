"""Lot lineage followed through any number of splits.

Every panel row with a parent key is an edge from its lot to the parent; a
lot with several parents follows the smallest key.  The edges form a graph in
which each key has at most one successor, so each key's root is found by
pointer doubling: every round replaces a key's pointer by its pointer's
pointer and adds up the hops, so a chain of length ``n`` is resolved in about
``log2(n)`` rounds of one join each, whatever the number of lots.  Each round
is checkpointed, so the plan stays short and a lost executor recomputes one
round only.

A path that runs into a cycle stops at the smallest key of that cycle.  Cycle
keys are found as the keys whose pointer is still moving after enough rounds
to cover every path; the smallest key of each cycle is spread with the same
doubling, and the hops to it are counted by a second doubling in which that
key is made an end point.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotshift.session import cut_lineage


def parent_edges(panel: DataFrame) -> DataFrame:
    """One edge per lot with a parent: ``node`` and its smallest ``parent``."""
    return (
        panel.where(F.col("parent_key").isNotNull())
        .groupBy(F.col("lot_key").alias("node"))
        .agg(F.min("parent_key").alias("parent"))
    )


def _initial(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``ptr`` (successor, or itself at an end), ``dist`` and ``done``
    (the pointer is an end point) for every node."""
    enders = edges.select(F.col("node").alias("__n"))
    with_next = nodes.join(edges, "node", "left")
    state = with_next.select(
        "node",
        F.coalesce("parent", "node").alias("ptr"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("dist"),
    )
    # done: the pointer has no successor of its own.
    return state.join(enders, state["ptr"] == enders["__n"], "left").select(
        "node", "ptr", "dist", F.col("__n").isNull().alias("done")
    )


def _jump(state: DataFrame, rounds: int) -> DataFrame:
    """Pointer doubling until every pointer is an end point or ``rounds`` pass."""
    state = cut_lineage(state)
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(
            F.col("node").alias("__p"), F.col("ptr").alias("__pp"), F.col("dist").alias("__pd"), F.col("done").alias("__done")
        )
        joined = state.join(hop, state["ptr"] == hop["__p"], "left")
        state = cut_lineage(
            joined.select(
                "node",
                F.when(F.col("done"), F.col("ptr")).otherwise(F.col("__pp")).alias("ptr"),
                F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("__pd")).alias("dist"),
                F.when(F.col("done"), F.lit(True)).otherwise(F.col("__done")).alias("done"),
            )
        )
    return state


def _cycle_minimum(cycle_nodes: DataFrame, edges: DataFrame, rounds: int) -> DataFrame:
    """``node`` and ``low``, the smallest key of the cycle the node lies on."""
    state = cycle_nodes.join(edges, "node").select(
        "node", F.col("parent").alias("ptr"), F.least("node", "parent").alias("low")
    )
    state = cut_lineage(state)
    for _ in range(rounds):
        hop = state.select(F.col("node").alias("__p"), F.col("ptr").alias("__pp"), F.col("low").alias("__pl"))
        joined = state.join(hop, state["ptr"] == hop["__p"], "inner")
        state = cut_lineage(
            joined.select("node", F.col("__pp").alias("ptr"), F.least("low", "__pl").alias("low"))
        )
    return state.select("node", "low")


def lineage_roots(panel: DataFrame) -> DataFrame:
    """Per lot key of the panel: ``root_key``, ``hops`` and ``cyclic``."""
    edges = cut_lineage(parent_edges(panel))
    lots = panel.select(F.col("lot_key").alias("node")).distinct()
    nodes = cut_lineage(lots.unionByName(edges.select(F.col("parent").alias("node"))).distinct())
    n = nodes.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    state = _jump(_initial(nodes, edges), rounds)

    stuck = state.where(~F.col("done"))
    if stuck.limit(1).count() == 0:
        resolved = state.select("node", F.col("ptr").alias("root_key"), "dist", F.lit(False).alias("cyclic"))
    else:
        # Every stuck pointer now lies on a cycle; its smallest key ends the path.
        on_cycle = stuck.select(F.col("ptr").alias("node")).distinct()
        low = _cycle_minimum(on_cycle, edges, rounds)
        stuck_root = stuck.join(low.withColumnRenamed("node", "ptr"), "ptr").select("node", F.col("low").alias("root"))
        cut_edges = edges.join(low.where(F.col("node") == F.col("low")).select("node"), "node", "left_anti")
        stuck_nodes = stuck.select("node").unionByName(on_cycle).distinct()
        again = _jump(_initial(stuck_nodes, cut_edges.join(stuck_nodes, "node", "left_semi")), rounds)
        cyc = stuck_root.join(again.select("node", "dist"), "node").select(
            "node", F.col("root").alias("root_key"), "dist", F.lit(True).alias("cyclic")
        )
        fine = state.where(F.col("done")).select(
            "node", F.col("ptr").alias("root_key"), "dist", F.lit(False).alias("cyclic")
        )
        resolved = fine.unionByName(cyc)
    return lots.join(resolved, "node").select(
        F.col("node").alias("lot_key"), "root_key", F.col("dist").cast("int").alias("hops"), "cyclic"
    )
