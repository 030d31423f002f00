"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotshift.llm.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Smallest reachable id, ``component``, of each id in the columns ``a`` and ``b`` of ``links``.

    Each round points every node to its smallest neighbour, and from there once
    more, and contracts the links to the nodes pointed at; links inside one node
    vanish.  The table of links shrinks fast, so rounds grow with the logarithm
    of the largest component.  Ids without links are not in the result.
    """
    ends = links.where("a != b")
    links = space.save(f"{name}_links_0", ends.union(ends.select("b", "a")).distinct())
    labels = None
    for n in count(1):
        least = space.save(f"{name}_least_{n}", links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("up")))
        further = least.select(F.col("id").alias("up"), F.col("up").alias("top"))
        tops = space.save(f"{name}_tops_{n}", least.join(further, "up").select("id", "top"))
        if labels is None:
            labels = tops.withColumnRenamed("top", "component")
        else:
            moved = labels.join(tops.withColumnRenamed("id", "component"), "component", "left")
            labels = space.save(f"{name}_labels_{n}", moved.select("id", F.coalesce("top", "component").alias("component")))
        for end in ("a", "b"):
            links = links.join(tops.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("top", end)
        links = space.save(f"{name}_links_{n}", links.where("a != b").distinct())
        space.remove(f"{name}_links_{n - 1}", f"{name}_least_{n}", *([f"{name}_tops_{n}", f"{name}_labels_{n - 1}"] if n > 2 else []))
        if links.isEmpty():
            return labels
