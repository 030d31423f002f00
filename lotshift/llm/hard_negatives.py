"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

The score of two rows is the inner product of their vectors.  All rows are dealt
into tiles of neighbouring vectors.  Each tile packs its rows into an R-tree: they
are sorted by one coordinate after the other and cut in half each time, and every
node keeps the box that bounds its vectors.  A box gives the lowest and highest
inner product that an anchor can have in it, so a search opens the most promising
box first and leaves out those outside the wanted scores or below the rows found.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotshift.llm.whitening import complete_vectors
from lotshift.llm.workspace import Workspace

LEAF_ROWS, FANOUT = 64, 16
#: A tile is held in memory.
TILE_ROWS = 1 << 17
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90

_POSITIVES = "array<struct<id:bigint,score:bigint>>"
_FOUND = "row bigint, nth int, id bigint, score bigint"


class PackedTree:
    """An R-tree over the rows of one tile; rows are held in packed order."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        n = len(ids)
        cell = np.unique(labels, return_inverse=True)[1]  # boxes of one label, where it has enough rows
        order = np.lexsort((rows, ids, cell))
        by_spread = np.argsort(-np.ptp(vectors, axis=0), kind="stable")
        for level in range(max(0, int(np.ceil(np.log2(max(n, 1) / LEAF_ROWS))))):
            order = np.lexsort((rows, ids, vectors[:, by_spread[level % len(by_spread)]], cell))
            sorted_cell = cell[order]
            first = np.r_[0, np.flatnonzero(np.diff(sorted_cell)) + 1]
            sizes = np.diff(np.r_[first, n])
            place = np.arange(n) - np.repeat(first, sizes)
            half = (place >= np.repeat((sizes + 1) // 2, sizes)) & (np.repeat(sizes, sizes) > LEAF_ROWS)
            cell[order] = sorted_cell * 2 + half
        order = np.lexsort((rows, ids, cell))
        self.vectors, self.ids, self.rows, self.labels = vectors[order], ids[order], rows[order], labels[order]
        cuts = np.r_[0, np.flatnonzero(np.diff(cell[order])) + 1, n]
        self.starts, self.stops = cuts[:-1], cuts[1:]
        # levels[0] holds the boxes of the leaves, the last level at most FANOUT boxes
        self.levels = [(np.minimum.reduceat(self.vectors, self.starts), np.maximum.reduceat(self.vectors, self.starts), np.minimum.reduceat(self.ids, self.starts))]
        while len(self.levels[-1][0]) > FANOUT:
            low, high, least = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.minimum.reduceat(least, at)))

    def search(self, anchor: np.ndarray, windows: list[tuple[float, float]], wanted: Callable[[slice], np.ndarray], most: int) -> list[list[tuple[float, int]]]:
        """For each window, the first ``most`` wanted rows with a score in it, as pairs of minus score and id."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        queue: list[tuple[float, int, int, float, int]] = []

        def useful(top: float, bottom: float, least: int) -> bool:
            # Equal scores go by id, so a box that can only tie needs a smaller id to matter.
            return any(
                top >= low and bottom <= high and (len(kept) < most or (-min(top, high), least) < kept[-1])
                for (low, high), kept in zip(windows, found))

        def offer(level: int, first: int, stop: int) -> None:
            low, high, least = (x[first:stop] for x in self.levels[level])
            tops, bottoms = high @ up + low @ down, low @ up + high @ down
            for k, (top, bottom, smallest) in enumerate(zip(tops.tolist(), bottoms.tolist(), least.tolist()), first):
                if useful(top, bottom, smallest):
                    heapq.heappush(queue, (-top, smallest, level, bottom, k))

        offer(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            top, smallest, level, bottom, k = heapq.heappop(queue)
            if not useful(-top, bottom, smallest):
                continue
            if level:
                offer(level - 1, k * FANOUT, (k + 1) * FANOUT)
                continue
            own = slice(self.starts[k], self.stops[k])
            scores, fits = self.vectors[own] @ anchor, wanted(own)
            for w, (low, high) in enumerate(windows):
                bar = -found[w][-1][0] if len(found[w]) == most else low
                at = np.flatnonzero(fits & (scores >= max(low, bar)) & (scores <= high))
                if len(at):
                    found[w] = heapq.nsmallest(most, found[w] + list(zip((-scores[at]).tolist(), self.ids[own][at].tolist())))
        return found


def _answer(positives: int, negatives: int, low: int, high: int) -> Callable:
    """Searches the tree of each tile, whose rows come first, for the anchors that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, tree, kept = None, None, []
        for batch in batches:
            tiles, asks = batch.column("tile").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(tiles) != 0) | (asks[1:] != asks[:-1])) + 1).tolist(), len(tiles)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                if tiles[start] != tile:
                    tile, tree, kept = tiles[start], None, []
                part = batch.slice(start, stop - start)
                if not asks[start]:
                    kept.append(part.select(["row", "id", "label", "vector"]))
                    continue
                if tree is None and kept:
                    tree = PackedTree(*_columns(pa.Table.from_batches(kept).combine_chunks().to_batches(max_chunksize=1 << 31)[0]))
                    kept = []
                if tree is not None:
                    yield _found(tree, part, positives, negatives, low, high)

    return run


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(float)
    labels = np.array(batch.column("label").to_pylist(), object).astype(str)
    return vectors, batch.column("id").to_numpy(), batch.column("row").to_numpy(), labels


def _found(tree: PackedTree, anchors: pa.RecordBatch, positives: int, negatives: int, low: int, high: int) -> pa.RecordBatch:
    out: list[tuple[int, int, int, int]] = []
    vectors, _, rows, labels = _columns(anchors)
    for vector, row, label, known in zip(vectors, rows.tolist(), labels, anchors.column("positives").to_pylist()):
        if known is None:
            wanted = lambda own: (tree.labels[own] == label) & (tree.rows[own] != row)
            found = tree.search(vector, [(-np.inf, np.inf)], wanted, positives)
        else:
            # low * positive <= 100 * score <= high * positive, for whole scores
            windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in known]
            found = tree.search(vector, windows, lambda own: tree.labels[own] != label, negatives)
        out += [(row, nth, other, int(-score)) for nth, kept in enumerate(found) for score, other in kept]
    columns = zip(*out) if out else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["row", "nth", "id", "score"])


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH,
) -> DataFrame:
    """Hard negatives of every row for which ``is_anchor`` holds, searched among all rows.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  For each of them, its hard negatives are the first
    ``negatives`` rows of other labels that score from ``low`` to ``high`` per cent
    of it.  Higher scores come first, equal ones by smaller id.  Vectors hold whole
    numbers; scores are exact up to 2**53.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a NULL id, label or
    vector, with NULL entries, or with another length than most take no part.
    Rows that repeat an id are rows of their own.  A positive with a score below 0
    has no hard negatives, one of 0 only those of score 0.
    """
    spark = rows.sparkSession
    space = Workspace(spark)
    rows = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<bigint>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("id is not null and label is not null")
    rows = space.save("rows", complete_vectors(rows, "vector").withColumn("row", F.monotonically_increasing_id()))
    tiles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TILE_ROWS))
    first = [F.get("vector", k) for k in range(3)]
    tiled = space.save("tiled", rows.repartitionByRange(tiles, *first, "id").withColumn("tile", F.spark_partition_id()))
    tiled = tiled.select("tile", F.lit(False).alias("asks"), "row", "id", "label", "vector", F.lit(None).cast(_POSITIVES).alias("positives"))

    def search(anchors: DataFrame) -> DataFrame:
        """What every tile holds for each of the anchors."""
        asked = anchors.withColumns({"tile": F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))), "asks": F.lit(True)})
        both = tiled.unionByName(asked, allowMissingColumns=True)
        return both.repartitionByRange(tiles, "tile").sortWithinPartitions("tile", "asks").mapInArrow(_answer(positives, negatives, low, high), _FOUND)

    def best(found: DataFrame, most: int) -> DataFrame:
        place = Window.partitionBy("row", "nth").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)

    anchors = rows.where("is_anchor").select("row", "id", "label", "vector")
    known = best(search(anchors), positives).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    known = known.select("row", F.transform("positives", lambda p: F.struct(p.id.alias("id"), p.score.alias("score"))).alias("positives"))
    known = space.save("positives", anchors.join(known, "row"))
    found = best(search(known), negatives).withColumnRenamed("id", "negative_id")
    positive = F.get("positives", F.col("nth"))
    return found.join(known.select("row", "id", "positives"), "row").select(
        F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id",
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
