"""Link documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Documents with equal sets form one class, and one member stands for it.  Classes
meet in tiles: rows of similar size that share a band of minimum hashes.  In a
tile, hashed bitmaps bound the overlap of each pair from above; pairs that could
reach the threshold connect their classes to a candidate group.  The sets of each
group are then intersected exactly, again in tiles, and links join components.
Rows of large groups meet a few representatives first.

Bands decide only where classes meet.  With the default 28 bands of two hashes a
pair at a similarity of exactly 0.8 misses all of them with probability 4e-13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotshift.llm.components import connected_components
from lotshift.llm.text_arrays import NOT_WHITE_SPACE, Words, groups, mix, run_hashes, sequence_hashes, slices
from lotshift.llm.workspace import Workspace
from lotshift.operators.ordering import join_back

SHINGLE = 5
PERCENT = 80
BANDS = 28
TILE = 96
#: Tiles of bitmaps alone, which are small, can hold more rows.
BITMAP_TILE = 1024
REPRESENTATIVES = 8

_SKETCH = "id bigint, n_shingles bigint, set_hash binary, bands array<bigint>, bits binary"
_LINKS = "a bigint, b bigint, crowd bigint, mask bigint"
_SETS = "id bigint, group bigint, members bigint, n_shingles bigint, bits binary, shingles binary"


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; shorter texts have one shingle."""
    words = Words(column, NOT_WHITE_SPACE)
    runs, out = run_hashes(words.hashes, size), []
    for first, stop in zip(words.bounds[:-1], words.bounds[1:]):
        if stop - first >= size:
            out.append(np.unique(runs[first : stop - size + 1]))
        elif stop > first:
            out.append(sequence_hashes([words.hashes[k : k + 1] for k in range(first, stop)]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A set bit for each hash, in as many bits as the next power of two from the set's size on."""
    width = max(64, 1 << int(len(shingles) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def _sketches(size: int, bands: int) -> Callable:
    seeds = np.random.default_rng(11).integers(1, 2**63, 2 * bands, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                filled = [s for s in sets if len(s)]
                least = np.zeros((len(filled), 2 * bands), np.uint64)
                if filled:
                    joined, starts = np.concatenate(filled), np.cumsum([0] + [len(s) for s in filled[:-1]])
                    for k, seed in enumerate(seeds):
                        values = joined * seed
                        least[:, k] = np.minimum.reduceat(values ^ (values >> np.uint64(32)), starts)
                keys = mix(least[:, ::2] + mix(least[:, 1::2] + np.arange(bands, dtype=np.uint64))).view(np.int64)
                rows = iter(keys)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_hash": pa.array([_digest(s) for s in sets], pa.binary()),
                    "bands": pa.array([next(rows) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    "bits": pa.array([bitmap(s).tobytes() if len(s) else b"" for s in sets], pa.binary()),
                })

    return run


def _digest(shingles: np.ndarray) -> bytes | None:
    """128 bits that equal sets share."""
    if not len(shingles):
        return None
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5555555555555555)).sum()], np.uint64).tobytes()


def overlap_needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection at which sets of these sizes link: 100 i >= percent (a + b - i)."""
    return -(-percent * (a + b) // (100 + percent))


def _main_class(masks: Column) -> Column:
    """Representatives that hang together, from the sets of representatives that rows are joined to; 0 if there are none.

    ``masks`` are pairs of a number of rows and a set, as bits.  It begins with the
    most frequent set and adds those that share a member with what was found.
    """
    known = F.filter(masks, lambda m: m["mask"] != 0)
    grow = lambda found, m: F.when(m["mask"].bitwiseAND(found) != 0, found.bitwiseOR(m["mask"])).otherwise(found)
    start = F.coalesce(F.array_max(known)["mask"], F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(REPRESENTATIVES)), start, lambda found, _: F.aggregate(known, found, grow))


def _banded(bands: Column, sizes: Column, percent: int) -> Column:
    """Keys under which rows of similar size meet that share a band of minimum hashes.

    Sets that link lie in the same size band or in neighbouring ones, so with two
    keys a row, every two that can link share one.
    """
    size = F.floor(F.log(sizes) / float(np.log(100 / percent) * (1 + 1e-9))).cast("long")
    return F.flatten(F.transform(bands, lambda b: F.array(F.xxhash64(b, size), F.xxhash64(b, size + 1))))


def _star_tiles(rows: DataFrame) -> DataFrame:
    """Blocks of each crowd, with its representatives added to every block."""
    blocks = F.ceil(F.col("members") / TILE).cast("int")
    first = Window.partitionBy("crowd").orderBy(F.xxhash64("id", F.lit("representative")), "id")
    chosen = rows.withColumn("star", F.row_number().over(first)).where(F.col("star") <= REPRESENTATIVES)
    chosen = chosen.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    others = rows.withColumns({"star": F.lit(0), "block": F.pmod(F.xxhash64("id"), blocks).cast("int")})
    return others.unionByName(chosen).withColumns({"tile": F.xxhash64("crowd", "block"), "main": F.lit(False)}).drop("members", "block")


def _rest_tiles(rows: DataFrame, rest: DataFrame, size: int) -> DataFrame:
    """Tiles of about ``size`` rows in which each of the ``rest`` (``crowd``, ``id``) meets all rows of its crowd."""
    left = rest.groupBy("crowd").agg(F.count("*").alias("n_rest"))
    marked = rest.select(F.col("crowd").alias("of"), F.col("id").alias("who"), F.lit(True).alias("is_rest"))
    rows = join_back(rows, left, ["crowd"]).join(marked, (F.col("crowd") == F.col("of")) & (F.col("id") == F.col("who")), "left").drop("of", "who")
    few, all_ = (F.ceil(F.col(n) * 2 / size).cast("int") for n in ("n_rest", "members"))
    side = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), n).cast("int")
    across = rows.withColumns({"block": side(all_, "all"), "other": F.explode(F.sequence(F.lit(0), few - 1))})
    along = rows.where("is_rest").withColumns({"other": side(few, "few"), "block": F.explode(F.sequence(F.lit(0), all_ - 1))})
    tiles = across.unionByName(along).withColumns({"tile": F.xxhash64("crowd", "block", "other"), "main": F.col("is_rest").isNull(), "star": F.lit(0)})
    return tiles.drop("members", "n_rest", "is_rest", "block", "other")


def _group_links(rows: DataFrame, percent: int, exact: bool, space: Workspace, name: str) -> DataFrame:
    """Links ``a``, ``b`` that join the rows of each ``group`` wherever two of them link.

    A group of up to ``TILE`` rows is one tile, in which all meet.  A larger one is
    dealt into blocks, and a few representatives meet every block.  In a group of near copies that joins almost all rows; only those left
    out go on to meet every other row, so the work grows with the group, not with
    its square.
    """
    tiles = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meet = lambda dealt: dealt.repartition(tiles, "tile").sortWithinPartitions("tile").mapInArrow(_links(percent, exact), _LINKS)
    small = rows.where(F.col("members") <= TILE).withColumns({"tile": F.xxhash64("group"), "crowd": F.lit(0).cast("long"), "star": F.lit(0), "main": F.lit(False)})
    links = space.save(f"{name}_small", meet(small.drop("group", "members")).where("b is not null").select("a", "b"))
    large = space.save(f"{name}_large", rows.where(F.col("members") > TILE).withColumnRenamed("group", "crowd"))
    stars = space.save(f"{name}_stars", meet(_star_tiles(large)))
    links = links.union(stars.where("b is not null").select("a", "b"))
    masks = stars.where("b is null").groupBy("crowd", "mask").agg(F.count("*").alias("n"))
    main = masks.groupBy("crowd").agg(_main_class(F.collect_list(F.struct("n", "mask"))).alias("joined"))
    rest = join_back(stars.where("b is null"), main, ["crowd"]).where(F.col("mask").bitwiseAND(F.col("joined")) == 0)
    rest = space.save(f"{name}_rest", rest.select("crowd", F.col("a").alias("id")))
    return links.union(meet(_rest_tiles(large, rest, TILE if exact else BITMAP_TILE)).where("b is not null").select("a", "b"))


def _bounded_pairs(sizes: np.ndarray, bits: list[bytes], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the later rows whose overlap with it may be large enough."""
    widths = np.array([len(b) for b in bits])
    for i in range(len(bits) - 1):
        near = i + 1 + np.flatnonzero(np.minimum(sizes[i], sizes[i + 1 :]) * 100 >= np.maximum(sizes[i], sizes[i + 1 :]) * percent)
        for width in np.unique(widths[near]):
            others = near[widths[near] == width]
            least = min(width, widths[i])
            mine, theirs = _folded([bits[i]], least)[0], _folded([bits[j] for j in others], least)
            only_mine, only_theirs = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (mine & ~theirs, theirs & ~mine))
            bound = np.minimum(sizes[i] - only_mine, sizes[others] - only_theirs)
            yield i, others[bound >= overlap_needed(sizes[i], sizes[others], percent)]


def _folded(bits: list[bytes], width: int) -> np.ndarray:
    """Bitmaps of equal width as rows of 64-bit words, halved by OR down to ``width`` bytes."""
    rows = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1, width)
    return np.ascontiguousarray(np.bitwise_or.reduce(rows, axis=1)).view(np.uint64)


def _links(percent: int, exact: bool) -> Callable:
    """Links that join the rows of each tile; without ``exact``, wherever the bitmaps allow one.

    Rows marked ``main`` count as joined already.  For each row that is no added
    representative, ``mask`` tells which representatives it is joined to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            ids, sizes, star = tile["id"].to_numpy(), tile["n_shingles"].to_numpy(), tile["star"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()] if exact else None
            joined = np.where(tile["main"].to_numpy(), -1, np.arange(len(ids)))  # rows with one number are connected already
            links = []
            for i, others in _bounded_pairs(sizes, tile["bits"].to_pylist(), percent):
                while len(others := others[joined[others] != joined[i]]):
                    j, others = others[0], others[1:]
                    if exact and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) < overlap_needed(sizes[i], sizes[j], percent):
                        continue
                    joined[joined == joined[j]] = joined[i]
                    links.append((ids[i], ids[j]))
            if links:
                yield _as_links(*zip(*links), tile["crowd"][0].as_py())
            if star.any():
                masks = np.zeros(len(ids), np.int64)
                for k in np.flatnonzero(star):
                    masks[joined == joined[k]] |= 1 << int(star[k] - 1)
                yield _as_links(ids[star == 0], None, tile["crowd"][0].as_py(), masks[star == 0])

    return run


def _as_links(a, b, crowd: int, mask=None) -> pa.RecordBatch:
    none = [None] * len(a)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, none if b is None else b, [crowd] * len(a), none if mask is None else mask)], ["a", "b", "crowd", "mask"])


def link_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle: int = SHINGLE, percent: int = PERCENT, bands: int = BANDS,
) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links.  Words are separated by
    white space, A-Z lower-cased.  A text of fewer than ``shingle`` words has one
    shingle, the whole; NULL, empty and blank texts have none and link with
    nothing.  Ids are whole numbers; rows that repeat an id are kept and share
    its component.  A NULL id takes part in no link and has a NULL component.
    """
    space = Workspace(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = space.save("sketches", rows.mapInArrow(_sketches(shingle, bands), _SKETCH))

    classes = space.save("classes", sketches.where("id is not null and set_hash is not null").groupBy("set_hash").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("bits").alias("bits")))
    # Bands that several classes share; bands shared by the same classes count once.
    bands_of = classes.select("id", F.explode(_banded(F.col("bands"), F.col("n_shingles"), percent)).alias("band"))
    crowds = bands_of.groupBy("band").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("crowd")).where("members > 1")
    meeting = bands_of.join(space.save("crowds", crowds), "band").select(F.col("crowd").alias("group"), "members", "id").distinct()
    meeting = space.save("meeting", meeting).join(classes.select("id", "n_shingles", "bits"), "id")
    possible = _group_links(meeting, percent, False, space, "bounded")
    candidates = connected_components(possible, space, "possible")

    sizes = candidates.groupBy("component").agg(F.count("*").alias("members"))
    members = space.save("members", candidates.join(space.save("sizes", sizes), "component").withColumnRenamed("component", "group"))
    sets = rows.join(members, "id").mapInArrow(_exact_sets(shingle), _SETS)
    links = _group_links(sets, percent, True, space, "compared")
    linked = connected_components(links, space, "exact")

    found = space.save("components", classes.select("set_hash", "id").join(linked, "id", "left").select("set_hash", F.coalesce("component", "id").alias("component")))
    return sketches.join(found, "set_hash", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _exact_sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_pydict({
                    **{c: part.column(c) for c in ("id", "group", "members")},
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "bits": pa.array([bitmap(s).tobytes() for s in sets], pa.binary()),
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                })

    return run
