"""Find benchmark passages in documents by multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern; an item of
fewer words is one pattern.  Patterns of one length are searched together: a
shift table, indexed by the last two words of the window, tells how far the
window can move without missing a pattern.  Where it cannot move, the patterns
that end in those words and begin like the window are picked from suffix buckets
and compared word by word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotshift.llm.text_arrays import Words, run_hashes, sequence_hashes, slices

WINDOW = 10
LANE = 256
BLOCK_BYTES = 16 << 20

_FOUND = "array<struct<first:bigint,last:bigint>>"


@dataclass
class Patterns:
    """Patterns of one length, sorted by the hash of their last and first words."""

    words: np.ndarray  # patterns x length
    items: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray
    block: int

    @classmethod
    def of(cls, words: np.ndarray, items: np.ndarray) -> Patterns:
        length = words.shape[1]
        block = min(2, length)
        bits = max(12, int(4 * len(words) * length).bit_length())
        shifts = np.full(1 << bits, length - block + 1, np.uint8)
        for end in range(block, length + 1):  # later places allow smaller shifts, and overwrite
            h = sequence_hashes(list(words[:, end - block : end].T))
            shifts[(h & np.uint64(len(shifts) - 1)).astype(np.int64)] = length - end
        suffixes = _bucket_keys(*(sequence_hashes(list(x.T)) for x in (words[:, length - block :], words[:, :block])))
        order = np.argsort(suffixes, kind="stable")
        return cls(words[order], items[order], suffixes[order], shifts, block)


def _bucket_keys(last: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The suffix bucket of each window; its first words keep the buckets of frequent endings small."""
    return sequence_hashes([last, first])


def compile_patterns(texts: pa.Array, items: list[str], window: int = WINDOW) -> list[Patterns]:
    """One search table for each pattern length that occurs."""
    words, by_length = Words(texts), {}
    for row, item in enumerate(items):
        own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
        length = min(window, len(own))
        if length:
            views = np.lib.stride_tricks.sliding_window_view(own, length)
            by_length.setdefault(length, []).append((views, np.full(len(views), row)))
    return [Patterns.of(np.concatenate([v for v, _ in x]), np.concatenate([i for _, i in x])) for x in by_length.values()]


def search(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and item of every occurrence; windows stay inside their row.

    Rows are cut into lanes of equal length whose windows move side by side.
    """
    length = patterns.words.shape[1]
    first, stop = words.bounds[:-1] + length - 1, words.bounds[1:]
    lanes = np.maximum(0, -(-(stop - first) // LANE))
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = np.repeat(first, lanes) + nth * LANE  # last word of the window
    until = np.minimum(at + LANE, np.repeat(stop, lanes))
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blocks = run_hashes(words.hashes, patterns.block)
    shifts = patterns.shifts[(blocks & np.uint64(len(patterns.shifts) - 1)).astype(np.int64)]
    places, found = [], []
    while len(at):
        shift = shifts[at - patterns.block + 1]
        places.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < until
        at, until = at[going], until[going]
    ends = np.concatenate(places)
    suffix = _bucket_keys(blocks[ends - patterns.block + 1], blocks[ends - length + 1])
    low, high = (np.searchsorted(patterns.suffixes, suffix, side=s) for s in ("left", "right"))
    ends, low, high = (x[high > low] for x in (ends, low, high))
    starts = ends - length + 1
    while len(starts):  # the next pattern of each suffix bucket
        same = (words.hashes[starts[:, None] + np.arange(length)] == patterns.words[low]).all(axis=1)
        found.append((starts[same], patterns.items[low[same]]))
        low = low + 1
        starts, low, high = (x[low < high] for x in (starts, low, high))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([s for s, _ in found]), np.concatenate([i for _, i in found])


def _blocks_of_items(benchmark: DataFrame, most: int) -> Iterator[tuple[list[str], list[str], bool]]:
    """Ids and texts of the benchmark in blocks of bounded size, and whether the block is the last."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= most:
            yield ids, texts, False
            ids, texts, size = [], [], 0
    yield ids, texts, True


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The benchmark passages in each document.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside
    any occurrence), ``spans`` (first and last word of each hit run) and
    ``items`` (distinct ids of the items found, as strings, sorted).  Words are
    runs of letters, digits and characters beyond ASCII, A-Z lower-cased.  NULL
    and empty texts have no words.  Items without words or without an id match
    nothing; repeated items count once.  Other columns are ignored.

    The benchmark goes to the executors in blocks of ``block_bytes``; each
    further block is one more pass over the words in the same stage.
    """
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column)).dropna()
    out = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast(_FOUND).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = out.schema
    for patterns in _blocks_of_items(items, block_bytes):
        block = documents.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, *patterns))
        out = out.mapInArrow(_matcher(block, window), schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.last - s.first + 1)
    return out.select(F.col("id").alias(id_column), "n_words", hit.alias("n_hit"), "spans", "items")


#: Search tables of the latest blocks, which the tasks of a worker share.
_compiled: dict[tuple[str, int], list[Patterns]] = {}


def _matcher(block, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts, last = block.value
        if (key, window) not in _compiled:
            while len(_compiled) > 1:  # each is as large as its block
                _compiled.pop(next(iter(_compiled)))
            _compiled[key, window] = compile_patterns(pa.array(texts, pa.string()), ids, window)
        tables = _compiled[key, window]
        for batch in batches:
            for part in slices(batch, "text"):
                yield _match(part, tables, ids, last)

    return run


def _match(batch: pa.RecordBatch, tables: list[Patterns], ids: list[str], last: bool) -> pa.RecordBatch:
    words = Words(batch.column("text"))
    inside = np.zeros(len(words.hashes) + 1, np.int64)
    spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
    row_of = lambda at: np.searchsorted(words.bounds, at, side="right") - 1
    for row, old in enumerate(spans):
        for s in old:
            inside[words.bounds[row] + s["first"]] += 1
            inside[words.bounds[row] + s["last"] + 1] -= 1
    touched = {row for row, old in enumerate(spans) if old}
    for table in tables:
        starts, found = search(words, table)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + table.words.shape[1], -1)
        rows = row_of(starts)
        touched.update(np.unique(rows).tolist())
        for row, item in np.unique(np.stack([rows, found], axis=1), axis=0).tolist() if len(rows) else ():
            items[row].append(ids[item])
    hit = np.cumsum(inside)[:-1] > 0
    for row in touched:
        own = np.concatenate([[False], hit[words.bounds[row] : words.bounds[row + 1]], [False]])
        edges = np.flatnonzero(own[1:] != own[:-1])
        spans[row] = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]
        items[row] = sorted(set(items[row]))
    columns = {
        "id": batch.column("id"), "text": pa.nulls(len(batch), pa.string()) if last else batch.column("text"), "n_words": pa.array(np.diff(words.bounds)),
        "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        "items": pa.array(items, pa.list_(pa.string())),
    }
    return pa.RecordBatch.from_pydict(columns)
