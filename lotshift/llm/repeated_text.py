"""Remove passages that an earlier document holds already, by sorted suffixes.

A passage is any string of 50 bytes.  Suffixes begin at anchors: places whose 24
bytes have the smallest hash within some window of 27 places.  Every passage
holds the anchor of its own window, at the same distance in every document, so
comparing what surrounds equal anchors finds all repeated passages.

1. Documents are packed into compressed chunks, the unit of all later steps.
2. Hashes of the anchors, dealt into buckets, tell which anchors recur at all.
3. Suffixes at recurring anchors are range-partitioned by their leading bytes at
   sampled splitters.  Each range sorts its suffixes by multikey quicksort, and
   common prefixes of neighbours tell which passages are equal.  Splitters are
   whole anchors, so a common beginning is split wherever texts go on differently,
   while equal anchors stay together.  A passage in every document is sent once a chunk.
4. Each chunk removes the passages that were found in an earlier document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotshift.llm.text_arrays import mix, slices, text_bytes
from lotshift.llm.workspace import Workspace

PASSAGE = 50
ANCHOR = 24
REACH = PASSAGE - ANCHOR
CHUNK_BYTES = 4 << 20
RANGE_BYTES = 16 << 20

_NO_ID = np.iinfo(np.int64).max
_CHUNK = "chunk bigint, n_bytes bigint, ids binary, offsets binary, texts binary, leads array<binary>"
_RESULT = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
U = np.uint64


def _packed(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(a).tobytes() for a in arrays]


def _pack(chunk_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", chunk_bytes):
                data, offsets = text_bytes(part.column("text"))
                at, _ = anchors(data, offsets)
                leads = [data[k : k + ANCHOR].tobytes() for k in at[:: max(1, len(at) // 64)]]
                ids = part.column("id").fill_null(_NO_ID).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([number]), "n_bytes": pa.array([len(data)]),
                    **dict(zip(("ids", "offsets"), ([x] for x in _packed(ids, offsets)))),
                    "texts": pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary()), "leads": pa.array([leads], pa.list_(pa.binary())),
                })
                number += 1

    return run


class _Chunk:
    def __init__(self, row: pa.Table | pa.RecordBatch, at: int = 0):
        get = lambda name: row.column(name)[at].as_py()
        self.number, size = get("chunk"), get("n_bytes")
        self.ids, self.offsets = (np.frombuffer(get(c), np.int64) for c in ("ids", "offsets"))
        self.data = np.frombuffer(pa.decompress(get("texts"), size, "zstd", asbytes=True) if size else b"", np.uint8)


def _window(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all documents, in order."""
    places, hashes, block = [], [], 4 << 20
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    last = len(data) - ANCHOR + 1
    for start in range(0, last, block):
        low, high = max(0, start - REACH), min(last, start + block + REACH)
        eight = np.ndarray(high - low + ANCHOR - 8, np.uint64, padded[low:].data, 0, (1,))
        n, h = high - low, None
        for place in range(0, ANCHOR, 8):
            h = mix(eight[place : place + n] if h is None else h * U(0x9E3779B97F4A7C15) + eight[place : place + n])
        order = (h >> U(32)).astype(np.uint32)
        if n > REACH:
            least = np.pad(_window(order, REACH + 1, np.minimum), REACH)
            chosen = np.flatnonzero(_window(least, REACH + 1, np.maximum) == order)
        else:
            chosen = np.arange(n)
        chosen = chosen[(chosen + low >= start) & (chosen + low < start + block)]
        places.append(chosen + low)
        hashes.append(h[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    ends = offsets[np.searchsorted(offsets, places, side="right")]
    inside = places + ANCHOR <= ends
    return places[inside], hashes[inside]


def _bucketed(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each hash, and 32 further bits that tell hashes of a bucket apart."""
    spread = hashes * U(0xD6E8FEB86659FD93)
    return ((spread >> U(32)) * U(buckets) >> U(32)).astype(np.int64), hashes.astype(np.uint32)


def _distinct(chunk: _Chunk, buckets: int):
    """The chunk's anchors, and its distinct anchor keys in order, with the key of each anchor."""
    places, hashes = anchors(chunk.data, chunk.offsets)
    bucket, rest = _bucketed(hashes, buckets)
    keys, key_of = np.unique((bucket.astype(np.uint64) << U(32)) | rest, return_inverse=True)
    return places, keys, key_of, np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << U(32))


def _anchor_keys(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = _Chunk(batch, row)
                places, keys, key_of, cuts = _distinct(chunk, buckets)
                document = np.searchsorted(chunk.offsets, places, side="right")
                least, most = np.full(len(keys), len(chunk.ids) + 1), np.zeros(len(keys), np.int64)
                np.minimum.at(least, key_of, document)
                np.maximum.at(most, key_of, document)
                filled = np.flatnonzero(np.diff(cuts))
                several = least < most
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(filled), "chunk": pa.array(np.full(len(filled), chunk.number)),
                    "keys": pa.array([keys[cuts[b] : cuts[b + 1]].astype(np.uint32).tobytes() for b in filled], pa.binary()),
                    "several": pa.array([np.packbits(several[cuts[b] : cuts[b + 1]]).tobytes() for b in filled], pa.binary()),
                })

    return run


def _recurring(bucket: pa.Table) -> pa.Table:
    """For each chunk of a bucket, which of its keys are in more than one document."""
    keys = [np.frombuffer(k, np.uint32) for k in bucket["keys"].to_pylist()]
    several = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)) for s, k in zip(bucket["several"].to_pylist(), keys)])
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    ordered = joined[order]
    group = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    recurs = np.empty(len(joined), bool)
    recurs[order] = ((np.bincount(group) > 1) | (np.bincount(group, several[order]) > 0))[group]
    flags = np.split(recurs, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "recurs": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())})


def sampled_splitters(leads: DataFrame, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` different anchors that cut the sampled ones into ranges of like size."""
    if parts == 1:
        return np.zeros(0, f"S{ANCHOR}")
    ranges = leads.repartitionByRange(parts, "lead").groupBy(F.spark_partition_id().alias("part")).agg(F.min("lead").alias("lead"))
    return np.unique(np.array([bytes(r.lead) for r in ranges.collect()], f"S{ANCHOR}"))[1:]


def _suffixes(buckets: int, splitters: np.ndarray) -> Callable:
    """Suffixes at the recurring anchors of a chunk, dealt into ranges."""

    def run(chunks: pa.Table, found: pa.Table) -> pa.Table:
        chunk = _Chunk(chunks)
        places, keys, key_of, cuts = _distinct(chunk, buckets)
        recurs = np.zeros(len(keys), bool)
        for bucket, bits in zip(found["bucket"].to_pylist(), found["recurs"].to_pylist()):
            recurs[cuts[bucket] : cuts[bucket + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=cuts[bucket + 1] - cuts[bucket])
        places = places[recurs[key_of]]
        row = np.searchsorted(chunk.offsets, places, side="right") - 1
        before, after = np.minimum(places - chunk.offsets[row], REACH), np.minimum(chunk.offsets[row + 1] - places, PASSAGE)
        fits = before + after >= PASSAGE
        places, row, before, after = (x[fits] for x in (places, row, before, after))
        around = np.zeros((len(places), PASSAGE + REACH + 2), np.uint8)  # the suffix, then what precedes it, backwards
        right, left = np.arange(PASSAGE), np.arange(REACH)
        around[:, :PASSAGE] = np.where(right < after[:, None], chunk.data[np.minimum(places[:, None] + right, len(chunk.data) - 1)], 0) if len(places) else 0
        around[:, PASSAGE:-2] = np.where(left < before[:, None], chunk.data[np.maximum(places[:, None] - 1 - left, 0)], 0) if len(places) else 0
        around[:, -2], around[:, -1] = after, before
        ids = chunk.ids[row]
        # Of equal surroundings within the chunk, only the earliest document's go on; the others are decided.
        order = np.argsort(ids, kind="stable")
        same = around[order].view(f"V{around.shape[1]}")[:, 0]
        _, first, group = np.unique(same, return_index=True, return_inverse=True)
        later = np.zeros(len(ids), bool)
        later[order] = ids[order] > ids[order][first][group]
        part = np.searchsorted(splitters, np.ascontiguousarray(around[:, :ANCHOR]).view(splitters.dtype)[:, 0], side="right")
        out = {c: [] for c in ("part", "chunk", "ids", "places", "around", "decided")}
        by_part = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[by_part], return_index=True)
        for p, own in zip(parts, np.split(by_part, starts[1:])):
            go, stay = own[~later[own]], own[later[own]]
            decided = np.stack([places[stay], _all_shifts(before[stay], after[stay])], axis=1)
            for name, value in zip(out, (p, chunk.number, *_packed(ids[go], places[go].astype(np.int64)), pa.compress(around[go].tobytes(), "zstd", asbytes=True), *_packed(decided.astype(np.int64)))):
                out[name].append(value)
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return run


def _all_shifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Bit s is set where a passage begins s bytes before the anchor and fits in the document."""
    low = np.maximum(PASSAGE - after, 0)
    return ((1 << (before + 1)) - 1) & ~((1 << low) - 1)


def multikey_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte strings, and how many leading bytes each shares with the one before.

    Multikey quicksort with eight bytes as one character: strings are split by
    the first character, and only groups of equal ones go on to the next.
    """
    n, width = rows.shape
    words = np.zeros((n, -(-width // 8) * 8), np.uint8)
    words[:, :width] = rows
    words = words.view(">u8").astype(np.uint64)
    order, group = np.argsort(words[:, 0], kind="stable"), np.zeros(n, np.int64)
    for place in range(words.shape[1]):
        if place:
            sizes = np.bincount(group)
            open_ = np.flatnonzero(sizes[group] > 1)
            if not len(open_):
                break
            order[open_] = order[open_][np.lexsort((words[order[open_], place], group[open_]))]
        value = words[order, place]
        group = np.cumsum(np.r_[False, (group[1:] != group[:-1]) | (value[1:] != value[:-1])])
    shared = np.zeros(n, np.int64)
    if n > 1:
        differ = rows[order[1:]] != rows[order[:-1]]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, shared


def _earlier(part: pa.Table) -> pa.Table:
    """Passages of one range that an earlier document holds: for each anchor, the shifts at which one begins."""
    ids = [np.frombuffer(x, np.int64) for x in part["ids"].to_pylist()]
    counts = [len(x) for x in ids]
    width = PASSAGE + REACH + 2
    around = np.concatenate([np.frombuffer(pa.decompress(x, n * width, "zstd", asbytes=True) if n else b"", np.uint8).reshape(n, width) for x, n in zip(part["around"].to_pylist(), counts)])
    shifts = np.zeros(len(around), np.int64)
    by_id = np.argsort(np.concatenate(ids), kind="stable")  # in each group, the earliest document comes first
    everyone, around = np.concatenate(ids)[by_id], around[by_id]
    order, shared = multikey_order(around[:, :PASSAGE])
    # Only anchors that several documents share can matter.
    group = np.cumsum(shared < ANCHOR)
    least, most = np.full(len(order) + 1, _NO_ID), np.full(len(order) + 1, -_NO_ID)
    np.minimum.at(least, group, everyone[order])
    np.maximum.at(most, group, everyone[order])
    matters = np.sort(order[(least < most)[group]])
    by_id, everyone, around = by_id[matters], everyone[matters], around[matters]
    if len(around):
        found = np.zeros(len(around), np.int64)
        (right, right_shared), (left, left_shared) = multikey_order(around[:, :PASSAGE]), multikey_order(around[:, PASSAGE:-2])
        after, before = around[:, -2].astype(int), around[:, -1].astype(int)
        right_class, left_class = np.empty(len(around), np.int64), np.empty(len(around), np.int64)
        for shift in range(REACH + 1):
            fits = np.flatnonzero((before >= shift) & (after >= PASSAGE - shift))
            right_class[right] = np.cumsum(right_shared < PASSAGE - shift)
            left_class[left] = np.cumsum(left_shared < shift)
            passage = right_class[fits] * (len(around) + 1) + left_class[fits]
            same = np.argsort(passage, kind="stable")
            starts = np.r_[True, passage[same][1:] != passage[same][:-1]]
            earliest = everyone[fits[same[starts]]][np.cumsum(starts) - 1]
            found[fits[same]] |= (everyone[fits[same]] > earliest).astype(np.int64) << shift
        shifts[by_id] = found
    out = []
    for places, own, decided in zip(part["places"].to_pylist(), np.split(shifts, np.cumsum(counts)[:-1]), part["decided"].to_pylist()):
        hit = own > 0
        mine = np.stack([np.frombuffer(places, np.int64)[hit], own[hit]], axis=1)
        out.append(np.concatenate([mine, np.frombuffer(decided, np.int64).reshape(-1, 2)]).astype(np.int32).tobytes())
    return pa.table({"chunk": part["chunk"], "found": pa.array(out, pa.binary())})


def _removal(with_text: bool) -> Callable:
    def run(chunks: pa.Table, found: pa.Table) -> pa.Table:
        chunk = _Chunk(chunks)
        hits = np.frombuffer(b"".join(found["found"].to_pylist()), np.int32).reshape(-1, 2)
        begins = np.zeros(len(chunk.data) + PASSAGE, np.int32)
        for shift in range(REACH + 1):
            begins[hits[(hits[:, 1] >> shift) & 1 == 1, 0] - shift] = 1
        total = np.cumsum(begins, dtype=np.int32)
        total[PASSAGE:] = total[PASSAGE:] - total[:-PASSAGE]
        gone = total[: len(chunk.data)] > 0
        rows = []
        for id_, start, stop in zip(chunk.ids.tolist(), chunk.offsets[:-1], chunk.offsets[1:]):
            own = gone[start:stop]
            removed = int(np.count_nonzero(own))
            kept = (chunk.data[start:stop][~own] if removed else chunk.data[start:stop]).tobytes()
            spans = int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if removed else 0
            rows.append((None if id_ == _NO_ID else id_, int(stop - start), removed, spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ("id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
        return pa.table({name: pa.array(values, kind) for name, values, kind in zip(names, zip(*rows), kinds)})

    return run


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True,
    chunk_bytes: int = CHUNK_BYTES, range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Every document without the passages that also begin in a document with a smaller id.

    Texts count as UTF-8 bytes, and passages may overlap; repeats are judged on
    the input, not on what is left.  Returns one row per input row: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and, unless ``with_text`` is false, the remaining bytes
    ``kept`` (a removed passage may begin or end inside a character).

    NULL texts count as empty.  A NULL id counts as larger than all others; rows
    with equal ids do not remove each other's passages.  Other columns are ignored.

    A task holds one chunk of ``chunk_bytes`` of text, or the suffixes of about
    ``range_bytes``; each chunk sends at most one row to each range.  The defaults
    suit executors of 3 GB.  For terabytes, raise both with the executors' memory:
    eight times as much of each makes up to 64 times fewer rows.  The result stays the same.
    """
    space = Workspace(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    chunks = space.save("chunks", rows.mapInArrow(_pack(chunk_bytes), _CHUNK))
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    parts = max(1, -(-total // range_bytes))
    splitters = sampled_splitters(chunks.select(F.explode("leads").alias("lead")), parts)

    texts = chunks.select("chunk", "n_bytes", "ids", "offsets", "texts")
    keys = texts.mapInArrow(_anchor_keys(parts), "bucket bigint, chunk bigint, keys binary, several binary")
    recurring = keys.groupBy("bucket").applyInArrow(_recurring, "chunk bigint, bucket bigint, recurs binary")
    suffixes = texts.groupBy("chunk").cogroup(recurring.groupBy("chunk")).applyInArrow(
        _suffixes(parts, splitters), "part bigint, chunk bigint, ids binary, places binary, around binary, decided binary")
    found = suffixes.groupBy("part").applyInArrow(_earlier, "chunk bigint, found binary")
    out = texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_removal(with_text), _RESULT)
    return out.withColumnRenamed("id", id_column) if with_text else out.drop("kept").withColumnRenamed("id", id_column)
