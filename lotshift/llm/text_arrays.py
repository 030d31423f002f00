"""Vectorised access to the UTF-8 bytes and words of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_ALL = np.arange(256)
ASCII_LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
# Bytes of words, after lower-casing: letters, digits and everything beyond ASCII.
WORD_CHARACTERS = (_ALL >= 0x80) | ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A))
# Bytes of words, if only white space separates them.
NOT_WHITE_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))

U = np.uint64
_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACES = [int(x) | 1 for x in _RANDOM.integers(1, 2**63, 64, dtype=np.uint64)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row in them; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, columns: str | list[str], most: int = SLICE_BYTES, most_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of up to ``most_rows`` rows with at most ``most`` bytes of text, or one longer row."""
    columns = [columns] if isinstance(columns, str) else columns
    sizes = sum(pc.binary_length(batch.column(c)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = min(start + most_rows, max(start + 1, int(np.searchsorted(ends, before + most, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys follow one another."""
    kept, current = [], None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if kept and keys[start] != current:
                yield pa.Table.from_batches(kept)
                kept = []
            current = keys[start]
            kept.append(batch.slice(start, stop - start))
    if kept:
        yield pa.Table.from_batches(kept)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.ones(n, np.uint64)
        p[1:] = base
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


class Words:
    """The words of each row: 64-bit hashes in order, and ``bounds`` of each row among them."""

    def __init__(self, column: pa.Array, characters: np.ndarray = WORD_CHARACTERS):
        data, offsets = text_bytes(column)
        n = len(data)
        data = ASCII_LOWER[data]
        inside = characters[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        rows = offsets[:-1][offsets[1:] > offsets[:-1]]  # where a row begins, a word may begin
        first[rows] = inside[rows]
        last[rows[1:] - 1] = inside[rows[1:] - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.data = data
        self.bounds = np.searchsorted(self.starts, offsets)
        power, inverse = _powers(1 << max(21, (n + 1).bit_length()))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * power[:n], out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * inverse[self.starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each place on."""
    n = max(0, len(words) - length + 1)
    return sequence_hashes([words[k : k + n] for k in range(length)])


def sequence_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """One hash of the sequence that each row of the columns holds."""
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for k, column in enumerate(columns):
        out += column * U(_PLACES[k % 64])
        if k % 64 == 63:
            out = mix(out)
    return mix(out)
