"""Fingerprints and common parts of texts from prefix polynomial hashes.

For each text, a prefix array holds the polynomial hash of its first 0, 1, 2...
code points, modulo two primes.  From it the hash of any span follows in constant
time, so two spans can be compared anywhere, and the longest common extension of
two places is found by binary search.  A fingerprint keeps, of all spans of eight
code points, the one with the smallest hash in each of 64 slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lotshift.llm.text_arrays import mix, slices

SPAN = 8
SLOTS = 64
PRIMES = (2147483647, 2147483629)  # the two largest below 2**31
BASE = 1_048_583
U = np.uint64


@lru_cache(maxsize=4)
def _powers(prime: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, by doubling."""
    both = []
    for base in (BASE % prime, pow(BASE, -1, prime)):
        p = np.ones(n, np.uint64)
        done = 1
        while done < n:
            more = min(done, n - done)
            p[done : done + more] = p[:more] * U(pow(base, done, prime)) % U(prime)
            done += more
        both.append(p)
    return both[0], both[1]


class PrefixHashes:
    """Prefix arrays over the joined code points of many texts; ``bounds`` are where texts begin and end."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("")
        self.bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
        codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + U(1)
        self.sums, size = [], 1 << max(21, len(codes).bit_length() + 1)
        for prime in PRIMES:
            total = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * _powers(prime, size)[0][: len(codes)] % U(prime), out=total[1:])
            self.sums.append(total % U(prime))
        self.size = size

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans between the places; equal spans have equal hashes wherever they are."""
        parts = []
        for prime, total in zip(PRIMES, self.sums):
            inner = (total[ends] + U(prime) - total[starts]) % U(prime)
            parts.append(inner * _powers(prime, self.size)[1][starts] % U(prime))
        return parts[0] << U(31) | parts[1]

    def common_extension(self, starts: np.ndarray, other: PrefixHashes, others: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How far the texts agree from each pair of places on, up to ``most`` code points."""
        agree, differ = np.zeros(len(starts), np.int64), most + 1
        while (open_ := differ - agree > 1).any():
            middle = np.where(open_, (agree + differ) // 2, agree)
            same = self.spans(starts, starts + middle) == other.spans(others, others + middle)
            agree, differ = np.where(open_ & same, middle, agree), np.where(open_ & ~same, middle, differ)
        return agree

    def fingerprints(self) -> pa.Array:
        n = self.bounds[-1]
        lengths = np.diff(self.bounds)
        text = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.arange(n)
        full = starts + SPAN <= self.bounds[1:][text]
        short = self.bounds[:-1][(lengths > 0) & (lengths < SPAN)]  # such a text is one span
        full[short] = True
        starts, text = starts[full], text[full]
        h = mix(self.spans(starts, np.minimum(starts + SPAN, self.bounds[1:][text])))
        least = np.full(len(lengths) * SLOTS, 2**64 - 1, np.uint64)
        np.minimum.at(least, text * SLOTS + (h & U(SLOTS - 1)).astype(np.int64), h | U(SLOTS - 1))
        # Sixteen bits a slot, of which 0 means that no span fell into it.
        marks = np.where(least == U(2**64 - 1), U(0), mix(least) % U(65535) + U(1)).astype(">u2").tobytes().hex()
        return pa.array([marks[k : k + 4 * SLOTS] for k in range(0, len(marks), 4 * SLOTS)], pa.string())


def fingerprint_texts(documents: DataFrame, fingerprints: dict[str, str], common_starts: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Fingerprints of text columns, in place of these columns.

    ``fingerprints`` maps each text column to the name of its fingerprint, a
    string of 256 hexadecimal digits.  ``common_starts`` maps names of further
    columns to pairs of these text columns; they hold the number of code points
    that both texts have in common from their start on.  NULL counts as empty,
    and the fingerprint of an empty text is all zeros.  Equal texts have equal
    fingerprints.  All other columns stay, unless a new one has their name.
    """
    common_starts = common_starts or {}
    new = [*fingerprints.values(), *common_starts]
    kept = [f for f in documents.schema.fields if f.name not in new and f.name not in fingerprints]
    names, inner = [f.name for f in kept], {c: f"text {k}" for k, c in enumerate(fingerprints)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, list(inner.values())):
                hashes = {c: PrefixHashes(part.column(i)) for c, i in inner.items()}
                columns = [part.column(k) for k in range(len(names))] + [h.fingerprints() for h in hashes.values()]
                for a, b in common_starts.values():
                    a, b = hashes[a], hashes[b]
                    most = np.minimum(np.diff(a.bounds), np.diff(b.bounds))
                    columns.append(pa.array(a.common_extension(a.bounds[:-1], b, b.bounds[:-1], most)))
                yield pa.RecordBatch.from_arrays(columns, [*names, *new])

    schema = StructType([*kept, *(StructField(c, StringType()) for c in fingerprints.values()), *(StructField(c, LongType()) for c in common_starts)])
    return documents.select(*names, *(F.col(c).cast("string").alias(i) for c, i in inner.items())).mapInArrow(run, schema)


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint16).reshape(len(x), SLOTS) for x in (a, b))
    used = ((a > 0) | (b > 0)).sum(axis=1)
    return pd.Series(np.where(used, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1), 1.0))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of spans that two texts have in common, from their fingerprints (two empty texts: 1)."""
    return _likeness(a, b)
