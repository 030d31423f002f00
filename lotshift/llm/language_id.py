"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is the product of its
letters' vectors, each permuted (rotated) by its place; a text is the sum of its
trigrams; a language is the sum of its texts at unit length.  A text belongs to
the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lotshift.llm.text_arrays import slices

DIMENSIONS = 1024
LETTERS = 128
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1024
BLOCK = 4096
LEAST_TEXTS = 100
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """The letter vector of each code point: 0 for all that is no letter, own ones for a to z."""
    points = np.arange(0x110000, dtype=np.int64)
    is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    numbers = 27 + points * 7919 % (LETTERS - 27)
    numbers[97:123] = np.arange(1, 27)
    return np.where(is_letter, numbers, 0).astype(np.int32)


@lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
    return [np.roll(vectors, place, axis=1) for place in (2, 1, 0)]


def text_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the texts' trigram vectors, and which texts have a letter at all.

    The sums are whole numbers and exact, so equal texts have equal vectors
    whatever texts stand around them.
    """
    codes, bounds = [], [0]
    for text in texts.to_pylist():
        codes.append(f"\n{(text or '').lower()}\n\n".encode("utf-32-le", "surrogatepass"))
        bounds.append(bounds[-1] + len(codes[-1]) // 4)
    letters = _letter_numbers()[np.frombuffer(b"".join(codes), np.uint32)]
    has_letter = np.maximum.reduceat(letters, bounds[:-1]) > 0
    keep = (letters > 0) | np.r_[True, letters[:-1] > 0]  # one gap between words
    keep[bounds[:-1]] = True  # and one before the first
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))[keep]
    letters = letters[keep]
    trigrams = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
    inside = (row[:-2] == row[2:]) & (letters[1:-1] > 0)
    trigrams, row = trigrams[inside], row[:-2][inside]
    pairs, counts = np.unique(trigrams.astype(np.int64) * len(texts) + row, return_counts=True)
    trigrams, row = np.divmod(pairs, len(texts))
    seen, column = np.unique(trigrams, return_inverse=True)
    first, second, third = _letter_vectors()
    exact = np.float32 if len(row) == 0 or counts.sum() < 1 << 24 else np.float64
    vectors = np.zeros((len(texts), DIMENSIONS), exact)
    for start in range(0, len(seen), BLOCK):  # so that memory stays the same for any number of distinct trigrams
        block = seen[start : start + BLOCK]
        bound = first[block // LETTERS**2] * second[block // LETTERS % LETTERS] * third[block % LETTERS]
        own = slice(*np.searchsorted(column, [start, start + BLOCK]))
        times = np.zeros((len(texts), len(block)), exact)
        times[row[own], column[own] - start] = counts[own]
        vectors += times @ bound
    return vectors.astype(np.float64), has_letter


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]


@dataclass
class LanguageProfiles:
    """``vectors`` has one row a language, at unit length but for rounding to whole 65536ths."""

    languages: list[str]
    vectors: np.ndarray

    def __post_init__(self):
        # Products of whole numbers add up exactly in any order, so a score does not depend on the batch.
        self.whole = np.round(self.vectors * 65536)

    def predict(self, texts: pa.Array) -> tuple[list[str | None], np.ndarray]:
        vectors, has_letter = text_vectors(texts)
        if not self.languages:
            return [None if ok else UNDETERMINED for ok in has_letter], np.zeros(len(has_letter))
        cosines = vectors @ self.whole.T / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]
        cosines /= np.sqrt((self.whole**2).sum(axis=1))
        best = cosines.argmax(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)]
        return names, np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)


def learn_profiles(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageProfiles:
    """Profiles of all languages among the labelled texts.

    Each language is learned from all of its texts, in which copies of a text
    count once.  NULL languages and NULL texts are left out.  The driver receives
    one vector a language.  If nothing is labelled, there are no languages.
    """
    sums = (
        _labelled_texts(labelled, text_column, language_column).dropDuplicates()
        .mapInArrow(_sum_by_language, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos").agg(F.sum("col").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("values"))
        .select("lang", "values.value").orderBy("lang").collect()
    )
    return LanguageProfiles([lang for lang, _ in sums], unit(np.array([x for _, x in sums], float).reshape(-1, DIMENSIONS)))


def _labelled_texts(labelled: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """``text`` and ``lang`` of the rows that have both."""
    return labelled.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang")).dropna()


def _size(text: Column) -> Column:
    """Doublings of the number of letters."""
    return F.length(F.bin(F.length(F.regexp_replace(text, r"\P{L}+", ""))))


def reaches_language(labelled: DataFrame, profiles: LanguageProfiles, text_column: str = "text", language_column: str = "lang") -> Column:
    """Condition on rows of :func:`identify_languages`: the text is like its language at all.

    It fails where ``score`` is below half of what 99 % of all labelled texts with
    about as many letters reach in that language; copies of a text count once.  A
    number of letters that fewer than 100 of them have is held to the bound of
    shorter texts, which is lower; without such a bound, the text passes.
    """
    found = identify_languages(_labelled_texts(labelled, text_column, language_column), profiles)
    # Copies are told by two hashes, so that no text is shuffled.
    one_each = found.select("lang", "lang_pred", "score", _size(F.col("text")).alias("size"), F.xxhash64("text"), F.hash("text")).distinct()
    scored = one_each.groupBy("lang_pred", "size")
    reached = scored.agg(F.percentile_approx("score", 0.01, 10_000).alias("score"), F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    bounds: dict[str, list[float]] = {}
    for lang, size, score, _ in reached.orderBy("lang_pred", "size").collect():
        bounds.setdefault(lang, [0.0] * 32)[size:] = [score / 2] * (32 - size)
    if not bounds:
        return F.lit(True)
    of_language = F.create_map(*(x for lang, b in bounds.items() for x in (F.lit(lang), F.array(*map(F.lit, b)))))
    return F.coalesce(F.col("score") >= F.get(of_language[F.col("lang_pred")], _size(F.col(text_column))), F.lit(True))


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES, SLICE_ROWS):
            vectors = unit(text_vectors(part.column("text"))[0])
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()), "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})


def identify_languages(documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the cosine with that language (0 to 1).

    A text that is NULL or has no letter gets ``und`` and 0; where no language
    was learned, all others get NULL and 0.  Columns of these two names are
    replaced; all others stay as they are.
    """
    others = documents.drop("lang_pred", "score")
    text = f"{text_column}_"
    while text in others.columns:
        text += "_"
    rows = others.withColumn(text, F.col(text_column).cast("string"))
    model = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES, SLICE_ROWS):
                names, scores = model.value.predict(part.column(text))
                kept = part.drop_columns([text])
                yield kept.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores))

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return rows.mapInArrow(predict, StructType([*others.schema.fields, *added]))
