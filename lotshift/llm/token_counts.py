"""Count tokens with a shortcut for pre-tokens that are whole tokens.

Before the job, each string of the vocabulary is encoded alone; those that come
out as one token need no merging.  The job splits texts as the tokenizer does,
counts such pre-tokens directly and lets the tokenizer merge only the others.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

from lotshift.llm.text_arrays import slices

REMEMBERED = 1_000_000
#: White space to Python, but not to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Text without these characters is in composed form already and lower-cased letter by letter.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")


class _Costs(dict):
    """Tokens of each run of characters between white space; merged when first asked for."""

    def __init__(self, counter: TokenCounter):
        super().__init__(dict.fromkeys(counter.whole, 1))
        self.whole = frozenset(counter.whole)
        self.pieces = counter.pieces
        self.merge = counter.tokenizer.model.tokenize
        self.bytes_of = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, run: str) -> int:
        n = 0
        for piece in [run] if run.isalpha() else self.pieces(run):
            if piece in self.whole:
                n += 1
            else:
                n += len(self.merge(piece if piece.isascii() and piece.isprintable() else self.bytes_of(piece)[0][0]))
        if len(self) < REMEMBERED:
            self[run] = n
        return n


class TokenCounter:
    """Counts tokens of texts as the tokenizer's own library does, without added begin or end tokens."""

    def __init__(self, definition: str, whole: list[str] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        split = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}")).findall
        self.whole = self.whole_tokens(parts) if whole is None else whole
        self.costs = _Costs(self)

    def whole_tokens(self, parts: dict) -> list[str]:
        """Vocabulary strings that are one pre-token and encode alone as one token."""
        end, text_of = parts["model"].get("end_of_word_suffix") or "", decoders.ByteLevel().decode
        words = [text_of([token.removesuffix(end)]) for token in parts["model"]["vocab"] if token.endswith(end)]
        words = [w for w in words if w and self.pieces(self.tokenizer.normalizer.normalize_str(w)) == [w]]
        return [w for w, e in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False)) if len(e) == 1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        text = text.lower() if not BEYOND_LATIN.search(text) else self.tokenizer.normalizer.normalize_str(text)
        runs = text.split() if not SEPARATORS.search(text) else regex.findall(r"\P{White_Space}+", text)
        return sum(map(self.costs.__getitem__, runs))


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048) -> DataFrame:
    """Tokens of each text: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` names a ``tokenizers`` JSON file with a split pattern and
    lower-casing, readable by the driver.  NULL and empty texts have 0 tokens.
    Strings of special tokens inside a text count as those tokens.  Repeated
    rows are counted each; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((definition, TokenCounter(definition).whole))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                counts = pa.array([counter.count(t) for t in text.to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), pc.binary_length(text).fill_null(0).cast(pa.int64()), counts], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    counted = rows.mapInArrow(run, f"id {dict(documents.dtypes)[id_column]}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
