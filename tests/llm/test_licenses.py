"""Licence labels of whole tables, against a plain search for the counted phrases."""

from __future__ import annotations

import random
import re

import pytest

from lotshift.llm import jobs
from lotshift.llm.license_scan import NOTICES, build_postings, document_frequencies, find_notices
from tests.conftest import data_dir

PHRASES = {("under", "the", "mit", "license"): "mit", ("apache", "license", "version", "2"): "apache-2", ("cc", "by", "nc"): "cc-by-nc"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counted_phrases(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").collect()}
    for row in jobs.document_licenses(spark, data_dir(folder)).collect():
        lower = "".join(c.lower() if c.isascii() else c for c in texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[k : k + len(phrase)]) == phrase]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_all_notices_in_mixed_up_texts(spark):
    """Made-up texts of whole and broken notices, against a search for every phrase at every word."""
    rng = random.Random(3)
    pieces = [n.text.split() for n in NOTICES] + [n.phrase.split() for n in NOTICES]
    texts = {}
    for doc in range(300):
        words = []
        for _ in range(rng.randint(0, 6)):
            piece = list(rng.choice(pieces))
            if rng.random() < 0.4:
                piece[rng.randrange(len(piece))] = rng.choice(["the", "license", "version", "2", "by", "cc"])
            words += piece[rng.choice([0, 0, 1]) :]
        texts[doc] = words
    expected = {}
    for doc, words in texts.items():
        expected[doc] = []
        for notice in NOTICES:
            phrase, whole = notice.phrase.split(), notice.text.split()
            before = next(k for k in range(len(whole)) if whole[k : k + len(phrase)] == phrase)
            for k in range(len(words)):
                if words[k : k + len(phrase)] == phrase and re.match(notice.then, " ".join(words[k + len(phrase) :][:4])):
                    same = sum(0 <= k - before + j < len(words) and words[k - before + j] == w for j, w in enumerate(whole))
                    expected[doc].append((notice.label, notice.phrase, k, same / len(whole)))
    table = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id int, text string")
    assert {r.doc_id: [tuple(p) for p in r.places] for r in find_notices(table).collect()} == expected


def test_the_index_holds_the_rarest_words_of_the_documents(spark):
    rows = [("under the license", 1), ("Under the mit", 2), ("the license the license", 3), (None, 4)]
    total, counts = document_frequencies(spark.createDataFrame(rows, "text string, word int"), notices=NOTICES[:1])
    assert (total, counts) == (4, {"under": 2, "the": 3, "mit": 1, "license": 2})
    assert build_postings(NOTICES[:1], total, counts) == ({"mit": [(0, 2)]}, {"under": [(0, 0)]})
