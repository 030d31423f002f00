"""The whole preparation of documents, on texts of made-up words with one of each case."""

from __future__ import annotations

import os
import random
import tempfile

from tokenizers import Tokenizer

import corpus_pipeline
from lotshift.llm.jobs import tokenizer_path


def test_texts_unlike_every_language_go(spark):
    rng = random.Random(6)
    common = {"xx": "the and that with from have this".split(), "yy": "der und nicht mit von haben das".split()}
    rows = [(k, " ".join(rng.choices(common[lang], k=rng.choice([5, 30, 60]))), lang) for k in range(900) for lang in common]
    # Made-up dumps and random letters.
    rows += [(-1, "%0300x" % rng.getrandbits(1200), None), (-2, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == sorted(k for k, *_ in rows if k >= 0)


def test_clean_documents_stay(spark):
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    first, passage, other, no_id = words(100), words(12), words(80), words(60)
    near = [*first[:50], "changed", *first[51:]]
    rows = [
        (1, first), (2, near), (3, [*words(40), *passage, *words(40)]), (4, ["12", "!"]), (5, other), (6, other), (7, []), (None, no_id), (8, words(3)),
    ]
    folder = tempfile.mkdtemp(prefix="documents-")
    documents = spark.createDataFrame([(k, " ".join(w), "xx", "clash") for k, w in rows] + [(9, None, None, None)], "doc_id long, text string, lang string, id string")
    documents.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([("q1", " ".join(passage))], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    batches = corpus_pipeline.run(spark, folder).collect()
    library = Tokenizer.from_file(tokenizer_path())
    tokens = lambda words: len(library.encode(" ".join(words), add_special_tokens=False))
    assert sorted((r.doc_id or 0, r.n_tokens) for r in batches) == [(0, tokens(no_id)), (1, tokens(first)), (5, tokens(other)), (8, tokens(rows[-1][1]))]


def lines_of(rng, n):
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(8)) for _ in range(n)]


def test_near_copies_leave_no_scraps(spark):
    rng = random.Random(9)
    first, own, new = lines_of(rng, 20), lines_of(rng, 4), lines_of(rng, 20)
    texts = {1: first, 2: [*first[:9], *lines_of(rng, 1), *first[10:]], 3: own * 9, 4: [*first[:10], *new]}
    docs = spark.createDataFrame([(k, "\n".join(t), 0) for k, t in texts.items()], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text.split("\n") for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: first, 3: own, 4: new}


def test_benchmark_decides_for_each_row(spark):
    rng = random.Random(10)
    passage, clean = " ".join(lines_of(rng, 2)), " ".join(lines_of(rng, 5))
    folder = tempfile.mkdtemp(prefix="benchmark-")
    spark.createDataFrame([("q1", passage), ("q2", "Yes"), ("q3", None)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    rows = [(None, f"{clean} {passage}"), (None, clean), (1, passage), (1, f"yes {clean}"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[1], rows[3], rows[4]]))
