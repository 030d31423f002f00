"""Document operators against brute-force versions, on made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotshift.llm import jaccard_join, language_id
from lotshift.llm.decontamination import find_passages
from lotshift.llm.jaccard_join import link_documents
from lotshift.llm.jobs import document_batches, document_languages, tokenizer_path
from lotshift.llm.language_id import identify_languages, learn_profiles, text_vectors
from lotshift.llm.length_buckets import TOKEN_BUDGET, optimal_boundaries, pack_by_length
from lotshift.llm.license_scan import find_notices
from lotshift.llm.line_dedup import remove_repeated_lines
from lotshift.llm.repeated_text import remove_repeated_passages, sampled_splitters
from lotshift.llm.text_fingerprints import fingerprint_texts, likeness
from lotshift.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, id string, lines int"


def made_up_texts() -> list[tuple]:
    """Texts of made-up words: copies, near copies, shared passages, a NULL, empty, blank and long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 9)))
    line = lambda: " ".join(word() for _ in range(rng.randint(3, 40)))
    passage, base = line() + " " + line(), [line() for _ in range(12)]
    texts = [None, "", " \n\n", "a", "\n".join(base), "\n".join(base), "x " * 20000, passage, "x\x00y"]
    texts += ["\n".join([*base[:k], line(), *base[k + 1 :]]) for k in range(4)]
    texts += [f"{line()}\n{passage}\n{line()}" for _ in range(5)] + [line() for _ in range(5)]
    return [(k, t, "clash", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("sizes", [{}, {"chunk_bytes": 3000, "range_bytes": 5000}])
def test_repeated_passages(documents, texts, sizes):
    first, expected = {}, {}
    for doc, text, *_ in texts:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], doc) < doc:
                gone.update(range(k, k + 50))
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected[doc] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(documents, with_text=False, **sizes).collect()}
    assert got == expected


def test_a_common_beginning_is_split(spark):
    """All anchors begin with the same 16 bytes, and a third of them are equal."""
    leads = spark.range(3000).select(F.encode(F.concat(F.lit("the same start, "), F.lpad(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).cast("string"), 8, "0")), "UTF-8").alias("lead"))
    splitters = sampled_splitters(leads, 10)
    counts = np.bincount(np.searchsorted(splitters, np.array([bytes(r.lead) for r in leads.collect()], splitters.dtype), side="right"))
    assert len(counts) >= 6 and sorted(counts)[-2] < 600 and 1000 <= max(counts) < 1600


@pytest.mark.parametrize("tile", [96, 4])
def test_near_duplicates(documents, texts, tile, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    assert {tuple(r) for r in link_documents(documents).collect()} == components(texts)


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Chains, copies of copies and texts that only seem alike, in groups far larger than a tile."""
    monkeypatch.setattr(jaccard_join, "TILE", 6)
    monkeypatch.setattr(jaccard_join, "BITMAP_TILE", 10)
    rng = random.Random(12)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for base in (words(60), words(60), words(90)):
        group = [base]
        for _ in range(50):
            text = list(rng.choice(group[-12:]))
            text[rng.randrange(len(text))] = words(1)[0]
            group.append(text[: rng.choice([None, -1, -9])])
        texts += group
    table = [(k, " ".join(t)) for k, t in enumerate(texts)]
    found = {tuple(r) for r in link_documents(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert found == components(table) and len({c for *_, c in found}) > 3


def test_tiles_of_near_copies_grow_with_the_group(spark):
    """All rows are alike but for a few, which alone are compared with all others."""
    def tile_rows(n):
        rows = spark.range(n).select("id", F.lit(1).cast("long").alias("crowd"), F.lit(n).alias("members"), F.lit(50).cast("long").alias("n_shingles"))
        rest = rows.where("id < 10").select("crowd", "id")
        return jaccard_join._star_tiles(rows).count() + jaccard_join._rest_tiles(rows, rest, 96).count()

    assert tile_rows(8000) < 2.2 * tile_rows(4000) and tile_rows(4000) < 3 * 4000


def components(texts):
    """Id, number of shingles and component of each document, by comparing all pairs."""
    sets = {}
    for doc, text, *_ in texts:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {(d, len(s), component[d]) for d, s in sets.items()}


def test_repeated_lines_leave_first_copies(documents, texts):
    got = {r.doc_id: r for r in remove_repeated_lines(documents).collect()}
    assert got[4].text == texts[4][1] and got[5].text == "" and got[5].n_removed_lines == 12
    assert got[0].text is None and got[2].text == " \n\n" and got[4]["lines"] == 1
    assert all(got[d].text == t for d, t, *_ in texts if got[d].n_removed_lines == 0)


def test_repeated_runs_are_found_wherever_they_stood_first(spark):
    rng = random.Random(4)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 3, 9, 14, 30]))) + f" {k}" for k in range(40)]
    texts = [rng.choices(pool, k=15) for _ in range(12)]
    for _ in range(30):  # copies of near copies
        text = list(rng.choice(texts))
        text[rng.randrange(15)] = rng.choice(pool)
        texts += [text, text]
    seen, expected = set(), {}
    for doc, lines in enumerate(texts):
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(line.split()) for line in run) >= 25:
                    if run in seen:
                        gone.update(range(start, end))
                    seen.add(run)
        expected[doc] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    table = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(table).collect()} == expected


def test_very_long_repeated_texts(spark):
    """Time grows with the number of lines: these would take minutes if every line met every other."""
    text = "\n".join(f"line {k} of a long made-up text" for k in range(60_000))
    table = spark.createDataFrame([(1, text), (2, text), (3, text + "\nnew")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed_lines, r.repeats_itself) for r in remove_repeated_lines(table).collect()}
    assert found == {1: (text, 0, False), 2: ("", 60_000, False), 3: ("new", 60_000, False)}


def test_texts_that_repeat_themselves(spark):
    run = " ".join(f"w{k}" for k in range(30))
    table = spark.createDataFrame([(1, f"{run}\n\n{run}\n{run}\nend", True)], "doc_id long, text string, repeats_itself boolean")
    (row,) = remove_repeated_lines(table).collect()
    assert (row.text, row.n_removed_lines, row.repeats_itself) == (f"{run}\n\nend", 2, True)


def test_benchmark_passages(spark, documents, texts):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", t or "")
    long = " ".join(words(texts[7][1])[3:18])
    items = [(1, long), (2, "a"), (3, None), (4, ""), (1, long)]
    got = {r.doc_id: r for r in find_passages(documents, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for doc, text, *_ in texts:
        own, hit, found = words(text), set(), set()
        for item, t in items:
            pattern = words(t)
            for window in [pattern[k : k + 10] for k in range(max(1, len(pattern) - 9))] if pattern else []:
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        assert (got[doc].n_words, got[doc].n_hit, got[doc]["items"]) == (len(own), len(hit), sorted(found))


def test_license_places(spark):
    rows = [(1, "(Under the MIT License; under the mit license"), (2, None), (3, "mit license under the"), (4, "CC-BY-NC 4.0"), (5, "")]
    got = {r.doc_id: [(p.label, p.word) for p in r.places] for r in find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: [("mit", 0), ("mit", 4)], 2: [], 3: [], 4: [("cc-by-nc", 0)], 5: []}


def test_licenses_that_share_a_phrase(spark):
    texts = {
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "Creative Commons Attribution 4.0": "cc-by",
        "Creative Commons Attribution-Noncommercial-Share Alike 3.0": "cc-by-nc-sa", "Creative Commons Attribution-NoDerivs 2.0": "cc-by-nd",
        "Mozilla Public License 1.1": "mpl-1", "the Mozilla Public License, v. 2.0.": "mpl-2", "Mozilla Public License": "mpl", "CC BY-ND 4.0": "cc-by-nd", "CC BY 4.0": "cc-by",
        "CC0 1.0 Universal": "cc0", "terms of the GNU Lesser General Public License": "lgpl", "GNU Affero General Public License v3": "agpl",
        "for any purpose with or without fee is hereby granted, provided that the above": "isc", "GNU General Public License, version 2": "gpl-2",
    }
    found = find_notices(spark.createDataFrame([(t,) for t in texts], "text string").withColumn("doc_id", F.col("text"))).collect()
    assert {r.doc_id: [p.label for p in r.places] for r in found} == {t: [label] for t, label in texts.items()}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    common = {"xx": "the and that with from have this".split(), "yy": "der und nicht mit von haben das".split()}
    rows = [(k, " ".join(rng.choices(common[lang], k=12)), lang) for k in range(80) for lang in common]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", None)], "doc_id int, text string, lang string")
    found = identify_languages(table.where("doc_id >= 60").union(odd), learn_profiles(table.where("doc_id < 60"))).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found) and len(found) == 42


def test_languages_of_the_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, folder).join(labels, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert rows and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_no_language_is_named_where_none_is_labelled(documents, texts):
    found = identify_languages(documents, learn_profiles(documents.withColumn("lang", F.lit(None).cast("string")))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {d: None if re.search("[a-z]", t or "") else "und" for d, t, *_ in texts}


def test_text_vectors_add_up_over_blocks(texts, monkeypatch):
    column = pa.array([t for _, t, *_ in texts])
    whole, _ = text_vectors(column)
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert (text_vectors(column)[0] == whole).all()


def test_equal_texts_have_equal_scores_anywhere(spark):
    rng = random.Random(8)
    some = ["a", "ß", "the and", "und der", "the", "x " * 5000]
    rows = [(k, rng.choice([*some, " ".join(rng.choices("the and der und von mit".split(), k=rng.randint(1, 40)))])) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    profiles = learn_profiles(spark.createDataFrame([("the and with that", "xx"), ("der und mit von", "yy")], "text string, lang string"))
    found = [identify_languages(table.repartition(n), profiles).select("text", "lang_pred", "score").distinct() for n in (1, 7, 100)]
    assert found[0].union(found[1]).union(found[2]).distinct().count() == len({t for _, t in rows})
    assert all(r.score > 0 for r in found[0].where("text in ('the', 'the and')").collect())


def test_few_texts_copied_often_are_learned_whole(spark):
    copies = spark.range(20_000).select(F.concat(F.lit("text "), F.element_at(F.array(*map(F.lit, "abcde")), (F.col("id") % 5 + 1).cast("int"))).alias("text"), F.lit("xx").alias("lang"))
    once = copies.distinct()
    assert once.count() == 5 and (learn_profiles(copies).whole == learn_profiles(once).whole).all()


def test_every_labelled_text_is_learned(spark):
    made_up = [f"und der {''.join(chr(97 + int(d)) for d in str(k))}" for k in range(12_000)]
    learned = learn_profiles(spark.createDataFrame([(t, "yy") for t in made_up], "text string, lang string"))
    whole = sum(language_id.unit(text_vectors(pa.array(made_up[k : k + 1000]))[0]).sum(axis=0) for k in range(0, 12_000, 1000))
    assert np.allclose(learned.vectors, language_id.unit(whole[None]), atol=1e-9)


def test_tokens_match_the_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents, path).collect()}
    assert got == {d: len(library.encode(t or "", add_special_tokens=False)) for d, t, *_ in texts}


def test_batches_hold_every_document_once(documents, texts):
    rows = pack_by_length(documents, F.length("text"), token_budget=5000).collect()
    assert sorted(r.doc_id for r in rows) == [d for d, *_ in texts]
    assert len({(r.bucket, r.batch, r.place) for r in rows}) == len(rows)
    assert all(r.n_tokens <= r.padded_length and (r.place + 1) * r.padded_length <= max(5000, r.padded_length) for r in rows)
    assert optimal_boundaries([1, 2, 9, 10], [5, 5, 1, 1], 2) == [2, 10]


def test_boundaries_pad_least_of_all_choices():
    rng = random.Random(3)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 8)))
        counts, buckets = [rng.randint(0, 9) for _ in lengths], rng.randint(1, 5)
        padding = lambda ends: sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, counts))
        choices = [[*c, lengths[-1]] for k in range(min(buckets, len(lengths))) for c in itertools.combinations(lengths[:-1], k)]
        ends = optimal_boundaries(lengths, counts, buckets)
        assert len(ends) <= buckets and padding(ends) == min(map(padding, choices))


def test_one_very_long_text_leaves_the_other_buckets(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 300 + 1).alias("n"))
    longest = spark.createDataFrame([(-1, 50_000_000)], "doc_id long, n long")
    padding = lambda table, buckets: sum(r.padded_length - r.n_tokens for r in pack_by_length(table, F.col("n"), buckets=buckets).collect())
    assert padding(rows.union(longest), 7) == padding(rows, 6)


def test_batches_are_filled_by_tokens(spark):
    # Made-up text without spaces: one word each, but thousands of tokens.
    rows = [(k, "数据处理" * 2000) for k in range(20)]
    folder = tempfile.mkdtemp(prefix="documents-")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(folder, "documents.parquet"))
    library = Tokenizer.from_file(tokenizer_path())
    batches = document_batches(spark, folder).collect()
    assert {r.n_tokens for r in batches} == {len(library.encode(rows[0][1], add_special_tokens=False))}
    assert all((r.place + 1) * r.padded_length <= max(TOKEN_BUDGET, r.padded_length) for r in batches)


def test_fingerprints(spark):
    rows = [(1, "the same text here", "the same text there"), (2, None, ""), (3, "abc", "abc"), (4, "one thing entirely", "quite another matter")]
    got = fingerprint_texts(spark.createDataFrame(rows, "doc_id int, a string, b string"), {"a": "fa", "b": "fb"}, {"start": ("a", "b")})
    got = {r.doc_id: (r.near, r.start) for r in got.select("doc_id", likeness("fa", "fb").alias("near"), "start").collect()}
    assert got[1][1] == 14 and 0 < got[1][0] < 1 and got[2] == (1.0, 0) and got[3] == (1.0, 3) and got[4] == (0.0, 0)


def test_empty_tables(documents, spark):
    none = documents.limit(0)
    assert remove_repeated_passages(none).count() == link_documents(none).count() == remove_repeated_lines(none).count() == 0
    assert identify_languages(none, learn_profiles(none.withColumn("lang", F.lit("xx")))).count() == find_notices(none).count() == 0
    assert fingerprint_texts(none, {"text": "fingerprint"}, {}).count() == count_tokens(none, tokenizer_path()).count() == 0
    assert pack_by_length(none, F.length("text")).count() == find_passages(none, spark.createDataFrame([], "item_id int, text string")).count() == 0
