"""Operators on tables of vectors, against plain numpy and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotshift.llm import jobs
from lotshift.llm.hard_negatives import PackedTree, mine_hard_negatives
from lotshift.llm.whitening import identity_error, leading_components, learn_whitening, polar_factor, whiten
from tests.conftest import data_dir


@pytest.mark.parametrize("spectrum", [[5, 3, 2, 1, 0.5], [4, 4, 4, 1, 1, 0], [1e6, 1, 1e-3, 1e-6], [2, 2, 2], [7]])
def test_components_equal_those_of_a_dense_solver(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(spectrum),) * 2))
    a = q @ np.diag(spectrum) @ q.T
    a = (a + a.T) / 2
    values, vectors = leading_components(a, len(spectrum))
    assert np.allclose(values, np.sort(spectrum)[::-1], atol=1e-13 * max(spectrum))
    assert np.allclose(vectors @ vectors.T, np.eye(len(spectrum)), atol=1e-13)
    assert np.allclose(a @ vectors.T, vectors.T * values, atol=1e-13 * max(spectrum))


def test_polar_factor_is_orthogonal():
    a = np.random.default_rng(5).standard_normal((40, 40))
    u = polar_factor(a + a.T)
    values, vectors = np.linalg.eigh(a + a.T)
    assert np.allclose(u, vectors @ np.diag(np.sign(values)) @ vectors.T, atol=1e-12)


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) + 50
    rows = spark.createDataFrame([(k, x.tolist(), "kept") for k, x in enumerate(data)], "id int, v array<double>, whitened string").repartition(5)
    model = learn_whitening(rows, "v", 4)
    found = whiten(rows, "v", model)
    assert found.columns == ["id", "v", "whitened"]
    got = np.array([r.whitened for r in found.orderBy("id").collect()])
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert identity_error(found) < 1e-10


@pytest.mark.parametrize("data", [[], [[1, 2]], [[1, 2], [1, 2]]])
def test_vectors_without_variance_have_no_components(spark, data):
    rows = spark.createDataFrame([(x,) for x in data], "v array<bigint>")
    model = learn_whitening(rows, "v")
    assert model.n == len(data) and not len(model.variances)
    assert [r.whitened for r in whiten(rows, "v", model).collect()] == [[]] * len(data)


def _embeddings(spark, folder, rows):
    """Invented vectors, written as the jobs read them."""
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


ODD_VECTORS = [None, [], [1.0, None, 0.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0]]


def test_whitened_embeddings_leave_out_incomplete_vectors(spark, tmp_path):
    data = np.random.default_rng(2).standard_normal((60, 3)).astype(np.float32)
    rows = [(k, x.tolist(), 0) for k, x in enumerate(data)] + [(100 + k, v, None) for k, v in enumerate(ODD_VECTORS)]
    found = jobs.whitened_embeddings(spark, _embeddings(spark, tmp_path / "in", rows)).orderBy("vec_id", "component").collect()
    x = np.floor(data.astype(float) * 1024).astype(int) + 100_000
    assert [(r.vec_id, r.component) for r in found] == [(k, c) for k in range(60) for c in (1, 2, 3)]
    assert [r.deviation for r in found[::3]] == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {60} and found[0].identity_error < 1e-9
    assert sum(r.explained for r in found[:3]) == pytest.approx(1)


def hard_negatives(ids, vectors, labels, is_anchor, positives=5, negatives=10):
    """All hard negatives, by sorting every row for every anchor."""
    out = set()
    for a in np.flatnonzero(is_anchor):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:positives]:
            fits = [n for n in order if labels[n] != labels[a] and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("copies", [1, 40])
def test_hard_negatives_equal_a_search_of_all_rows(spark, copies):
    rng = np.random.default_rng(copies)
    vectors = np.repeat(rng.integers(-9, 10, (1200 // copies, 4)), copies, axis=0)  # many equal scores
    ids, labels = rng.permutation(len(vectors)), rng.integers(0, 3, len(vectors))
    rows = spark.createDataFrame([(int(i), int(c), v.tolist(), "x") for i, c, v in zip(ids, labels, vectors)], "vec_id bigint, label int, embedding array<int>, row string")
    rows = rows.union(spark.createDataFrame([(5000, None, [1, 1, 1, 1], ""), (5100, 1, None, ""), (None, 1, [1, 1, 1, 1], ""), (5200, 1, [1], "")], rows.schema))
    found = mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == hard_negatives(ids, vectors, labels, ids % 50 == 0)


def test_hard_negatives_of_the_given_embeddings(spark):
    """The whole job, against a search of all rows."""
    folder = data_dir("sf0.01")
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.label is not None and r.embedding and None not in r.embedding]
    ids = np.array([r.vec_id for r in rows])
    labels = np.array([(r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label for r in rows])
    vectors = np.floor(np.array([r.embedding for r in rows], float) * 256).astype(int)
    found = {tuple(r) for r in jobs.embedding_hard_negatives(spark, folder).collect()}
    assert found and found == hard_negatives(ids, vectors, labels, ids % 100 == 0)


def test_tree_opens_few_leaves_for_a_narrow_search():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-100, 100, (20_000, 2)).astype(float)
    tree = PackedTree(vectors, np.arange(20_000), np.arange(20_000), np.array(["a"] * 20_000))
    opened = []
    found = tree.search(np.array([3.0, 1.0]), [(-np.inf, np.inf)], lambda own: opened.append(own) or np.ones(own.stop - own.start, bool), 5)
    scores = vectors @ [3, 1]
    assert [-s for s, _ in found[0]] == sorted(scores, reverse=True)[:5]
    assert len(opened) < len(tree.starts) / 10


def test_hard_negatives_without_rows(spark):
    rows = spark.createDataFrame([], "vec_id bigint, label int, embedding array<int>")
    assert mine_hard_negatives(rows, F.col("vec_id") >= 0).collect() == []
