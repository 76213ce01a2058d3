"""Exact search and whitening against plain numpy, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from seismic_lake.llm import jobs
from seismic_lake.llm.top_matches import top_matches
from seismic_lake.llm.whitening import count_below, fit_whitening, identity_error, leading_axes, with_whitened
from tests.conftest import data_dir

VECTORS = "id long, vector array<long>, score long, query_id string"


def _best(queries, items, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in items if i != q)
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(out)


def test_top_matches_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    items = [(int(i), [int(x) for x in rng.integers(-3, 4, rng.integers(0, 7))]) for i in rng.permutation(200) - 9]
    items += [(1000 + i, [2, 0, 1]) for i in range(40)] + [(5000, [2 ** 40, -2 ** 40]), (5001, [])]
    odd = [(None, [1, 2]), (6000, None), (6001, [1, None])]
    table = lambda rows: spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS)
    queries = items[::7]
    for k in (1, 5, 400):
        got = top_matches(table(queries + odd), table(items + odd).repartition(3), k)
        assert got.columns == ["query_id", "rank", "item_id", "score"]
        assert sorted(tuple(r) for r in got.collect()) == _best(queries, items, k)
    assert top_matches(table([]), table(items), 3).collect() == [] == top_matches(table(queries), table([]), 3).collect()


def test_repeated_items_take_ranks_of_their_own(spark):
    rows = [(1, [1], 0, "")] * 4 + [(2, [3], 0, "")] * 2 + [(3, [2], 0, "")]
    table = spark.createDataFrame(rows, VECTORS)
    got = top_matches(table.where("id = 1").limit(1), table, 2).collect()
    assert [(r.rank, r.item_id, r.score) for r in got] == [(1, 2, 3), (2, 2, 3)]
    assert [r.item_id for r in top_matches(table.where("id = 3"), table, 9).collect()] == [2, 2, 1, 1, 1, 1]


def _embeddings(folder):
    rows = pq.read_table(f"{data_dir(folder)}/embeddings.parquet").to_pylist()
    return [(r["vec_id"], r["embedding"]) for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_vectors(spark, folder):
    items = [(i, [math.floor(256 * x) for x in v]) for i, v in _embeddings(folder)]
    got = jobs.nearest_vectors(spark, data_dir(folder)).collect()
    assert sorted(tuple(r) for r in got) == _best([r for r in items if r[0] % 50 == 0], items, 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_vectors(spark, folder):
    rows = [(i, [math.floor(64 * x) + 1_000_000 for x in v]) for i, v in _embeddings(folder)]
    fit = np.array(sorted({tuple(x) for _, x in rows}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    got = {}
    for r in jobs.whitened_vectors(spark, data_dir(folder)).collect():
        got.setdefault(r.vec_id, []).append(r)
    assert len(got) == len({i for i, _ in rows})
    signs = None
    for i, x in rows:
        own = sorted(got[i], key=lambda r: r.component)
        want = ((np.array(x) * n - sums) / n) @ axes / np.sqrt(values)
        signs = np.sign(want) * np.sign([r.whitened for r in own]) if signs is None else signs
        assert [r.component for r in own] == list(range(1, 17))
        assert np.allclose([r.whitened for r in own], want * signs, atol=1e-9)
        assert {r.deviation for r in own} == {int(sum((n * a - int(s)) ** 2 for a, s in zip(x, sums)))} and {r.n for r in own} == {n}
        assert np.allclose([r.explained for r in own], values / np.trace(centred.T @ centred / n))
        assert all(r.identity_error < 1e-9 for r in own)


def test_axes_of_difficult_matrices():
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal((2, 30))
    matrices = [np.diag([5.0, 5, 5, 2, 1, 0, 0]), 3 * np.eye(12), np.outer(a, a) + np.outer(b, b), np.diag([1, 1 - 1e-13, 1 - 1e-9, 0.5]),
                np.cov(rng.standard_normal((40, 300)) * rng.random((40, 1))), np.zeros((4, 4)), np.zeros((0, 0)), np.full((3, 3), 2.0)]
    for m in matrices:
        values, axes = leading_axes(m, 16)
        true = np.linalg.eigvalsh(m)[::-1] if len(m) else np.zeros(0)
        assert len(values) == min(16, (true > 1e-10).sum())
        assert np.allclose(values, true[:len(values)], atol=1e-12) and np.allclose(m @ axes.T, axes.T * values, atol=1e-10)
        assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-12)
    for _ in range(100):
        m = rng.standard_normal((9, 9))
        m += m.T
        np.fill_diagonal(m, np.diag(m) * rng.integers(0, 2, 9))
        assert count_below(m, 0.3) == (np.linalg.eigvalsh(m) < 0.3).sum()


def test_whitening_of_few_vectors(spark):
    table = lambda vectors: spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id long, v array<double>, white string")
    for vectors, axes in [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0], [1.0, 4.0], []], 2)]:
        rows = table(vectors)
        model = fit_whitening(rows, "v", 5)
        white = with_whitened(rows, "v", model, "white")
        assert model.n == len(vectors) and white.columns == ["id", "v", "white"]
        assert [len(r.white) for r in white.collect()] == [axes] * len(vectors)
        assert identity_error(white, "white") < 1e-9
