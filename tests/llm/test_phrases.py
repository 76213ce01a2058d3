"""Phrase mining against a plain-Python version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from seismic_lake.llm import jobs, phrases
from tests.conftest import data_dir
from tests.llm import corpus


def mined(rows, top=2000, longest=3, least=10, absorbed=50):
    """``rows`` of (text, lang) to the result's rows."""
    counts, out = defaultdict(Counter), []
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n, kept = sum(c for p, c in f.items() if len(p) == 1), []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        for p, a in candidates.items():
            if 100 * around[p] < absorbed * a:
                score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def test_phrases_of_odd_texts(spark):
    rng = random.Random(2)
    data = corpus.rows(6)
    # Made-up texts of few words, so that long phrases repeat, with every kind of break between pieces.
    for i in range(300):
        text = "".join(rng.choice(["a", "B", "c", "dd", "É", "é"]) + rng.choice([" ", "  ", "\t", " ", ",", "!\n", "\v", " .\r"]) for _ in range(rng.randint(0, 60)))
        data.append((10_000 + i, text, rng.choice(["en", None, "und", ""]), None, None, None))
    docs = corpus.table(spark, data + data[:5]).repartition(5)
    rows = [(r[1], r[2]) for r in data + data[:5]]
    for options in ({}, {"longest": 4, "least": 3, "top": 40}, {"longest": 2, "absorbed": 10}, {"longest": 5, "least": 9, "absorbed": 90}):
        got = sorted(tuple(r) for r in phrases.collocations(docs, **options).collect())
        assert got == mined(rows, **options) and got
    assert phrases.collocations(corpus.table(spark, []), 5).collect() == []
    assert phrases.collocations(corpus.table(spark, [(1, None, None, None, 1, "")]), 5).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_of_all_documents(spark, folder):
    rows = [(r["text"], r["lang"]) for r in pq.read_table(f"{data_dir(folder)}/documents.parquet").to_pylist()]
    assert sorted(tuple(r) for r in jobs.phrase_collocations(spark, data_dir(folder)).collect()) == mined(rows)


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(7)
    ids = np.concatenate([rng.zipf(1.2, 400_000) % 3000, rng.integers(0, 1 << 28, 20_000)])
    keys = ids.astype(np.int64) << 29 | rng.permutation(ids)
    keys = np.concatenate([keys, np.full(9, (1 << 63) - 1)])
    found, counts = phrases._count_tiles(keys)
    assert dict(zip(found.tolist(), counts.tolist())) == Counter(keys.tolist()) and len(found) == len(set(keys.tolist()))
    assert len(phrases._count_tiles(keys[:0])[0]) == 0
