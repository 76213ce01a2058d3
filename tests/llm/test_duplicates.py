"""Exact, near and passage deduplication against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from seismic_lake.llm import near_duplicates
from seismic_lake.llm.exact_duplicates import directory, exact_duplicates
from seismic_lake.llm.near_duplicates import near_duplicate_groups
from seismic_lake.llm.passages import remove_repeated_passages
from tests.llm import corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_duplicates(spark, seed):
    data = corpus.rows(seed)
    groups: dict[str, list[int]] = {}
    texts = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in data}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    want = {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
    got = exact_duplicates(corpus.table(spark, data).repartition(5), bucket_bytes=2000)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_repeated_rows_count_alike_in_one_batch_and_in_several(spark):
    data = [(1, "a b"), (1, "a b"), (2, "a  b"), (3, "c")]
    for parts in (1, 4):
        docs = spark.createDataFrame(data, "doc_id long, text string").repartition(parts)
        got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
        assert got == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False), (3, 3, 1, True)]


def test_directory_splits_only_overfull_buckets():
    numbers = directory({0: 5, 1: 5, 7: 30}, capacity=10, bits=3)
    assert numbers == [0, 0, 0, 0, 1, 1, 2, 3]
    assert directory({}, 10, 3) == [0] * 8


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    data, size = corpus.rows(seed), 13
    words = {r[0]: WORD.findall(r[1] or "") for r in data}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), i)
    want = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < i for k in range(size)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(corpus.table(spark, data).repartition(4)).collect()}
    assert got == want
    assert sum(v[1] for v in want.values()) > 100


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_near_duplicates(spark, seed):
    data = corpus.rows(seed)
    sets = {}
    for r in data:
        words = WORD.findall(lowered(r[1] or ""))
        sets[r[0]] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    got = near_duplicate_groups(corpus.table(spark, data).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert len(set(label.values())) < len(label) - 5


def test_links_between_pages_of_one_template(spark):
    # Made-up pages: any two overlap by about 0.70, and each even one with the next by about 0.78.
    rng = random.Random(4)
    own = lambda k: " ".join(f"w{rng.randrange(10**9)}" for _ in range(k))
    template, data = own(150), []
    for i in range(0, 400, 2):
        shared = own(10)
        data += [(i + k, f"{template} {shared} {own(22)}", None, None, 1, "") for k in (0, 1)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (r[1].split() for r in data)]
    alike = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j])
    assert alike(0, 1) > 0.76 and alike(1, 2) < 0.72
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(corpus.table(spark, data).repartition(4)).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


def test_dense_regions_are_connected_by_as_few_links_as_needed():
    rng = np.random.default_rng(5)
    base = rng.choice(10**6, 100, replace=False)
    sets = []
    for i in range(120):  # copies of one text with 2 to 19 shingles less and 5 other ones each, and a few empty ones
        own = np.concatenate([rng.permutation(base)[rng.integers(2, 20):], rng.integers(10**6, 10**9, 5)])
        sets.append(np.unique(own) if i % 30 else own[:0])
    groups = np.where(np.arange(120) % 3 == 1, 1000, np.arange(120))
    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)) > 0

    def joined(links):
        label = groups.copy()
        for a, b in links:
            label[label == label[b]] = label[a]
        return {tuple(np.flatnonzero(label == x)) for x in set(label)}

    bounds = np.cumsum([0, *map(len, sets)])
    got = list(near_duplicates._links_within(np.concatenate(sets).astype("<u4"), bounds, groups, 75))
    assert all(alike(sets[a], sets[b]) for a, b in got)
    want = joined([(a, b) for a in range(120) for b in range(a) if alike(sets[a], sets[b])])
    assert joined(got) == want and len(got) == len(set(groups)) - len(want) > 10


def test_sketches_lose_no_more_links_than_the_orders():
    n, agree = near_duplicates._VALUES, 0.75 + 0.25 / 16  # two values of a pair at 0.75 are equal in four bits so often
    values = np.zeros((n + 1, n), np.uint32)
    for k in range(n + 1):
        values[k, k:] = 1
    sketches = near_duplicates._sketches(values, np.full(n + 1, 100))
    passed = near_duplicates._alike(sketches, np.repeat(sketches[-1:], n + 1, 0), 75)
    lost = sum(math.comb(n, k) * agree**k * (1 - agree)**(n - k) for k in range(n + 1) if not passed[k])
    assert lost <= (1 - 0.75**near_duplicates._PREFIX)**near_duplicates._TREES


@pytest.mark.parametrize("job", [exact_duplicates, near_duplicate_groups, remove_repeated_passages])
def test_empty_repeated_and_unnamed_rows(spark, job):
    assert job(corpus.table(spark, [])).collect() == []
    text = " ".join(map(str, range(40)))
    twice = [(3, text, None, None, 1, ""), (3, text, None, None, 1, ""), (None, text, None, None, 1, "")]
    rows = job(corpus.table(spark, twice)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].doc_id == 3
