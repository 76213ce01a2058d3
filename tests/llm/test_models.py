"""Quality model, language model, source mixing and benchmark search."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from seismic_lake.llm import gru
from seismic_lake.llm.benchmarks import find_benchmark_items
from seismic_lake.llm.language_model import score_texts
from seismic_lake.llm.mixing import mix_documents, share_out
from seismic_lake.llm.quality import train_quality_model, with_quality_score
from tests.llm import corpus


def test_quality_model_on_held_out_texts(spark):
    # Made up: bad texts have symbols stuck to half of their words.
    rng = random.Random(3)
    data, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + ("%%" if bad and rng.random() < 0.5 else "") for _ in range(rng.randint(20, 80))]
        data.append((i, " ".join(words), "en", "a", 1, ""))
        labels.append((i, 0 if bad else 1))
    docs = corpus.table(spark, data)
    known = spark.createDataFrame(labels + [(1, None), (None, 1), (9999, 1)], "doc_id long, quality int")
    model = train_quality_model(docs, known.where("doc_id is null or doc_id < 400"))
    got = {r.doc_id: r.quality_score for r in with_quality_score(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, y in labels[400:]) > 195
    scored = with_quality_score(corpus.table(spark, corpus.rows()), model, "source")
    assert scored.columns[-1] == "source" and all(0 <= r.source <= 1 for r in scored.collect())
    empty = train_quality_model(docs, known.where("false"))
    assert {r.quality_score for r in with_quality_score(docs, empty).collect()} == {0.5}


def test_base_score_counts_words(spark):
    data = corpus.rows(5)
    train = [r for r in data if r[0] % 3]
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(t for r in train for t in tokens(r[1]))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_texts(corpus.table(spark, data), F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(data)
    for r in data:
        own, found = tokens(r[1]), got[r[0]]
        want = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert abs(found.base_score - want) < 1e-6 * (1 + abs(want))
        assert found.score < 0


def test_rare_words_meet_their_counts_in_the_join(spark, monkeypatch):
    data = corpus.rows(5)
    docs = corpus.table(spark, data)
    whole = {r.doc_id: (r.n_known, r.base_score) for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    monkeypatch.setattr("seismic_lake.llm.language_model._HEAD", 170)
    for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        assert r.n_known == whole[r.doc_id][0] and abs(r.base_score - whole[r.doc_id][1]) < 1e-6 * (1 + abs(r.base_score))


def test_language_model_learns_order_and_scores_whole_texts():
    units = np.tile(np.array([5, 9, 5, 30, 0], np.int32), 400_000)
    first = np.arange(len(units)) % 5 == 0
    before = gru.initial_weights(np.bincount(units, minlength=gru.UNITS))
    weights = gru.train(before, units, first, 0.01)
    bounds = np.array([0, 5, 5 + 5000, 5 + 5000 + 2])
    sample = np.concatenate([units[:5], units[:5000], units[:2]])
    together = gru.log_likelihood(weights, sample, bounds)
    alone = [gru.log_likelihood(weights, sample[a:b], np.array([0, b - a]))[0] for a, b in zip(bounds, bounds[1:])]
    assert np.allclose(together, alone, rtol=1e-4)
    assert together[0] > gru.log_likelihood(before, sample, bounds)[0] / 2


def test_shares_move_to_siblings_first(spark):
    rows = [("x", "a", 10.0, 1.0, 90.0), ("x", "b", 100.0, 1.0, 90.0), ("x", "c", 100.0, 3.0, 90.0), ("x", "d", 50.0, 0.0, 90.0),
            ("y", "a", 5.0, 1.0, 90.0), ("y", "b", 5.0, 9.0, 90.0)]
    nodes = spark.createDataFrame(rows, "level_0 string, level_1 string, capacity double, weight double, budget double")
    got = {(r.level_0, r.level_1): round(r.part, 6) for r in share_out(nodes, ["level_0"]).collect()}
    assert got == {("x", "a"): 10, ("x", "b"): 20, ("x", "c"): 60, ("x", "d"): 0, ("y", "a"): 5, ("y", "b"): 5}


def test_mixture_reaches_targets(spark):
    data = [(i, "w " * (1 + i % 7), "en" if i % 4 else "de", "s" if i % 5 else None, 1, "") for i in range(4000)]
    docs, total = corpus.table(spark, data), sum(1 + i % 7 for i in range(4000))
    words = lambda out: {r.lang: r.n for r in out.groupBy("lang").agg(F.sum(F.length("text") / 2).alias("n")).collect()}
    once = mix_documents(docs, ["lang", "source"], {("de",): 1, ("en",): 3}, 0.4)
    got = words(once)
    assert abs(got["de"] - 0.1 * total) < 15 and abs(got["en"] - 0.3 * total) < 15
    assert once.select("doc_id").distinct().count() == once.count() and once.columns == [*docs.columns, "epoch"]
    again = mix_documents(docs, ["lang", "source"], {("de",): 3, ("en",): 1}, 0.8, epochs=3)
    got = words(again)
    assert abs(got["de"] - 0.6 * total) < 15 and abs(got["en"] - 0.2 * total) < 15
    assert {r.epoch for r in again.select("epoch").distinct().collect()} == {0, 1, 2}
    assert mix_documents(corpus.table(spark, []), ["lang"], {}, 0.5).collect() == []
    odd = corpus.table(spark, corpus.rows())
    assert mix_documents(odd, ["lang", "source"], {}, 1.0).where("text like '%a%'").count() == odd.where("text like '%a%'").count()


def test_groups_without_weight_are_no_capacity(spark):
    # Made up: half of group x may not be used, so x can give 200 of the 240 words it should, and y gives the rest.
    data = [(i, "w", "x" if i < 300 else "y", "bad" if i < 100 else "ok") for i in range(400)]
    docs = spark.createDataFrame(data, "doc_id long, text string, key string, whole string").withColumn("times", F.lit("t")).withColumn("level_0", F.lit(1))
    got = mix_documents(docs, ["key", "whole"], {("x",): 3, ("y",): 1, ("x", "bad"): 0}, 0.7)
    assert got.columns == [*docs.columns, "epoch"]
    assert {(r.key, r.whole): r.n for r in got.groupBy("key", "whole").agg(F.count("*").alias("n")).collect()} == {("x", "ok"): 200, ("y", "ok"): 80}


def test_benchmark_items_with_other_values_are_found(spark):
    # Made-up exam questions and copies of them.
    item = "A train leaves Arden at 7 and reaches Borum after 12 km, then at 7 another train leaves the same town going twice as fast."
    fill = "some other words that stand around here and mean nothing much at all "
    texts = {
        1: fill + item + fill, 2: fill + item.replace("7", "9").replace("12", "35").replace("Arden", "Corley") + " " + fill,
        3: fill + item.replace("at 7 and", "at 9 and") + fill, 4: fill * 5, 5: None, 6: "", 7: item.upper()[:20],
        8: " ".join(reversed(item.split())), 9: "what is it"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(50, item, 1), (51, None, 1), (52, "", 1), (53, "What is it?", 1)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.changed for r in find_benchmark_items(docs, items).collect()}
    assert got == {(1, 50): False, (2, 50): True, (9, 53): False}
    assert find_benchmark_items(docs, items.where("false")).collect() == []


def leaks(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in find_benchmark_items(docs, table).collect()}


def test_names_that_open_sentences_may_change(spark):
    # Made-up exam questions.
    item = "Tom reads 5 pages every day. Tom has a book of 3 pages. How long does it take?"
    texts = [item.replace("Tom", "Lee"), item, "Words before it. " + item.replace("Tom", "Ann") + " Words after it."]
    assert leaks(spark, [item], texts) == {(0, 0): True, (1, 0): False, (2, 0): True}


def test_items_of_little_but_values_are_found_verbatim(spark):
    # Made-up exam questions.
    items = ["Convert 5 km 300 m and 12 km 40 m to cm.", "WHICH PLANET IS CLOSEST TO THE SUN AND HAS NO MOON?"]
    fill = "some other words that stand around here "
    texts = [fill + items[0] + " " + fill, fill + items[1] + " " + fill, fill + items[1].lower(), fill + items[0].replace("5", "6").replace("12", "13")]
    assert leaks(spark, items, texts) == {(0, 0): False, (1, 1): False, (2, 1): False}


def test_short_items_are_found_inside_longer_documents(spark):
    # Made-up exam questions.
    items = ["What is the capital of France?", "What is 5 plus 7?"]
    fill = "some other words that stand around here "
    texts = [fill + items[0] + " " + fill, fill + "what is the capital of Spain? " + fill, fill + items[1], fill + "What is 5 plus 8?", "What is 6 plus 8?"]
    assert leaks(spark, items, texts) == {(0, 0): False, (2, 1): False, (4, 1): True}


def test_openers_may_lose_their_capital(spark):
    # Made-up exam question of short sentences, once inside a sentence and once with other values.
    item = "Mix flour with 3 eggs in a bowl. Then wait until the dough has doubled. Now bake it for 40 minutes and let it rest."
    fill = "some other words that stand around here "
    texts = [fill + item.lower().replace(".", ",") + " " + fill, fill + item.replace("3", "5").replace("40", "65") + " " + fill, fill * 4]
    assert leaks(spark, [item], texts) == {(0, 0): False, (1, 0): True}
