"""Score texts by word frequencies and by a recurrent language model learned from the corpus.

Word counts cover every training text.  The recurrent model reads every training
text once: each task trains a copy from the same start, and the copies are
averaged.  A word outside the model's own units is predicted by its bin, then
by its share of the bin.

The most frequent words, a fixed number of them, go to every task; counts of all
other words meet the texts in a join.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismic_lake.llm import gru
from seismic_lake.llm import words as W
from seismic_lake.sources.tables import materialize

_BINS = 96  # units for rarer words, by their last two bytes
_FREQUENT = gru.UNITS - _BINS  # unit 0 is the end of a text
_HEAD = 1 << 18  # words every task knows the counts of
_END = np.uint64(0)
_SMOOTH = 0.1
_WARM_UP_TEXTS = 2000
_MOST_COPIES = 64


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and bin of every token, each text closed by an end token, and the texts' bounds."""
    data, offsets = W.text_bytes(batch.column("text"))
    hashes, bounds = W.word_hashes(data, offsets, lower=True)
    last = W.word_ends(data, offsets)
    # Endings tell languages apart; a word of one byte counts it twice.
    starts = W.word_starts(data, offsets)
    bins = ((data[last].astype(np.uint32) | 32) * 31 + (data[np.maximum(last - 1, starts)] | 32)) * np.uint32(2654435761) >> np.uint32(16)
    ends = bounds[1:]
    return (np.insert(hashes, ends, _END), np.insert((bins % _BINS).astype(np.int32), ends, 0), bounds + np.arange(len(bounds)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text", 32 << 20):
        hashes, bins, _ = _tokens(batch)
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bins[first]), pa.array(counts)], ["word", "bin", "n"])


class _Head:
    """Counts and units of the most frequent words, looked up by hash."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        units = np.full(len(words), -1, np.int32)
        units[:_FREQUENT - 1] = np.arange(1, min(len(words), _FREQUENT - 1) + 1)
        units[words == _END] = 0
        order = np.argsort(words)
        self.words, self.counts, self.units = words[order], counts[order], units[order]

    def find(self, hashes: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count, -1 if it isn't here, and its unit."""
        if not len(self.words):
            return np.full(len(hashes), -1), np.where(hashes == _END, 0, bins + _FREQUENT)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        here = self.words[at] == hashes
        units = np.where(here, self.units[at], -1)
        return np.where(here, self.counts[at], -1), np.where(units >= 0, units, np.where(hashes == _END, 0, bins + _FREQUENT)).astype(np.int32)


def _stream(batch: pa.RecordBatch, head: _Head) -> tuple[np.ndarray, np.ndarray]:
    hashes, bins, bounds = _tokens(batch)
    first = np.zeros(len(hashes), bool)
    first[bounds[:-1]] = True
    return head.find(hashes, bins)[1], first


def _copies(shared):
    """Train a copy of the model on each part of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, weights = shared.value
        for batch in W.slices(batches, "text", 32 << 20):
            units, first = _stream(batch, head)
            yield pa.RecordBatch.from_arrays([pa.array([len(units)]), pa.array([pickle.dumps(gru.train(weights, units, first, 0.002))])], ["n", "weights"])
    return run


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average of all copies a task gets, weighted by what they have read."""
    total, n = None, 0
    for batch in batches:
        for row in batch.to_pylist():
            copy = {k: v * float(row["n"]) for k, v in pickle.loads(row["weights"]).items()}
            total = copy if total is None else {k: total[k] + v for k, v in copy.items()}
            n += row["n"]
    if n:
        mean = {k: (v / n).astype(np.float32) for k, v in total.items()}
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([pickle.dumps(mean)])], ["n", "weights"])


def _scores(shared):
    """Sums over each text's tokens, and the words whose counts are not known here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, weights, bin_totals = shared.value
        for batch in W.slices(batches, "text", 32 << 20):
            hashes, bins, bounds = _tokens(batch)
            counts, units = head.find(hashes, bins)
            here = counts >= 0
            in_bin = units >= _FREQUENT
            logs = np.log10(np.where(here, counts, 1 - _SMOOTH) + _SMOOTH)  # nothing for words to be joined
            sums = lambda x: np.add.reduceat(x.astype(float), bounds[:-1])
            model = gru.log_likelihood(weights, units, bounds) / np.log(10)
            model += sums(np.where(in_bin, logs - np.log10(bin_totals)[bins], 0))
            rare = np.searchsorted(np.flatnonzero(~here), bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums(counts > 0).astype(np.int64)), pa.array(sums(logs)), pa.array(model),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~here].view(np.int64)))],
                ["doc_id", "n_tokens", "n_known", "logs", "model", "rare"])
    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text under two models learned from the ``training`` rows.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, rows
    without a ``doc_id`` are left out, and a repeated row counts as often as it
    comes.  Tokens are words with A-Z as a-z and one end per text; a null text is
    an end alone.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (the recurrent model).
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    texts = W.texts_of(docs)
    learned = W.texts_of(docs.where(training))
    counts = materialize(learned.mapInArrow(_word_counts, "word long, bin int, n long").groupBy("word", "bin").agg(F.sum("n").alias("n")), "counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(_HEAD).toPandas()
    head = _Head(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64))

    # Every bin's tokens and words, without the words that are units themselves.
    own = top[(top.index < _FREQUENT - 1) | (top["word"] == 0)]
    in_bin = counts.where("word <> 0").groupBy("bin").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    bin_n, bin_v = np.zeros(_BINS), np.zeros(_BINS)
    bin_n[in_bin["bin"]], bin_v[in_bin["bin"]] = in_bin["n"], in_bin["v"]
    own_words = own[own["word"] != 0]
    np.subtract.at(bin_n, own_words["bin"], own_words["n"])
    np.subtract.at(bin_v, own_words["bin"], 1)
    bin_totals = bin_n + _SMOOTH * (bin_v + 1)
    unit_counts = np.concatenate([np.zeros(_FREQUENT), bin_n])
    used = head.units >= 0
    unit_counts[head.units[used]] = head.counts[used]

    # A few texts give all copies a common start, so that their average makes sense.
    weights = gru.initial_weights(unit_counts)
    warm_up = learned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(_WARM_UP_TEXTS).select("text").toArrow().combine_chunks().to_batches()
    for batch in warm_up:
        weights = gru.train(weights, *_stream(batch, head), 0.01)
    copies = materialize(learned.mapInArrow(_copies(context.broadcast((head, weights))), "n long, weights binary"), "copies")
    while (parts := copies.count()) > _MOST_COPIES:
        copies = materialize(copies.repartition(-(-parts // _MOST_COPIES)).mapInArrow(_mean, "n long, weights binary"), "copies")
    for merged in _mean(iter(copies.toArrow().to_batches())):
        weights = pickle.loads(merged["weights"][0].as_py())

    found = materialize(texts.mapInArrow(_scores(context.broadcast((head, weights, bin_totals))),
                                         "doc_id long, n_tokens long, n_known long, logs double, model double, rare array<long>"), "scores")
    count = F.coalesce("n", F.lit(0))
    rare = (found.select("doc_id", F.explode("rare").alias("word")).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("times"))
            .join(counts.select("word", "n"), "word", "left")
            .groupBy("doc_id").agg(F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("more_known"),
                                   F.sum(F.col("times") * F.log10(count + _SMOOTH)).alias("more_logs")))
    total = float(np.log10(n + _SMOOTH * (v + 1)))
    more = F.coalesce("more_logs", F.lit(0.0))
    return found.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * total).alias("base_score"), (F.col("model") + more).alias("score"))
