"""Text quality by a generalised additive model with pairwise interactions.

The model sums one lookup table per feature and one per chosen feature pair.
The tables grow by cyclic boosting: round after round, each feature in turn
gets one shallow tree fitted to what the sum still misses.  Scoring a text is a
few table lookups, done for whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from seismic_lake.llm import words as W

_BINS = 32
_PAIR_BINS = 8
_CLASSES = {  # bytes whose share of the text is a feature
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "stop": b".!?", "comma": b",;:", "symbol": b"#$%&*+/<=>@\\^_`{|}~", "bracket": b"()[]\"'", "line": b"\n", "space": b" \t\r\v\f",
    "accent": bytes(range(128, 256)),
}


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: byte shares, word lengths, variety and repetition."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    columns = [np.log1p(size)]
    for members in _CLASSES.values():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1))
    hashes, bounds = W.word_hashes(data, offsets, lower=True)
    words = np.diff(bounds)
    rows = np.repeat(np.arange(n), words)
    order = np.lexsort((hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    most = np.zeros(n)
    np.maximum.at(most, rows[starts], np.diff(np.append(starts, len(order))))
    some = np.maximum(words, 1)
    # Variety falls with length in any text, so it is set against the square root of the length.
    columns += [np.log1p(words), size / some, np.bincount(rows[starts], minlength=n) / np.sqrt(some), most / some]
    return np.column_stack(columns)


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 5.0) -> np.ndarray:
    """Fit one shallow tree over ordered bins; returns each bin's step."""
    def gain(g, h):
        return g * g / (h + 1.0)

    total_g, total_h = gradient.sum(), weight.sum()
    steps = np.full(len(gradient), total_g / (total_h + 1.0))
    if depth and len(gradient) > 1:
        g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = gain(g, h) + gain(total_g - g, total_h - h) - gain(total_g, total_h)
        gains[(h < least) | (total_h - h < least)] = 0
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > 1e-9:
            steps[:cut] = _leaves(gradient[:cut], weight[:cut], depth - 1, least)
            steps[cut:] = _leaves(gradient[cut:], weight[cut:], depth - 1, least)
    return steps


@dataclass
class QualityModel:
    """Lookup tables over binned features; ``score`` gives a probability per row."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray | None = None

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(1)
        for k, (a, b) in enumerate(self.pairs):
            total += self.pair_tables[k, bins[:, a] * _PAIR_BINS // _BINS, bins[:, b] * _PAIR_BINS // _BINS]
        return 1 / (1 + np.exp(-total))


def fit_quality_model(features: np.ndarray, labels: np.ndarray, rounds: int = 120, n_pairs: int = 6, rate: float = 0.1) -> QualityModel:
    """Learn the tables from labelled rows; without both labels present, every score is the smoothed mean label."""
    labels = labels.astype(float)
    mean = (labels.sum() + 1) / (len(labels) + 2)
    n = features.shape[1]
    edges = [np.unique(np.quantile(features[:, i], np.arange(1, _BINS) / _BINS)) if len(labels) else np.zeros(0) for i in range(n)]
    model = QualityModel(edges, float(np.log(mean / (1 - mean))), np.zeros((n, _BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def missing() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(n):
            g, h = (np.bincount(bins[:, i], x, _BINS) for x in missing())
            step = rate * _leaves(g, h, depth=2)
            model.tables[i] += step
            total += step[bins[:, i]]
    coarse = bins * _PAIR_BINS // _BINS
    cells = {(a, b): coarse[:, a] * _PAIR_BINS + coarse[:, b] for a in range(n) for b in range(a)}
    g, h = missing()
    worth = {pair: (np.bincount(c, g, _PAIR_BINS**2) ** 2 / (np.bincount(c, h, _PAIR_BINS**2) + 1)).sum() for pair, c in cells.items()}
    model.pairs = sorted(worth, key=worth.get, reverse=True)[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), _PAIR_BINS, _PAIR_BINS))
    for _ in range(rounds // 4):
        for k, pair in enumerate(model.pairs):
            g, h = (np.bincount(cells[pair], x, _PAIR_BINS**2).reshape(_PAIR_BINS, _PAIR_BINS) for x in missing())
            # One cut along the first feature, then each side's own tree along the second.
            side = _leaves(g.sum(1), h.sum(1), depth=1)
            step = np.zeros_like(g)
            for value in np.unique(side):
                rows = side == value
                step[rows] = rate * _leaves(g[rows].sum(0), h[rows].sum(0), depth=1)
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        values = text_features(*W.text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(list(values), pa.list_(pa.float64())), batch.column("label")], ["features", "label"])


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel:
    """Fit the model to labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null are left out.  Of
    more than ``most_rows`` labels, those with the smallest hashes of their ids
    are taken, so the sample, which goes to every task and then to the driver,
    stays small however large the corpus is.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    rows = W.texts_of(docs).join(F.broadcast(sample), "doc_id").mapInArrow(_labelled, "features array<double>, label int").toPandas()
    n = text_features(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1]
    return fit_quality_model(np.array(rows["features"].tolist()).reshape(-1, n), rows["label"].to_numpy())


def with_quality_score(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """Add the score, 0 to 1, as column ``name``; a null or empty text is scored like any other.

    All other columns stay, except an earlier one called ``name``.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            score = model.score(text_features(*W.text_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(name, DoubleType()))
