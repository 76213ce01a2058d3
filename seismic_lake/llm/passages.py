"""Removal of word passages that other documents hold already.

Windows are compared level by level.  The first level looks at runs of about
half the window's length, and only at those that any repeated window must
share: the run with the smallest hash of each window.  Runs that one text
alone holds are dropped with everything around them; runs found in several
documents are extended to the full window, and windows found in several
documents remain.  Most text never reaches the second level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.llm import words as W
from seismic_lake.sources.tables import materialize


def _smallest_runs(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the half-length runs inside it."""
    half = (window + 1) // 2
    smallest, reach, need = W.window_hashes(words, half), 1, window - half + 1
    while reach < need:
        step = min(reach, need - reach)
        smallest = np.minimum(smallest[:len(smallest) - step], smallest[step:])
        reach += step
    return smallest


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """128 bits for each whole word sequence."""
    for batch in W.slices(batches, "text"):
        hashes, bounds = W.word_hashes(*W.text_bytes(batch.column("text")))
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(W.joined(hashes ^ np.uint64(salt), place))]) for salt in (0, 99)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in sums)], ["doc_id", "low", "high"])


def _runs(window: int):
    """First level: each document's smallest runs, once each, as (run, doc_id)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            hashes, bounds = W.word_hashes(*W.text_bytes(batch.column("text")))
            at, rows = W.inside(bounds, window)
            if len(at):
                found = _smallest_runs(hashes, window)[at]
                changed = np.ones(len(found), bool)
                changed[1:] = found[1:] != found[:-1]
                found, rows = found[changed], rows[changed]
                order = np.lexsort((found, rows))
                found, rows = found[order], rows[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new].view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[rows[new]])], ["run", "doc_id"])
    return run


def _listed(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and each value's row; a null list is empty."""
    lists = batch.column(column)
    return (lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
            np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int)))


def _within(values: np.ndarray, rows: np.ndarray, wanted: np.ndarray, wanted_rows: np.ndarray) -> np.ndarray:
    """Which (value, row) pairs are among the wanted ones."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    wanted = np.sort(W.joined(wanted, wanted_rows.astype(np.uint64)))
    keys = W.joined(values, rows.astype(np.uint64))
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def _windows(window: int):
    """Second level: full windows around the runs that other documents share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            hashes, bounds = W.word_hashes(*W.text_bytes(batch.column("text")))
            at, rows = W.inside(bounds, window)
            if len(at):
                shared = _within(_smallest_runs(hashes, window)[at], rows, *_listed(batch, "runs"))
                found = W.window_hashes(hashes, window)[at[shared]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[rows[shared]])], ["window", "doc_id"])
    return run


def _cut(window: int):
    """Remove the words that listed windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            data, offsets = W.text_bytes(batch.column("text"))
            hashes, bounds = W.word_hashes(data, offsets)
            at, rows = W.inside(bounds, window)
            covered = np.zeros(len(hashes) + 1, np.int64)
            if len(at):
                copies = batch.column("copy").to_numpy(zero_copy_only=False)
                known = at[copies[rows] | _within(W.window_hashes(hashes, window)[at], rows, *_listed(batch, "windows"))]
                np.add.at(covered, known, 1)
                np.add.at(covered, known + window, -1)
            gone = np.cumsum(covered)[:-1] > 0
            texts, removed = [], []
            for i in range(batch.num_rows):
                mask = gone[bounds[i]:bounds[i + 1]]
                words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                removed.append(int(mask.sum()))
                if removed[-1]:
                    words = [words[j] for j in np.flatnonzero(~mask)]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that a document with a smaller id holds too.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, rows without
    a ``doc_id`` are left out, and a repeated row gets the same answer each time.  All windows are judged on the input, so the first document keeps a
    passage and all later ones lose it.  Returns one row per document:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined
    by single spaces.  A null text has no words; texts shorter than the window
    keep all words.  Windows are told apart by 64-bit hashes.
    """
    texts = W.texts_of(docs)
    # A copy of a whole earlier text loses every window; only first copies are searched.
    digests = materialize(texts.mapInArrow(_digests, "doc_id long, low long, high long"), "digests")
    firsts = digests.groupBy("low", "high").agg(F.min("doc_id").alias("doc_id"))
    copies = digests.join(firsts.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.lit(True).alias("copy")).distinct()
    searched = texts.join(firsts.select("doc_id"), "doc_id", "left_semi")
    runs = searched.mapInArrow(_runs(window), "run long, doc_id long")
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
    listed = runs.join(shared, "run").groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    windows = searched.join(listed, "doc_id").mapInArrow(_windows(window), "window long, doc_id long")
    first_holders = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"))
    repeated = (windows.join(first_holders, "window").where("doc_id > first_id")
                .groupBy("doc_id").agg(F.collect_list("window").alias("windows")))
    return (texts.join(repeated, "doc_id", "left").join(copies, "doc_id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
            .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, text string"))
