"""The best matches of query vectors among all vectors, by exact inner product.

Every query is compared with every item, a term (vector component) at a time:
a term's posting list holds the items that have it and their weights, and each
query adds its own weight times these to a dense array of scores, one per item
of a block.  The block's best are selected from that array, and Spark merges the
blocks.  Items stay where they are read.  Queries are written once to the shared
folder and read by each task in pieces, so neither side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismic_lake.llm.files import open_file
from seismic_lake.sources.tables import materialize, spread

_ITEMS = 1 << 16  # scored together: one score array then fits the CPU cache
_QUERIES = 1 << 10  # read together
_FOUND = "query_id long, item_id long, score long"


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the rows, and row, term and weight of every component that is not zero."""
    vectors = batch.column(1)
    lengths = np.diff(vectors.offsets.to_numpy())
    weights = vectors.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    there = weights != 0
    return batch.column(0).to_numpy(), rows[there], terms[there], weights[there]


def _postings(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int) -> dict[int, tuple]:
    """Per term, the rows that have it and their weights; a term that all have needs no row numbers."""
    order = np.argsort(terms, kind="stable")
    found, firsts = np.unique(terms[order], return_index=True)
    bounds = [*firsts, len(order)]
    lists = {}
    for t, a, b in zip(found, bounds, bounds[1:]):
        lists[int(t)] = (slice(None) if b - a == n else rows[order[a:b]], weights[order[a:b]])
    return lists


def _score_type(rows: np.ndarray, weights: np.ndarray, largest: float) -> type:
    """The narrowest integers that hold every score of items with queries whose weights reach ``largest``."""
    reach = largest * float(np.bincount(rows, np.abs(weights.astype(float))).max(initial=0))
    if reach >= 2.0 ** 63:
        raise OverflowError("inner products pass 64 bits")
    return np.int32 if reach < 2.0 ** 31 else np.int64


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best items but ``own``; equal scores go to the smaller id."""
    spare = k + 1  # the query's own row may be among them
    at = np.arange(len(ids)) if len(ids) <= spare else np.flatnonzero(scores >= np.partition(scores, len(ids) - spare)[len(ids) - spare])
    at = at[ids[at] != own]
    if len(at) < k and len(ids) > spare:  # the own id stands in several rows
        at = np.flatnonzero(ids != own)
    at = at[np.lexsort((ids[at], -scores[at].astype(np.int64)))[:k]]
    return ids[at], scores[at]


def _match_block(items: pa.RecordBatch, files: list[str], k: int) -> Iterator[pa.RecordBatch]:
    ids, rows, terms, weights = _columns(items)
    postings = _postings(rows, terms, weights, len(ids))
    for path in files:
        with open_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(_QUERIES):
                names, q_rows, q_terms, q_weights = _columns(batch)
                kind = _score_type(rows, weights, float(np.abs(q_weights.astype(float)).max(initial=0)))
                lists = {t: (at, w.astype(kind)) for t, (at, w) in postings.items()}
                bounds, q_weights = np.searchsorted(q_rows, np.arange(len(names) + 1)), q_weights.astype(kind)
                found = []
                for q, name in enumerate(names):
                    scores = np.zeros(len(ids), kind)
                    for i in range(bounds[q], bounds[q + 1]):
                        if (posting := lists.get(int(q_terms[i]))) is not None:
                            scores[posting[0]] += q_weights[i] * posting[1]
                    found.append(_best(scores, ids, name, k))
                sizes = [len(best) for best, _ in found]
                if sum(sizes):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(names, sizes)), pa.array(np.concatenate([best for best, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64))], ["query_id", "item_id", "score"])


def top_matches(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the highest inner product for each query: ``query_id``, ``rank`` from 1, ``item_id``, ``score``.

    Both tables have ``id`` (long) and ``vector`` (array of long); other columns
    are left behind.  An item with the query's own id is no match of it.  Equal
    scores go to the smaller id.  Missing components, as in shorter or empty
    vectors, count as zero.  Rows with a null id, a null vector or a null in it
    take no part.  An item that stands in several rows can take several ranks;
    rows of one query id are matched together.  Scores must fit in 64 bits.
    """
    def usable(rows: DataFrame) -> DataFrame:
        whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        return rows.where(whole).select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))

    files = materialize(usable(queries), "queries").inputFiles()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= _ITEMS:
                yield from _match_block(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], files, k)
                waiting, n = [], 0
        if n:
            yield from _match_block(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], files, k)

    found = spread(usable(items), "id").mapInArrow(match, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "item_id", "score")
