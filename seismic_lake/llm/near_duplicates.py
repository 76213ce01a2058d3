"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct shingle set gets one signature.  A tree of the forest is one
sorted order of the signatures, each order starting at other signature
values.  Neighbours in an order share the longest prefixes, so the depth at
which documents meet adapts by itself: where signatures are dense, neighbours
agree on many values; where they are sparse, on the required few.  Neighbours
become candidates, and links are confirmed on the full shingle sets.

A first pass over few orders joins most copies of large groups.  Documents that
share the required values in an order form a run.  In the full forest, short
runs are compared by sketches.  Documents of longer runs that are not yet
connected lie in a dense region: their sets are sent once per order instead of
once per pair, and each stretch of the order is searched where it stands.  Such a
stretch holds whole runs while they fit, and otherwise neighbours that share more
values, so memory stays bounded however many documents look alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.llm import words as W
from seismic_lake.operators.graph import connected_components
from seismic_lake.sources.tables import materialize

_VALUES = 96  # signature values; the estimate's standard error at 0.75 is 0.044
_TREES = 20
_FIRST_TREES = 3  # orders of the first pass: three random paths through a group of copies leave it in few parts
_PREFIX = 3  # values close neighbours must share in one order: 0.75 is missed by all 20 in 1 case of 50,000
_DEPTH = 7  # values an order sorts by
_SHORT = 6  # documents of a run that are compared by sketches alone
_DENSE_TREES = 13  # orders in which dense regions are searched
_DENSE_PREFIX = 2  # values a dense run shares: 0.75 is missed by all 13 in 1 case of 50,000
_STRETCH = 2 << 20  # bytes of shingle sets searched at once
_MARGIN = 0.2  # neighbours whose estimate lies this far under the threshold are no candidates: 1 link at 0.75 of 100,000


def _shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, and the rows' bounds."""
    data, offsets = W.text_bytes(batch.column("text"))
    hashes, bounds = W.word_hashes(data, offsets, lower=True)
    at, rows = W.inside(bounds, size)
    found = W.window_hashes(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    # A text of fewer words is one shingle: its whole word sequence.
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [W.window_hashes(hashes[bounds[i]:bounds[i + 1]], int(counts[i]))[0] for i in short]
    found = np.concatenate([found, np.array(whole, np.uint64)])
    rows = np.concatenate([rows, short])
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    found, rows = found[first], rows[first]
    return found, np.searchsorted(rows, np.arange(batch.num_rows + 1))


def _signatures(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, one row of 32-bit values per set; an empty set has zeros."""
    factors = np.random.default_rng(6).integers(1, 1 << 62, _VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, _VALUES), ">u4")
    # Few sets at a time, so that the products stay in the CPU cache.
    for part in np.array_split(full, max(1, len(found) >> 15)):
        if len(part):
            lo, hi = bounds[part[0]], bounds[part[-1] + 1]
            for i, factor in enumerate(factors):
                out[part, i] = np.minimum.reduceat(found[lo:hi] * factor, bounds[part] - lo) >> np.uint64(32)
    return out


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text", 2 << 20):
            found, bounds = _shingle_sets(batch, size)
            signatures = _signatures(found, bounds)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (W.mix(found.copy()), W.mix(found ^ np.uint64(77)))]
            low, high = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(low), pa.array(high),
                 pa.array([s.tobytes() for s in signatures], pa.binary())],
                ["doc_id", "n_shingles", "low", "high", "signature"])
    return run


def _sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per document the size of its set (4 bytes) and the last four bits of every signature value."""
    low = (values & 15).astype(np.uint8)
    return np.hstack([sizes.astype("<u4").view(np.uint8).reshape(-1, 4), low[:, ::2] | low[:, 1::2] << 4])


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two documents' sizes and sketches allow an overlap of ``percent``."""
    sizes = [np.ascontiguousarray(x[:, :4]).view("<u4")[:, 0].astype(np.int64) for x in (a, b)]
    other = a[:, 4:] ^ b[:, 4:]
    same = ((other & 15) == 0).sum(1) + (other < 16).sum(1)
    # Other values agree in four bits by chance in one case of 16.
    least = percent / 100 + (1 - percent / 100) / 16 - _MARGIN
    return (same >= least * _VALUES) & (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes))


def _tree_rows(trees: int):
    """One row per document and order: the order's number, then the values it sorts by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u4").reshape(n, _VALUES)
            sketches = pa.array([x.tobytes() for x in _sketches(values, batch.column("n_shingles").to_numpy())], pa.binary())
            for tree in range(trees):
                label = np.empty((n, _DEPTH + 1), ">u4")
                label[:, 0] = tree
                label[:, 1:] = values[:, (np.arange(_DEPTH) + tree * _PREFIX) % _VALUES]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in label], pa.binary()), batch.column("doc_id"), batch.column("component"), sketches],
                    ["label", "doc_id", "component", "sketch"])
    return run


def _run_bounds(rows: pa.RecordBatch, prefix: int) -> np.ndarray:
    """The n + 1 bounds of the runs of sorted rows that share an order and its first ``prefix`` values."""
    keys = np.frombuffer(b"".join(rows.column("label").to_pylist()), ">u4").reshape(rows.num_rows, -1)[:, :prefix + 1]
    return np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)]])


def _neighbours(reach: int, longest: int | None, percent: int):
    """Pairs up to ``reach`` places apart in one run that are not connected and may overlap enough.

    Runs of more than ``longest`` documents that are not all connected give no
    pairs: each of their documents is paired with itself, which marks it as dense.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            bounds = _run_bounds(rows, _PREFIX)
            sizes = np.diff(bounds)
            ids, groups = rows.column("doc_id").to_numpy(), rows.column("component").to_numpy()
            apart = np.minimum.reduceat(groups, bounds[:-1]) != np.maximum.reduceat(groups, bounds[:-1])
            if longest is not None:
                dense = np.repeat(apart & (sizes > longest), sizes)
                yield _pair_rows(ids[dense], ids[dense])
                apart &= sizes <= longest
            after = np.repeat(bounds[1:], sizes) - np.arange(len(ids))  # places up to the end of the run
            at = np.flatnonzero(np.repeat(apart, sizes))
            if not len(at):
                continue
            sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            for step in range(1, reach + 1):
                at = at[after[at] > step]
                new = at[groups[at] != groups[at + step]]
                new = new[_alike(sketches[new], sketches[new + step], percent)]
                yield _pair_rows(ids[new], ids[new + step])
    return run


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Dense runs one by one; a run with more than ``_STRETCH`` bytes of sets comes in several parts."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in W.slices(batches, "shingles", _STRETCH):
        bounds = _run_bounds(batch, _DENSE_PREFIX)
        for i, j in zip(bounds, bounds[1:]):
            part = batch.slice(i, j - i)
            key = part.column("label")[0].as_py()[:4 * (_DENSE_PREFIX + 1)]
            more = int(W.text_bytes(part.column("shingles"))[1][-1])
            if held and (key != last or size + more > _STRETCH):
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size, last = size + more, key
    if held:
        yield pa.Table.from_batches(held)


def _links_within(sets: np.ndarray, bounds: np.ndarray, groups: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect documents of different groups, as few as connect them all.

    One document at a time is compared with all others by array arithmetic.
    Those of the largest group need no turn: the others meet them in theirs.
    """
    names, groups, counts = np.unique(groups, return_inverse=True, return_counts=True)
    main = int(np.argmax(counts))
    _, shingles, copies = np.unique(sets, return_inverse=True, return_counts=True)
    sizes = np.diff(bounds)
    shared = copies[shingles] > 1  # a shingle of one document alone is in no overlap
    bounds = np.concatenate([[0], np.cumsum(shared)])[bounds]
    shingles, own = shingles[shared], np.zeros(len(copies), np.int32)
    for x in np.flatnonzero(groups != main):
        if groups[x] == main:
            continue
        mine = shingles[bounds[x]:bounds[x + 1]]
        own[mine] = 1
        both = np.concatenate([[0], np.cumsum(own[shingles])])[bounds]
        both = both[1:] - both[:-1]
        own[mine] = 0
        linked = np.flatnonzero((both > 0) & (100 * both >= percent * (sizes + sizes[x] - both)) & (groups != groups[x]))
        for group, first in zip(*np.unique(groups[linked], return_index=True)):
            yield int(x), int(linked[first])
            if group == main:
                groups[groups == groups[x]] = main
            else:
                groups[groups == group] = groups[x]


def _dense_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _stretches(batches):
            ids, groups = rows.column("doc_id").to_numpy(), rows.column("component").to_numpy()
            if groups.min() == groups.max():
                continue
            data, offsets = W.text_bytes(rows.column("shingles").combine_chunks())
            found = np.array(list(_links_within(data.view("<u4"), offsets // 4, groups, percent)), int).reshape(-1, 2)
            yield _pair_rows(ids[found[:, 0]], ids[found[:, 1]])
    return run


def _pair_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["u", "v"])


def _set_rows(size: int, short: bool = False):
    """Each document's shingles as sorted 64-bit hashes, or only the upper half of each if ``short``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text", 2 << 20):
            found, bounds = _shingle_sets(batch, size)
            if short:
                found = (found >> np.uint64(32)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([found[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())],
                ["doc_id", "shingles"])
    return run


def _confirmed(percent: int):
    """Pairs whose full sets have ``100 * intersection >= percent * union``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "a", 32 << 20):
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links(texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs that the full shingle sets confirm."""
    ids = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    sets = materialize(texts.join(ids, "doc_id").mapInArrow(_set_rows(shingle_words), "doc_id long, shingles binary"), "sets")
    return materialize(
        pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u")
        .join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v")
        .select("u", "v", "a", "b").mapInArrow(_confirmed(percent), "u long, v long"), "links")


def _orders(docs: DataFrame, components: DataFrame | None, trees: int) -> DataFrame:
    """Documents with signatures as rows of ``trees`` orders, with the component that each is known to belong to."""
    if components is None:
        named = docs.withColumn("component", F.col("doc_id"))
    else:
        named = (docs.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                 .withColumn("component", F.coalesce("component", "doc_id")))
    return (named.select("doc_id", "component", "n_shingles", "signature")
            .mapInArrow(_tree_rows(trees), "label binary, doc_id long, component long, sketch binary"))


def _dense_pairs(texts: DataFrame, docs: DataFrame, dense: DataFrame, components: DataFrame | None, shingle_words: int, percent: int) -> DataFrame:
    """Pairs that connect the documents of dense regions, found on their sets; ``dense`` has the documents' ids."""
    rows = materialize(_orders(docs.join(dense, "doc_id"), components, _DENSE_TREES).select(
        "label", "doc_id", "component", F.substring("label", 1, 4 * (_DENSE_PREFIX + 1)).alias("run")), "dense_rows")
    apart = rows.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    sets = materialize(texts.join(dense, "doc_id").dropDuplicates(["doc_id"])
                       .mapInArrow(_set_rows(shingle_words, short=True), "doc_id long, shingles binary"), "dense_sets")
    return (rows.join(apart, "run", "left_semi").drop("run").join(sets, "doc_id")
            .repartitionByRange("label", "doc_id").sortWithinPartitions("label", "doc_id")
            .select("label", "doc_id", "component", "shingles").mapInArrow(_dense_links(percent), "u long, v long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` of their union or more.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, rows without
    a ``doc_id`` are left out, and a repeated row gets the same answer each time.  Words are compared with A-Z as a-z.  Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether the document is that one).  A text of fewer
    words than a shingle has its whole word sequence as the only shingle.  A
    null or wordless text has no shingles and stays alone.  An empty table gives
    an empty result.
    """
    texts = W.texts_of(docs)
    described = materialize(texts.mapInArrow(
        _describe(shingle_words), "doc_id long, n_shingles long, low long, high long, signature binary"), "signatures")
    # Equal sets need no search: the smallest id stands for all of them.
    same = described.where("n_shingles > 0").groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    members = materialize(described.select("doc_id", "n_shingles", "low", "high").join(same, ["low", "high", "n_shingles"], "left")
                          .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "members")
    firsts = materialize(members.where("doc_id = first_id and n_shingles > 0").select("doc_id")
                         .join(described.select("doc_id", "n_shingles", "signature"), "doc_id")
                         .dropDuplicates(["doc_id"]), "distinct")
    components = None
    for trees, reach, longest in ((_FIRST_TREES, 1, None), (_TREES, _SHORT - 1, _SHORT)):
        near_by = materialize(_orders(firsts, components, trees).repartitionByRange("label", "doc_id").sortWithinPartitions("label", "doc_id")
                              .mapInArrow(_neighbours(reach, longest, percent), "u long, v long").distinct(), "neighbours")
        pairs = near_by.where("u < v")
        dense = near_by.where("u = v").select(F.col("u").alias("doc_id"))
        if not dense.isEmpty():
            found = _dense_pairs(texts, firsts, dense, components, shingle_words, percent)
            pairs = materialize(pairs.union(found).distinct(), "pairs")
        links = _links(texts, pairs, shingle_words, percent)
        if not links.isEmpty():
            if components is not None:
                links = links.union(components.select("node", "component"))
            components = materialize(connected_components(links), "components")
    if components is None:
        grouped = members.withColumn("component_id", F.col("first_id"))
    else:
        grouped = (members.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
                   .withColumn("component_id", F.coalesce("component", "first_id")))
    return grouped.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
