"""Exact duplicates through an extendible-hash index of normalised texts.

Every text has a 64-bit key.  The index directory starts as one bucket and
doubles where a bucket is overfull, so each bucket holds a range of keys of
bounded size.  One task owns each bucket: it reads its entries in key order,
chains texts whose keys collide and compares them byte by byte.

Copies that meet in one task are folded together before the shuffle, so even a
text that a third of all documents share reaches its bucket as few entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.llm import words as W
from seismic_lake.sources.tables import materialize

_BITS = 16  # most leading key bits the directory looks at: it never has more than 65,536 entries
_SPACES = b" \t\n\v\f\r"


def _normalised(text: bytes) -> bytes:
    """``text`` with each run of white space replaced by one space."""
    if not text:
        return text
    middle = b" ".join(text.split())
    before = b" " if text[0] in _SPACES else b""
    return before + middle + (b" " if middle and text[-1] in _SPACES else b"")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; the first of equal texts in a batch carries the text and their count."""
    for batch in W.slices(batches, "text"):
        ids = batch.column("doc_id").to_pylist()
        texts = [_normalised(x or b"") for x in batch.column("text").cast(pa.large_binary()).to_pylist()]
        first: dict[bytes, int] = {}
        count: dict[bytes, int] = {}
        for i, text in zip(ids, texts):
            first[text] = min(i, first.get(text, i))
            count[text] = count.get(text, 0) + 1
        digests = {text: hashlib.sha256(text).digest() for text in first}
        # A repeated row may have the first id as well; only one row brings the text and its count.
        at = {text: k for k, (i, text) in reversed(list(enumerate(zip(ids, texts)))) if first[text] == i}
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([first[t] for t in texts]), pa.array([digests[t].hex() for t in texts]),
             pa.array([int.from_bytes(digests[t][:8], "big", signed=True) for t in texts]),
             pa.array([count[t] if at[t] == k else None for k, t in enumerate(texts)], pa.int64()),
             pa.array([t if at[t] == k else None for k, t in enumerate(texts)], pa.binary())],
            ["doc_id", "entry_id", "text_sha256", "key", "copies", "text"])


def directory(sizes: dict[int, int], capacity: int, bits: int = _BITS) -> list[int]:
    """Bucket number of every key prefix of ``bits`` bits.

    ``sizes`` has the bytes held under each prefix.  A bucket over ``capacity``
    is split by its next key bit, until it fits or the prefix ends.
    """
    sums = [0]
    for prefix in range(1 << bits):
        sums.append(sums[-1] + sizes.get(prefix, 0))
    numbers: list[int] = []
    waiting, buckets = [(0, 1 << bits)], 0
    while waiting:
        first, last = waiting.pop()
        if sums[last] - sums[first] > capacity and last - first > 1:
            middle = (first + last) // 2
            waiting += [(middle, last), (first, middle)]
        else:
            numbers += [buckets] * (last - first)
            buckets += 1
    return numbers


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare a bucket's entries, which come by key and id; the first of equal texts is kept."""
    current, chain = None, {}
    for batch in batches:
        kept = []
        for key, entry, text in zip(*(batch.column(c).to_pylist() for c in ("key", "entry_id", "text"))):
            if key != current:
                current, chain = key, {}
            kept.append(chain.setdefault(text, entry))
        yield pa.RecordBatch.from_arrays(
            [batch.column("entry_id"), pa.array(kept, pa.int64()), batch.column("copies")], ["entry_id", "keep_id", "copies"])


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Group documents whose texts are identical up to runs of white space.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, rows without
    a ``doc_id`` are left out, and a null text counts as empty.  Returns one row per document:
    ``doc_id``, ``keep_id`` (the smallest id with that text), ``group_size`` (rows
    with that text; a repeated row counts and is answered each time), ``kept`` and ``text_sha256`` of the normalised text.  ``bucket_bytes`` bounds
    the text one task compares, except for a single key's entries.
    """
    spark = docs.sparkSession
    entries = materialize(W.texts_of(docs).mapInArrow(
        _entries, "doc_id long, entry_id long, text_sha256 string, key long, copies long, text binary"), "entries")
    prefix = F.shiftrightunsigned("key", 64 - _BITS).cast("int").alias("prefix")
    firsts = entries.where("copies is not null")
    sizes = firsts.groupBy(prefix).agg(F.sum(F.octet_length("text") + 64).alias("size"))
    numbers = directory({r.prefix: r.size for r in sizes.collect()}, bucket_bytes)
    buckets = spark.createDataFrame(list(enumerate(numbers)), "prefix int, bucket int")
    index = materialize(
        firsts.select("key", "entry_id", "copies", "text", prefix).join(F.broadcast(buckets), "prefix")
        .repartitionById(numbers[-1] + 1, F.col("bucket")).sortWithinPartitions("key", "entry_id")
        .select("key", "entry_id", "copies", "text").mapInArrow(_owned, "entry_id long, keep_id long, copies long"), "index")
    # An id that comes twice may have brought its entry twice.
    owners = index.groupBy("entry_id").agg(F.min("keep_id").alias("keep_id"))
    sizes = index.groupBy("keep_id").agg(F.sum("copies").alias("group_size"))
    return (entries.select("doc_id", "entry_id", "text_sha256")
            .join(owners.join(sizes, "keep_id"), "entry_id")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))
