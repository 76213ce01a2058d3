"""Token ids of whole corpora in binary shards.

A shard holds consecutive documents in id order::

    magic, number of documents, ids and blocks   4 unsigned 64-bit numbers
    document ids                                 signed 64-bit numbers
    ids per document                             unsigned 64-bit numbers
    block offsets, in words, and the end         unsigned 64-bit numbers
    blocks of packed ids                         see ``packing``

All numbers are little-endian, and a reader can decode any block by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismic_lake.llm import words as W
from seismic_lake.llm.files import open_file, write_file
from seismic_lake.llm.packing import BLOCK, pack, unpack
from seismic_lake.sources.tables import materialize, run_dir

_MAGIC = 0x3153424B4F544C53
_SHARD_IDS = 1 << 21  # ids after which a shard is closed; one longer document stays whole
_KNOWN_WORDS = 1 << 20  # words whose ids a worker remembers
_SLICE_BYTES = 4 << 20  # text whose new words are encoded together
_MARK = "\x7f"  # a control character that stands between words encoded together
_TOGETHER = 1000


def _word_ids(tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """The ids of each word, as little-endian 32-bit numbers.

    Words are encoded together as one text, which costs a third of encoding them
    one by one.  Where the mark's id doesn't tell them apart, they go one by one.
    """
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids
    for i in range(0, len(words), _TOGETHER):
        part = [w.decode("utf-8", "replace") for w in words[i:i + _TOGETHER]]
        # A batch of one text runs in this thread and leaves out the offsets.
        ids = np.array(tokenizer.encode_batch_fast([f" {_MARK} ".join(part)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(cuts) == len(part) - 1 and not any(_MARK in w for w in part):
            data, ends = ids.tobytes(), [4 * int(x) for x in cuts] + [4 * len(ids)]
            yield from (data[a:b] for a, b in zip([0, *(x + 4 for x in ends[:-1])], ends))
        else:
            for word in part:
                yield np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int):
    """A function from texts' bytes to their ids with the end id, as little-endian 32-bit numbers.

    The vocabulary never joins text across white space, so each distinct word
    is encoded once and remembered, also for the worker's later tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[bytes, bytes] = {}
    end = np.array([end_id], "<u4").tobytes()

    def encode(texts: list[bytes]) -> Iterator[bytes]:
        split = [text.split() for text in texts]
        words = set().union(*split)
        new = list(words - known.keys())
        if len(known) + len(new) > _KNOWN_WORDS:
            # Frequent words are in nearly every slice of the input, so those at hand are the ones to keep.
            for word in known.keys() - words:
                del known[word]
        known.update(zip(new, _word_ids(tokenizer, new)))
        return (b"".join(map(known.__getitem__, text)) + end for text in split)

    return encode


def _shard(doc_ids: list[int], texts: list[bytes]) -> list[bytes]:
    """A shard's bytes from documents' ids."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)])
    head = np.array([_MAGIC, len(doc_ids), len(ids), len(blocks)], "<u8")
    return [x.tobytes() for x in (head, np.array(doc_ids, "<i8"), np.array([len(t) // 4 for t in texts], "<u8"),
                                  offsets.astype("<u8"), *(b.astype("<u8") for b in blocks))]


def read_shard(path: str) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Document ids, ids per document and the id blocks of a shard; blocks are read as they are asked for."""
    file = open_file(path)
    magic, n_docs, _, n_blocks = (int(x) for x in np.frombuffer(file.read(32), "<u8"))
    if magic != _MAGIC:
        raise ValueError(f"not a token shard: {path}")
    doc_ids = np.frombuffer(file.read(8 * n_docs), "<i8")
    lengths = np.frombuffer(file.read(8 * n_docs), "<u8").astype(np.int64)
    offsets = np.frombuffer(file.read(8 * (n_blocks + 1)), "<u8").astype(np.int64)

    def blocks() -> Iterator[np.ndarray]:
        with file:
            for size in np.diff(offsets):
                yield unpack(np.frombuffer(file.read(8 * int(size)), "<u8")).astype("<u4")

    return doc_ids, lengths, blocks()


def _write(folder: str, tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        doc_ids, texts, size = [], [], 0

        def close() -> pa.RecordBatch:
            path = write_file(folder, ".tokens", _shard(doc_ids, texts))
            return pa.RecordBatch.from_pylist([{"path": path, "first_id": doc_ids[0], "n_docs": len(doc_ids), "n_ids": size}])

        for batch in W.slices(batches, "text", _SLICE_BYTES):
            encode = encode or _encoder(tokenizer_json, end_id)
            whole = [text or b"" for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(whole)):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(texts[-1]) // 4
                if size >= _SHARD_IDS:
                    yield close()
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield close()
    return run


def write_token_shards(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids to shards in ascending document order.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, rows
    without a ``doc_id`` are left out, and repeated ids follow each other.
    ``tokenizer_json`` is the content of a tokenizer file whose vocabulary never
    joins text across white space.  ``end_id`` is appended to every document; a
    null text has it alone.  ``folder`` must be one that all executors share;
    without it, a new one is made under the session's checkpoint folder.

    Returns the list of shards: ``path``, ``first_id``, ``n_docs``, ``n_ids``,
    ``shard`` (number in document order) and ``start`` (ids before the shard).
    """
    folder = folder or run_dir(docs.sparkSession, "tokens")
    shards = materialize(
        W.texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_write(folder, tokenizer_json, end_id), "path string, first_id long, n_docs long, n_ids long"), "shards")
    # One row per shard of about two million ids.
    order = Window.orderBy("first_id", "path")
    return materialize(shards.withColumn("shard", F.row_number().over(order) - 1)
                       .withColumn("start", F.sum("n_ids").over(order) - F.col("n_ids")), "shards")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            doc_ids, lengths, blocks = read_shard(shard["path"])
            sums, ends = np.zeros(len(doc_ids), np.int64), np.cumsum(lengths)
            at = doc = 0
            for block in blocks:
                first = at
                at += len(block)
                while doc < len(ends) and first < at:
                    last = min(int(ends[doc]), at)
                    sums[doc] = zlib.crc32(block[first - at + len(block):last - at + len(block)].tobytes(), int(sums[doc]))
                    first = last
                    doc += last == ends[doc]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids), pa.array(shard["start"] + ends - lengths), pa.array(lengths), pa.array(sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_shard_documents(shards: DataFrame) -> DataFrame:
    """Read shards back: each document's place, number of ids and their CRC-32 as 32-bit little-endian numbers."""
    n = max(1, shards.count())
    return (shards.repartitionById(n, F.col("shard").cast("int"))
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
