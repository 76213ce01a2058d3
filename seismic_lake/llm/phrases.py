"""Phrases whose words stand together more often than chance.

Texts are coded in slices: a slice's distinct words meet their counts over all
texts in a join, and words that are frequent enough get ids by falling
frequency.  Pairs of ids address cells of a square table.  The table is cut into
tiles: where a slice has many pairs, in the corner of the frequent words, a tile
is counted as a dense array; the pairs of all other tiles are sorted and counted
as coordinates.  Frequent pairs then get ids by frequency themselves and pair up
with the next word, and so on to the longest phrases.  No task needs the whole
vocabulary.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismic_lake.llm.words import slices
from seismic_lake.sources.tables import materialize

_PART = 1 << 20  # bytes of text split together; a longer text stays whole
_SLICE = 1 << 19  # words coded together
_WAITING = 6 * _SLICE  # words of all languages that a task collects
_WORD_BITS, _PHRASE_BITS = 29, 34  # of a pair's 63: half a billion frequent words, 17 billion frequent phrases
_SIDE = 9  # a tile has 2**_SIDE ids on either side
_DENSE = 1 << 14  # pairs in a tile from which an array is cheaper than sorting
#: A-Z to a-z, tabs to spaces, and what ends a piece to line feeds.
_CLEAN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\v\f\r", string.ascii_lowercase.encode() + b" " + b"\n" * 9)


def _split(texts: pa.Array) -> pa.DictionaryArray:
    """All words of some texts, coded by a list of the distinct ones; line feeds stand between pieces and come first."""
    data = b"\n".join(text or b"" for text in texts.cast(pa.large_binary()).to_pylist())
    data = b"\n " + data.translate(_CLEAN).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").values
    return words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()


def _code_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of one language's texts, its words as places in its vocabulary, with -1 between pieces."""
    waiting = defaultdict(list)
    size = lambda parts: sum(len(part) for part in parts)

    def flush(lang: str) -> pa.RecordBatch:
        coded = pa.chunked_array(waiting.pop(lang)).unify_dictionaries()
        # The line feed has place 0 in the list, and the words have those after it.
        codes = np.concatenate([part.indices.to_numpy() for part in coded.chunks]).astype(np.int32) - np.int32(1)
        words = coded.chunk(0).dictionary.slice(1)
        counts = np.bincount(codes[codes >= 0], minlength=len(words))
        ends = pa.array([0, len(words)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([lang]), pa.array([codes.tobytes()], pa.binary()), pa.array([int(counts.sum())]),
            pa.ListArray.from_arrays(ends, words.cast(pa.string())), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
            ["lang", "words", "n_words", "vocabulary", "counts"])

    for batch in slices(batches, "text", _PART):
        langs = batch.column("lang").dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            waiting[lang].append(_split(batch.column("text").filter(pc.equal(langs.indices, i))))
            if size(waiting[lang]) >= _SLICE:
                yield flush(lang)
        if sum(map(size, waiting.values())) >= _WAITING:
            for lang in list(waiting):
                yield flush(lang)
        pa.default_memory_pool().release_unused()
    for lang in list(waiting):
        yield flush(lang)


def _frequent(entries: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Entries of slices whose ``keys`` reach ``least`` over all slices, with that ``total``."""
    total = F.sum("count").over(Window.partitionBy(*keys))
    return materialize(entries.withColumn("total", total).where(F.col("total") >= least), "frequent")


def _by_frequency(units: DataFrame, bits: int) -> DataFrame:
    """``units`` with ids from 0 in order of falling ``total``.

    Ranges of the order are numbered in parallel, each from where the one
    before it ends.
    """
    order = [F.desc("total"), *[c for c in units.columns if c != "total"]]
    placed = units.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias("place"))
    placed = materialize(placed.withColumn("range", F.shiftright("place", 33)), "numbered")
    starts, n = [], 0
    for r in sorted(placed.groupBy("range").count().collect()):
        starts.append((r["range"], n - (r["range"] << 33)))
        n += r["count"]
    if n >= 1 << bits:
        raise OverflowError(f"more than {1 << bits} frequent phrases of one length")
    starts = units.sparkSession.createDataFrame(starts, "range long, shift long")
    return placed.join(F.broadcast(starts), "range").withColumn("id", F.col("place") + F.col("shift")).drop("range", "place", "shift")


def _renumber_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace places in a slice's vocabulary by ids; words without one get -1."""
    for batch in batches:
        for row in range(batch.num_rows):
            codes = np.frombuffer(batch.column("words")[row].as_buffer(), np.int32)
            found = batch.column("found")[row].values
            ids = np.full(int(codes.max(initial=0)) + 2, -1, np.int32)  # the last one is for breaks
            ids[found.field("key").to_numpy()] = found.field("id").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("slice").slice(row, 1), pa.array([ids[codes].tobytes()], pa.binary())], ["slice", "words"])


def _pairs(phrases: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a frequent phrase of ``size`` words is followed by another that starts a word later, and the pair's key."""
    n = max(len(words) - size, 0)
    starts = np.flatnonzero((phrases[:n] >= 0) & (phrases[1:n + 1] >= 0))
    return starts, phrases[starts].astype(np.int64) << _WORD_BITS | words[starts + size]


def _count_tiles(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pair keys and their counts, tile by tile."""
    mask, side = (1 << _SIDE) - 1, _SIDE
    tiles = (keys >> (_WORD_BITS + side)) << (_WORD_BITS - side) | (keys & ((1 << _WORD_BITS) - 1)) >> side
    order = np.argsort(tiles, kind="stable")
    firsts = np.flatnonzero(np.diff(tiles[order], prepend=-1))
    sizes = np.diff(firsts, append=len(keys))
    found, counts, sparse = [], [], np.ones(len(keys), bool)
    for first, size in zip(firsts[sizes >= _DENSE], sizes[sizes >= _DENSE]):
        sparse[first:first + size] = False
        tile = keys[order[first:first + size]]
        cells = np.bincount((tile >> _WORD_BITS & mask) << side | tile & mask, minlength=1 << 2 * side)
        there = np.flatnonzero(cells)
        corner = tile[0] & ~(mask << _WORD_BITS | mask)
        found.append(corner | (there >> side) << _WORD_BITS | there & mask)
        counts.append(cells[there])
    rest = np.unique(keys[order[sparse]], return_counts=True)
    return np.concatenate([*found, rest[0]]), np.concatenate([*counts, rest[1]])


def _rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each coded slice as a batch of its own, with its words and the phrases of ``size`` words that start at them."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            words = np.frombuffer(row.column("words")[0].as_buffer(), np.int32)
            yield row, words, words if size == 1 else np.frombuffer(row.column("phrases")[0].as_buffer(), np.int64)


def _count_pairs(coded: DataFrame, size: int, before=iter) -> DataFrame:
    """Per slice, each frequent phrase of ``size`` words with the word after it: ``key`` and ``count``.

    ``before`` prepares the batches in the same Python worker.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, phrases in _rows(before(batches), size):
            keys, counts = _count_tiles(_pairs(phrases, words, size)[1])
            for i in range(0, len(keys), 1 << 16):
                part = slice(i, i + (1 << 16))
                own = np.full(len(keys[part]), row.column("slice")[0].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(keys[part]), pa.array(counts[part])], ["slice", "key", "count"])

    return coded.mapInArrow(count, "slice long, key long, count long")


def _renumber_phrases(size: int):
    """A step that gives each word of a slice the id of the frequent phrase of ``size`` + 1 words that starts there, or -1."""
    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, phrases in _rows(batches, size):
            found = row.column("found").flatten()
            keys, ids = found.field("key").to_numpy(), found.field("id").to_numpy()
            order = np.argsort(keys)
            starts, own = _pairs(phrases, words, size)
            at = order[np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)]
            longer = np.full(len(words), -1, np.int64)
            longer[starts] = np.where(keys[at] == own, ids[at], -1)
            yield pa.RecordBatch.from_arrays([row.column("slice"), row.column("words"), pa.array([longer.tobytes()], pa.binary())],
                                             ["slice", "words", "phrases"])

    return renumber


def _met(coded: DataFrame, entries: DataFrame) -> DataFrame:
    """Coded slices with the ``key`` and ``id`` of all their entries; slices without any are left out."""
    return coded.join(entries.groupBy("slice").agg(F.collect_list(F.struct("key", "id")).alias("found")), "slice")


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's words.

    The first table has ``lang``, ``size``, ``phrase`` (lower-case words joined by
    spaces) and ``a``, its occurrences; the second ``lang`` and ``n``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    coded = texts.mapInArrow(_code_slices, "lang string, words binary, n_words long, vocabulary array<string>, counts array<long>")
    coded = materialize(coded.withColumn("slice", F.monotonically_increasing_id()), "coded")
    entries = coded.select("slice", "lang", F.posexplode(F.arrays_zip("vocabulary", "counts")).alias("key", "w"))
    frequent = _frequent(entries.select("slice", "key", "lang", F.col("w.vocabulary").alias("phrase"), F.col("w.counts").alias("count")),
                         ["lang", "phrase"], least)
    words = materialize(_by_frequency(frequent.select("lang", "phrase", "total").distinct(), _WORD_BITS), "words")
    slices_met = _met(coded.select("slice", "words"), frequent.join(words.select("lang", "phrase", "id"), ["lang", "phrase"]))
    sequences = materialize(slices_met.mapInArrow(_renumber_words, "slice long, words binary"), "sequences")
    lengths, step = [words], iter
    for size in range(1, longest):
        pairs = _count_pairs(sequences, size, step)
        if size + 1 == longest:
            numbered = pairs.groupBy("key").agg(F.sum("count").alias("total")).where(F.col("total") >= least).withColumn("id", F.lit(0))
        else:
            frequent = _frequent(pairs, ["key"], least)
            numbered = materialize(_by_frequency(frequent.select("key", "total").distinct(), _PHRASE_BITS), "phrases")
            sequences, step = _met(sequences, frequent.join(numbered.select("key", "id"), "key")), _renumber_phrases(size)
            if size + 2 < longest:  # read more than once
                sequences, step = materialize(sequences.mapInArrow(step, "slice long, words binary, phrases binary"), "sequences"), iter
        start = lengths[-1].select(F.col("id").alias("start"), "lang", F.col("phrase").alias("head"))
        end = words.select(F.col("id").alias("end"), F.col("phrase").alias("last"))
        spelled = numbered.withColumn("start", F.shiftright("key", _WORD_BITS)).withColumn("end", F.col("key").bitwiseAND((1 << _WORD_BITS) - 1))
        spelled = spelled.join(start, "start").join(end, "end").select("lang", F.concat_ws(" ", "head", "last").alias("phrase"), "total", "id")
        lengths.append(materialize(spelled, "spelled"))
    counted = [t.select("lang", F.lit(i + 1).alias("size"), "phrase", F.col("total").alias("a")) for i, t in enumerate(lengths)]
    every = counted[0]
    for t in counted[1:]:
        every = every.unionByName(t)
    return every, coded.groupBy("lang").agg(F.sum("n_words").alias("n"))


#: Whole millionths of a * a / (l * r).  The products may pass 64 bits, so they are exact decimals.
_SCORE = """cast(cast(a as decimal(18,0)) * cast(a as decimal(18,0)) as decimal(31,0)) * cast(1000000 as decimal(7,0))
div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"""


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, absorbed: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``text`` and ``lang``; other columns are left behind.  Words are
    compared with A-Z as a-z and do not join across ``.,;:!?`` or line ends.  A
    phrase occurs ``a`` times, at least ``least``, among ``n`` words.  Cut in two
    parts that occur ``l`` and ``r`` times, it scores a * a / (l * r) in
    millionths, at its weakest cut (the first of several).  A phrase is left out
    if a longer one that holds it occurs at least ``absorbed`` percent as often.
    Ties go to the more frequent phrase, then to the first in byte order.

    Null, empty and blank texts have no words, a null language counts as
    ``und``, and repeated rows count each time.  An empty table gives no rows.
    """
    phrases, totals = count_phrases(docs, longest, least)
    longer = phrases.where("size > 2").select("lang", F.col("a").alias("around"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    candidates = phrases.where("size > 1").join(longer, ["lang", "phrase"], "left")
    candidates = candidates.where(F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("a")))
    cuts = candidates.select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
    part = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", F.expr(_SCORE))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = weakest.select("lang", "phrase", "a", "w.l", "w.r", "w.score").withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
