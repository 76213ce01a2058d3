"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts are compared as templates: numbers, units and names become typed
placeholders, and the rest is compared without case and punctuation.  Windows
of template words are joined by hash.  What stood in the placeholders must then
match consistently: one value of the item always meets the same value of the
document.  A capitalised word that opens a sentence may be a name or not.  In the
few items it is read both ways; in documents it is a placeholder like any
capitalised word, so each window is hashed once, and the words are compared
afterwards.  Windows of little but placeholders, and items shorter than a window
inside longer documents, are compared by their very words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.llm import words as W
from seismic_lake.sources.tables import materialize

UNITS = frozenset("mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs ms hz khz mhz ghz w kw mw v a k c f % "
         "$ € £ usd eur gbp dollars euros cents meters metres miles feet inches grams kilograms pounds liters litres "
         "seconds minutes hours days weeks months years degrees percent".split())
_NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(?:st|nd|rd|th)?%?")
_EDGE = re.compile(r"^\W+|\W+$")
_PLAIN, _NUMBER_SLOT, _UNIT_SLOT, _NAME_SLOT = range(4)
_FILTER_BITS = 20
_KNOWN_WORDS = 1 << 19


class _Templates:
    """Hash, kind and value of each word, remembered per distinct word."""

    def __init__(self):
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _describe(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text if text.isalnum() else _EDGE.sub("", text)
        lower = core.lower()
        kind = (_NUMBER_SLOT if not core.isalpha() and _NUMBER.fullmatch(core) else _UNIT_SLOT if lower in UNITS or text in UNITS
                else _NAME_SLOT if core[:1].isupper() else _PLAIN)
        # A sentence's first word is capitalised too, so whether one ends here is kept beside the kind.
        return blake2b(lower.encode() or word, digest_size=8).digest() + bytes((kind, 0, 0, 0, 0, 0, 0, 0, text[-1] in ".!?:;", 0, 0, 0, 0, 0, 0, 0))

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Value hash and kind of every word, whether it is a capitalised sentence opener, and the texts' n + 1 bounds."""
        split = [(text or b"").split() for text in texts]
        words = list(chain.from_iterable(split))
        bounds = np.cumsum([0, *map(len, split)])
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self._describe(word)
        rows = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint64).reshape(-1, 3)
        opens = np.ones(len(rows), bool)
        opens[1:] = rows[:-1, 2] != 0
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        opens &= rows[:, 1] == _NAME_SLOT
        return rows[:, 0].copy(), rows[:, 1].copy(), opens, bounds


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """The hash that ``window_hashes`` gives a window, for one window per row."""
    size = rows.shape[1]
    if size == 1:
        return rows[:, 0]
    half = (size + 1) // 2
    return W.joined(_row_hashes(rows[:, :half]), _row_hashes(rows[:, size - half:]))


def _name_readings(at: np.ndarray, length: int, labels: np.ndarray, slots: np.ndarray, opens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows with one or more of their sentence openers read as names: starts, hashes and the openers' places."""
    before = np.concatenate([[0], np.cumsum(opens)])
    openers, places = before[at + length] - before[at], np.flatnonzero(opens)
    taken = np.concatenate([[0], np.cumsum(slots)])
    taken = taken[at + length] - taken[at]
    for n in range(1, int(openers.max(initial=0)) + 1):
        own = np.flatnonzero((openers == n) & (2 * taken < length))
        starts, room = at[own], length // 2 - taken[own]
        for chosen in chain.from_iterable(combinations(range(n), k) for k in range(1, n + 1)):
            start = starts[room >= len(chosen)]
            if len(start):
                names = places[before[start][:, None] + np.array(chosen)] - start[:, None]
                rows = labels[start[:, None] + np.arange(length)]
                np.put_along_axis(rows, names, np.uint64(_NAME_SLOT), 1)
                yield start, _row_hashes(rows), names


def _windows(size: int, wanted: np.ndarray | None = None, lengths: tuple[int, ...] = ()):
    """Windows of each text, with the values in their slots; given ``wanted``, only those that it may hold.

    ``exact`` marks windows that have no template, only their very words.

    Without ``wanted`` the texts are items: one shorter than a window is a window
    of its own length.  Otherwise they are searched for items of these ``lengths`` too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Templates()
        for batch in W.slices(batches, "text", 1 << 20):
            ids = batch.column("doc_id").to_numpy()
            values, kinds, opens, bounds = templates(batch.column("text").cast(pa.large_binary()).to_pylist())
            counts, in_opens = np.diff(bounds), np.concatenate([[0], np.cumsum(opens)])

            def found(at, hashes, length, verbatim, names=None):
                if wanted is not None:
                    keep = wanted[hashes >> np.uint64(64 - _FILTER_BITS)]
                    at, hashes, names = at[keep], hashes[keep], names if names is None else names[keep]
                inside = at[:, None] + np.arange(length)
                # Case decides what is a name, but not what the very words are.
                filled = slots[inside] & ~(verbatim & (kinds[inside] == _NAME_SLOT))
                value = marked[inside]
                if names is not None:
                    np.put_along_axis(filled, names, True, 1)
                    np.put_along_axis(value, names, np.take_along_axis(value, names, 1) | np.uint64(1), 1)
                text = np.searchsorted(bounds, at, "right") - 1
                ends = np.concatenate([[0], np.cumsum(filled.sum(1))]).astype(np.int32)
                exact = 2 * (in_slots[at + length] - in_slots[at]) > length if length == size else np.full(len(at), verbatim)
                return pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(hashes.view(np.int64)), pa.array(at - bounds[text]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(value[filled].view(np.int64))),
                     pa.array(exact), pa.array(np.full(len(at), length))],
                    ["id", "window", "place", "slots", "exact", "length"])

            for length in range(1, size + 1) if wanted is None else (*lengths, size):
                # Openers are names in the many windows of documents; items and short documents are read both ways.
                both_ways = wanted is None or length < size
                slots = (kinds != _PLAIN) & ~(opens & both_ways)
                labels = np.where(slots, kinds, values)
                in_slots = np.concatenate([[0], np.cumsum(slots)])
                # The lowest bit of a slot's value says that it is a sentence opener read as a name.
                marked = values & ~np.uint64(1) | (slots & opens)
                every = W.inside(bounds, length)[0]
                whole = every if length == size else bounds[:-1][counts == length]
                taken = in_slots[whole + length] - in_slots[whole]
                # As a template, a window of little but slots would fit anything.
                open_ = 2 * taken <= length
                # Without slots, a document's window is the same template as its very words.
                at = whole[open_ & (both_ways | (taken > 0))]
                if len(at):
                    yield found(at, W.window_hashes(labels, length)[at], length, False)
                    if both_ways:
                        for start, hashes, names in _name_readings(at, length, labels, slots, opens):
                            yield found(start, hashes, length, False, names)
                if wanted is not None:
                    at = every
                elif length == size:
                    # Openers may be too many for a template of the document.
                    at = whole[~open_ | (in_opens[whole + length] > in_opens[whole])]
                else:
                    at = whole
                if len(at):
                    yield found(at, W.window_hashes(values, length)[at], length, True)
    return run


def find_benchmark_items(docs: DataFrame, items: DataFrame, window: int = 8, least_share: float = 0.5, enough: int = 8) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values in them.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    further columns are ignored, as are rows without an id and empty texts.  An
    item counts as held if one stretch of the document has ``least_share`` of its
    template windows, or ``enough`` of them, and each slot value of the item
always meets the same value there.  An item shorter than a window is held
    wherever its very words stand, and with other values if it is the whole
    document.  Returns ``doc_id``, ``item_id``, ``share`` (of the windows) and
    ``changed`` (whether any slot has another value than in the item).
    """
    schema = "id long, window long, place long, slots array<long>, exact boolean, length long"
    item_windows = materialize(W.texts_of(items.select(F.col("item_id").alias("doc_id"), "text")).mapInArrow(_windows(window), schema), "items")
    # A fixed-size filter keeps most windows out of the join; at most 2**20 numbers reach the driver.
    prefixes = item_windows.select(F.shiftrightunsigned("window", 64 - _FILTER_BITS).cast("int").alias("prefix")).distinct()
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[prefixes.toPandas()["prefix"].to_numpy(int)] = True
    lengths = tuple(r.length for r in item_windows.where(F.col("length") < window).select("length").distinct().collect())
    # Copies with other values can hold only the windows that are templates.
    sizes = item_windows.groupBy(F.col("id").alias("item_id")).agg(
        F.countDistinct("place").alias("n_windows"), F.countDistinct(F.when(~F.col("exact"), F.col("place"))).alias("n_templates"))
    held = W.texts_of(docs).mapInArrow(_windows(window, wanted, lengths), schema)
    given = item_windows.select(F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"), F.col("slots").alias("given"),
                                F.col("exact").alias("item_exact"))
    is_opener = lambda value: value.bitwiseAND(F.lit(1)) == 1
    # Each stretch is judged with and without openers that differ: where these do not match consistently, the rest still can.
    named = F.exists(F.arrays_zip("given", F.col("slots").alias("found")), lambda v: (is_opener(v["given"]) | is_opener(v["found"]))
                     & (F.shiftright(v["given"], 1) != F.shiftright(v["found"], 1)))
    # Windows of one occurrence keep their distance to the item's own places.
    stretch = ["doc_id", "item_id", "shift", "names"]
    pairs = materialize(held.join(given, "window").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "place", "item_exact", "given",
        F.col("slots").alias("found"), F.explode(F.when(named, F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))).alias("names")),
        "matches")
    slots = pairs.select(*stretch, F.explode(F.arrays_zip("given", "found")).alias("v")).select(*stretch, "v.given", "v.found").distinct()
    # An opener that is the same word in both needs no reading as a name.
    opener = is_opener(F.col("given")) | is_opener(F.col("found"))
    values = (slots.select(*stretch, opener.alias("opener"), F.shiftright("given", 1).alias("given"), F.shiftright("found", 1).alias("found"))
              .where("given is not null and found is not null and not (opener and given = found)")
              .groupBy(*stretch, "given").agg(F.countDistinct("found").alias("n"), F.max(F.col("given") != F.col("found")).alias("changed"))
              .groupBy(*stretch).agg(F.max("n").alias("n"), F.max("changed").alias("changed")))
    enough_of = lambda n, of: (F.col(n) > 0) & (F.col(n) >= F.least(F.lit(enough), least_share * F.col(of)))
    return (pairs.groupBy(*stretch).agg(F.countDistinct("place").alias("n_held"),
                                        F.countDistinct(F.when(~F.col("item_exact"), F.col("place"))).alias("n_held_templates"))
            .join(sizes, "item_id").join(values, stretch, "left")
            .where((enough_of("n_held", "n_windows") | enough_of("n_held_templates", "n_templates")) & (F.coalesce("n", F.lit(1)) == 1))
            .groupBy("doc_id", "item_id").agg(F.max(F.greatest(F.col("n_held") / F.col("n_windows"), F.try_divide("n_held_templates", "n_templates"))).alias("share"),
                                              F.min(F.coalesce("changed", F.lit(False))).alias("changed")))
