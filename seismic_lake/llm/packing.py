"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many numbers share its other 60 bits.
A number of over 60 bits is escaped: a marked word, then the number as it is.
Numbers are packed in blocks that decode on their own, all words of one
selector at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 16
#: Numbers per word for selectors 1 to 14; each gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_ESCAPE = 15
_TOP = np.uint64(60)


def _fits(values: np.ndarray) -> np.ndarray:
    """The selector at each position: the largest count whose numbers all fit."""
    selector = np.full(len(values), _ESCAPE, np.uint8)
    largest = int(values.max(initial=0))
    for number, count in reversed(list(enumerate(COUNTS, 1))):
        n = len(values) - count + 1
        if n <= 0:
            break
        if largest >> 60 // count == 0:
            selector[:n] = number
            continue
        # A window is good if no too-wide number lies in it.
        wide = np.zeros(len(values) + 1, np.int32)
        np.cumsum(values >= np.uint64(1 << 60 // count), out=wide[1:])
        good = wide[count:] == wide[:-count]
        if not good.any():
            break
        selector[:n][good] = number
    return selector


def _followed(steps: bytes) -> np.ndarray:
    """The positions met from 0 on when each says how far the next one is."""
    at, i, end = [], 0, len(steps)
    add = at.append
    while i < end:
        add(i)
        i += steps[i]
    return np.array(at, np.int64)


def pack(values: np.ndarray) -> np.ndarray:
    """Pack one block of unsigned numbers."""
    values = values.astype(np.uint64)
    selector = _fits(values)
    at = _followed(np.array([0, *COUNTS, 1], np.uint8)[selector].tobytes())
    chosen = selector[at]
    escaped = chosen == _ESCAPE
    place = np.arange(len(at)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(at) + int(escaped.sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << _TOP
    words[place[escaped] + 1] = values[at[escaped]]
    for number, count in enumerate(COUNTS, 1):
        mine = chosen == number
        if mine.any():
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(60 // count)
            words[place[mine]] |= np.bitwise_or.reduce(values[at[mine][:, None] + np.arange(count)] << shifts, axis=1)
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers of one packed block."""
    selector = (words >> _TOP).astype(np.uint8)
    # Raw words after an escape hold no selector; escapes are rare, so these are found one by one.
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == _ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    counts = np.array([0, *COUNTS, 1])[selector]
    counts[raw] = 0
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    for number, count in enumerate(COUNTS, 1):
        mine = (selector == number) & ~raw
        if mine.any():
            width = 60 // count
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            out[(ends[mine] - count)[:, None] + np.arange(count)] = words[mine][:, None] >> shifts & np.uint64((1 << width) - 1)
    escaped = np.flatnonzero((selector == _ESCAPE) & ~raw)
    out[ends[escaped] - 1] = words[escaped + 1]
    return out
