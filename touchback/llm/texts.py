"""Vectorised word hashing over Arrow text columns.

Words are found and hashed on the UTF-8 bytes of many texts at once, so no
Python object is made per word.  Hashes are 64-bit and do not depend on the
process, the batch or the position of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SHINGLE = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)

#: Bytes that end a word when words are runs of non-blank characters.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII bytes other than letters and digits; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: A-Z to a-z, everything else unchanged.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; a null is an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    found = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), found


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, bytes, offsets from 0.

    A longer text comes alone, so memory follows the longest text and not the batch.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``size`` positions."""
    return _powers(max(SLICE_BYTES, 1 << (size + 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums whose differences, scaled by position, are hashes of substrings."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of words before each text."""
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def _between_words(data: np.ndarray, breaks: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in pieces of about ``SLICE_BYTES`` that split no word."""
    first = 0
    while first < len(data):
        last = first + SLICE_BYTES
        while last < len(data):
            gaps = np.flatnonzero(breaks[data[last:last + SLICE_BYTES]])
            if len(gaps):
                last += int(gaps[0])
                break
            last += SLICE_BYTES
        yield data[first:last]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the number of words before each text.

    A long text that comes alone is hashed in pieces, since hashing takes many times a piece's size.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    if len(offsets) == 2 and len(data) > 2 * SLICE_BYTES:
        words = np.concatenate([_word_hashes(piece, np.array([0, len(piece)]), breaks)[0] for piece in _between_words(data, breaks)])
        return words, np.array([0, len(words)])
    return _word_hashes(data, offsets, breaks)


def _word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = word_bounds(data, offsets, breaks)
    sums = rolling(LOWER[data])
    return mix((sums[ends] - sums[starts]) * powers(len(data))[1][starts]), firsts


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    found = np.full(count, size, np.uint64)
    for k in range(size):
        found = mix(found * np.uint64(_SHINGLE[0]) + words[k:k + count] * np.uint64(_SHINGLE[1]))
    return found
