"""Hashes of words and word shingles, computed for whole Arrow batches at once.

Words are runs of characters other than ASCII white space, with A-Z folded to
a-z; all other characters are kept as they are.  A word's hash is a polynomial
over its bytes modulo 2^64, taken from running sums, so no Python code runs
per word.  Long words could be made to collide under it and are hashed one by one with another function.  Texts are worked through in blocks of a few megabytes, cut between
words, so one very long text needs no more working memory than many short ones.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 21
#: Bytes from which on a word is hashed by itself.
LONG_WORD = 256
_WORD = 1 << 64
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that every output bit depends on all input bits."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(_STEP)
    x ^= x >> np.uint64(29)
    x *= np.uint64(_BASE)
    x ^= x >> np.uint64(32)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_LETTER[65:91] = _LETTER[97:123]


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return of(_BASE), of(pow(_BASE, -1, _WORD))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; nulls count as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), ends.astype(np.int64)


def row_slices(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The column in runs of rows that hold about ``most_bytes`` of text; a longer text is a run of its own."""
    _, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1)
        yield column.slice(low, high - low)
        low = high


def _block_end(data: np.ndarray, offsets: np.ndarray, low: int, end: int) -> int:
    """Where the block that starts at ``low`` ends: after white space or at the end of a text."""
    high = low + BLOCK_BYTES
    if high >= end:
        return end
    edge = int(offsets[np.searchsorted(offsets, high, "right") - 1])
    spaces = np.flatnonzero(_SPACE[data[max(low, high - 65536):high]])
    space = max(low, high - 65536) + int(spaces[-1]) + 1 if len(spaces) else low
    if max(edge, space) > low:
        return max(edge, space)
    following = int(offsets[np.searchsorted(offsets, high, "left")])
    while high < following:
        spaces = np.flatnonzero(_SPACE[data[high:min(high + BLOCK_BYTES, following)]])
        if len(spaces):
            return high + int(spaces[0]) + 1
        high += BLOCK_BYTES
    return following


def word_blocks(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE,
                cut: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes, starts and ends of the words of one block after the other, in text order.

    ``separators`` marks the byte values between words; white space has to be among them.  With
    ``cut``, a word also ends where a byte marked in its first table stands before one marked in its second.
    """
    low, end = int(offsets[0]), int(offsets[-1])
    while low < end:
        high = _block_end(data, offsets, low, end)
        part = data[low:high]
        letter = ~separators[part]
        edges = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, high, "left")] - low
        joined = letter[:-1] & letter[1:]
        if cut:
            joined &= ~(cut[0][part[:-1]] & cut[1][part[1:]])
        joined[edges - 1] = False
        begins, last = letter.copy(), letter
        begins[1:] &= ~joined
        last[:-1] &= ~joined
        starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
        powers, inverse = _powers(max(BLOCK_BYTES, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTER[part] * powers[:len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        for k in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
            hashes[k] = xxhash.xxh3_64_intdigest(part[starts[k]:ends[k]].tobytes().lower())
        yield hashes, starts + low, ends + low
        low = high


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the number of words of each text."""
    hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(offsets) - 1, np.int64)
    for values, starts, _ in word_blocks(data, offsets, separators):
        hashes.append(values)
        counts += np.bincount(np.searchsorted(offsets, starts, "right") - 1, minlength=len(counts))
    return np.concatenate(hashes), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number in each text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)
    left = np.repeat(np.minimum(counts, width), sizes)
    out = mix(left.astype(np.uint64))
    for k in range(width):
        out *= np.uint64(_STEP)
        inside = left > k
        if inside.all():
            out += words[at + k]
        else:
            out[inside] += words[at[inside] + k]
    return mix(out), sizes


def distinct_per_text(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their number."""
    values = values.copy()
    ends = np.cumsum(counts)
    for low, high in zip((ends - counts).tolist(), ends.tolist()):
        if high - low > 1:
            values[low:high].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[(ends - counts)[counts > 0]] = True
    text = np.repeat(np.arange(len(counts)), counts)
    return values[keep], np.bincount(text[keep], minlength=len(counts))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text of a string column, and their number."""
    words, counts = word_hashes(*text_bytes(column))
    return distinct_per_text(*shingle_hashes(words, counts, width))


def sums_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of each text's values modulo 2^64."""
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=totals[1:])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]
