"""Vectorised hashing of words and word shingles over whole Arrow string columns.

A word's hash is a sum of per-byte random values times powers of an odd constant, taken from
running sums, so that hashing costs a few array operations for each byte and no Python loop over
words. Hashes have 64 bits: among m different values the chance of any collision is about
m * m / 2**65.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PIECE = 1 << 18  # bytes hashed at a time: the running sums then stay in the CPU's cache
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Kinds of bytes; a word is a run of one kind, and kind 0 separates words.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = 0
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LETTERS_AND_SIGNS = np.where(NOT_SPACE & (LETTERS == 0), 2, LETTERS).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _PIECE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _PIECE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of a column of texts, one after the other.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one entry for each word;
    text i has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_borders(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end: runs of bytes of one kind other than 0."""
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = kinds[data]
    edge = kind[1:] != kind[:-1]
    edge[offsets] = True
    return np.flatnonzero(edge & (kind[1:] > 0)), np.flatnonzero(edge & (kind[:-1] > 0))


def words(texts: pa.Array, kinds: np.ndarray = NOT_SPACE) -> Words:
    """The words of every text, with A-Z read as a-z."""
    data, offsets = text_bytes(texts)
    starts, ends = word_borders(data, offsets, kinds)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # pieces end between words
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _PIECE, side="right")))
        first, last = int(starts[at]), int(ends[stop - 1])
        up, down = (_UP, _DOWN) if last - first <= _PIECE else (
            _powers(_BASE, last - first), _powers(pow(_BASE, -1, 1 << 64), last - first))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_VALUES[_LOWER[data[first:last]]] * up[: last - first], out=sums[1:])
        s, e = starts[at:stop] - first, ends[at:stop] - first
        hashes[at:stop] = (sums[e] - sums[s]) * down[s]
        at = stop
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words, and how many each text has.

    The runs of text i start at ``found.bounds[i]``. A text with fewer than k words has one run,
    its whole sequence; a text without words has none.
    """
    h, bounds = found.hashes, found.bounds
    sizes = np.diff(bounds)
    out = np.zeros(len(h), np.uint64)
    short = np.zeros(len(h), np.uint64)
    for j in range(min(k, len(h))):
        n = len(h) - j
        out[:n] = mix(out[:n] * np.uint64(3) + h[j:])
        ends_here = bounds[:-1][sizes == j + 1]
        short[ends_here] = out[ends_here]
    few = (sizes > 0) & (sizes < k)
    out[bounds[:-1][few]] = short[bounds[:-1][few]]
    return out, np.where(few, 1, np.maximum(sizes - k + 1, 0))


def batches(batch: pa.RecordBatch, column: str, limit: int = 1 << 21):
    """Slices of a record batch whose texts have at most ``limit`` bytes together, or one row."""
    column_data = batch.column(column)
    sizes = text_bytes(column_data)[1]
    at = 0
    while at < len(column_data):
        stop = max(at + 1, int(np.searchsorted(sizes, sizes[at] + limit, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def long_list(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of lists of longs from one array and the bounds between the lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of words of any length, each from ``starts`` up to, not with, ``ends``."""
    up, down = _powers(_BASE, len(hashes) + 1), _powers(pow(_BASE, -1, 1 << 64), len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def character_counts(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte position, the end included."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
