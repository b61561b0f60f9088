"""Word shingles of whole texts as hashes, and their minhash signatures, in array operations.

Words are runs of letters, digits and non-ASCII characters with A-Z in lower
case. A shingle is ``SHINGLE_WORDS`` words in a row; a text of fewer words is
one shingle, a text without words has none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_classes() -> tuple[np.ndarray, np.ndarray]:
    """For each byte value: its lower-case form, and whether it is part of a word."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    inside = np.zeros(256, bool)
    inside[ord("0"):ord("9") + 1] = inside[ord("a"):ord("z") + 1] = inside[128:] = True
    return lower, inside


LOWER, INSIDE = byte_classes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one entry more than texts).

    A word's hash is a polynomial of its bytes, read off one running sum.
    """
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = LOWER[raw]
    word = INSIDE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before, after = np.append(False, word), np.append(word, False)
    starts = np.flatnonzero(after & (~before | edge))
    stops = np.flatnonzero(before & (~after | edge))
    base = 0x2545F4914F6CDD1D
    sums = np.append(np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(base, len(raw)), dtype=np.uint64))
    back = powers(pow(base, -1, 1 << 64), len(raw))
    return mixed((sums[stops] - sums[starts]) * back[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, and where each text's shingles start."""
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.cumsum(n) - n
    at = np.arange(n.sum()) - np.repeat(firsts - starts[:-1], n)
    stops = np.repeat(starts[1:], n)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        place = at + k
        inside = place < stops
        total = total * STEP + np.where(inside, words[np.where(inside, place, 0)] if len(words) else 0, np.uint64(0))
    return mixed(total), np.append(firsts, n.sum())


@dataclass(frozen=True)
class Bands:
    """``count`` bands of ``rows`` minhashes each."""

    count: int
    rows: int


def choose_bands(similarity: float, recall: float, hashes: int = 160) -> Bands:
    """Most selective bands that find a pair of the given similarity with the given probability.

    ``similarity`` and ``recall`` lie between 0 and 1, both left out.
    """
    best, rows = None, 1
    while True:
        count = math.ceil(math.log1p(-recall) / math.log1p(-similarity ** rows))
        if count * rows > hashes:
            break
        best, rows = Bands(count, rows), rows + 1
    if best is None:
        raise ValueError("no bands reach this recall with so few hashes")
    return best


def band_hashes(texts: pa.Array, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text with words: its index, its band hashes, and a hash of its whole word sequence."""
    shingles, starts = shingle_hashes(texts)
    some = np.flatnonzero(np.diff(starts))
    if not len(some):
        return some, np.empty((0, bands.count), np.int64), np.empty((0, 2), np.int64)
    cuts = starts[some]
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    draw = np.random.default_rng(5)
    out = np.empty((len(some), bands.count), np.uint64)
    for band in range(bands.count):
        value = np.full(len(some), band + 1, np.uint64)
        for _ in range(bands.rows):
            factor, shift = draw.integers(0, 1 << 32, 2, dtype=np.uint32)
            value = mixed(value * STEP + np.minimum.reduceat(small * (factor | np.uint32(1)) + shift, cuts))
        out[:, band] = value
    place = np.arange(len(shingles)) - np.repeat(starts[:-1], np.diff(starts))
    ordered = [np.add.reduceat(mixed(shingles * (place.astype(np.uint64) * STEP + seed)), cuts)
               for seed in (np.uint64(1), np.uint64(0xD1342543DE82EF95))]
    return some, out.view(np.int64), np.stack(ordered, 1).view(np.int64)
