"""Words, shingles and window hashes of whole texts, as NumPy arrays.

Tasks that receive Arrow batches use these helpers to work on a few megabytes
of text at once instead of looping over words. Texts are UTF-8 bytes; a word is
a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Equal strings always have equal hashes; two different strings
share a 64-bit hash with a chance of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, dtype=np.uint64)


class Texts(NamedTuple):
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word bounds in ``data``; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Whole texts in groups of about ``max_bytes``, each with its first row number.

    A null is an empty text. A text longer than the limit is a group of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` takes the hash of any span from it."""
    powers, _ = _powers(1 << max(22, int(len(data)).bit_length()))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each ``data[start:end]``, wherever it stands."""
    _, inverse = _powers(1 << max(22, int(len(prefix) - 1).bit_length()))
    return mix((prefix[end] - prefix[start]) * inverse[start])


def find_words(texts: Texts) -> Words:
    """All words of all texts, in order."""
    data, offsets = texts
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANK[data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    # A text that ends in a word may be followed by one that starts with a word.
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    finishes[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes)
    return Words(start, end, np.searchsorted(start, offsets))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return span_hash(prefix_hash(texts.data), words.start, words.end)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring values."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + values[k : k + n]
    return mix(out)


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles, A-Z in lower case, as sorted hashes.

    Returns the hashes of all texts in one array and the bounds of each text's
    part. Fewer words than ``size`` make one shingle, no words an empty set.
    """
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(texts)
    hashes = word_hashes(texts, words)
    count = np.diff(words.first)
    full = window_hashes(hashes, size)
    at = np.arange(len(full))
    owner = np.repeat(np.arange(len(count)), count)[: len(full)]
    fits = at + size <= words.first[owner + 1]
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [window_hashes(hashes[words.first[i] : words.first[i + 1]], count[i])[0] for i in short]
    number = np.where(count < size, count > 0, count - size + 1)
    bounds = np.append(0, np.cumsum(number))
    value = np.zeros(int(bounds[-1]), np.uint64)
    value[bounds[short]] = np.array(whole, np.uint64)
    value[spread(bounds[:-1], np.where(count < size, 0, number))] = full[fits]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    new[bounds[:-1][number > 0]] = True
    return value[new], np.append(0, np.cumsum(new))[bounds]


def find_units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Parts that tokenizers which split at white space encode one by one.

    A unit is a word with the single space or line feed before it. Longer runs of
    white space, Unicode's included, stay inside a unit. Returns the start of each
    unit, with the end of the data last, and the bounds of each text's units.
    """
    data, offsets = texts
    solid = ~BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cut[1:-2] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & solid[:-2] & solid[2:]
        at = np.flatnonzero(cut)
        at = at[at >= 3]
        two, one = data[at - 2], data[at - 1]
        wide = (two == 0xC2) & ((one == 0xA0) | (one == 0x85))
        wide |= np.isin(data[at - 3], [0xE1, 0xE2, 0xE3]) & np.isin(two, [0x80, 0x81, 0x9A])
        cut[at[wide]] = False
    cut[offsets] = True
    start = np.flatnonzero(cut)
    return start, np.searchsorted(start, offsets)


class Remembered:
    """Values of distinct strings, built once each and forgotten when they take too much memory.

    ``build`` takes new strings as bytes and returns an array with one value each;
    ``forget`` is called when all values go, and ``held`` tells how many bytes stand behind them.
    """

    def __init__(self, build: Callable[[list[bytes]], np.ndarray], forget: Callable[[], None], held: Callable[[], int], limit: int = 48 << 20):
        self.build, self.forget, self.held, self.limit = build, forget, held, limit
        self.known = np.zeros(0, np.uint64)
        self.values = np.zeros(0, np.int64)

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse, hashes = pd.factorize(span_hash(prefix_hash(data), start, end))
        first = np.zeros(len(hashes), np.int64)
        first[inverse[::-1]] = np.arange(len(inverse))[::-1]
        if self.known.nbytes + self.values.nbytes + self.held() > self.limit:
            self.forget()
            self.known, self.values = self.known[:0], self.values[:0]
        new = np.isin(hashes, self.known, assume_unique=True, invert=True)
        if new.any():
            raw, at = data.tobytes(), first[new]
            built = self.build([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)])
            known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(known)
            self.known, self.values = known[order], np.concatenate([self.values, built])[order]
        return self.values[np.searchsorted(self.known, hashes)][inverse]


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of the runs ``start[i]`` to ``start[i] + count[i]``, one run after the other."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(start - before, count)
