"""Words of whole text columns as 64-bit hashes, computed with numpy on Arrow's own buffers.

Texts are handled in groups of about a quarter of a megabyte, so memory stays flat however large a
batch is; only a single text longer than that is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _table(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


#: Words separated by white space (space and the control characters 9 to 13).
SPACED = _table(b" \t\n\v\f\r")
#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """The words of texts first to last - 1 of a column.

    hashes, starts and ends have an entry for each word (byte positions in the column's
    buffer); text i's words are those from bounds[i - first] to bounds[i - first + 1].
    """

    first: int
    last: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and its texts' offsets; a null text has no bytes."""
    if pa.types.is_null(column.type):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, wide)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at.astype(np.int64)


def text_groups(offsets: np.ndarray, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts that hold at most `most` bytes together, or a single longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


@cache
def _byte_values(folded: bool) -> np.ndarray:
    """A random 64-bit value for each byte; if folded, capital ASCII letters share those of small ones."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
    if folded:
        values[65:91] = values[97:123]
    return values


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


class RunHasher:
    """Hashes of any runs of bytes in some data, each in constant time."""

    def __init__(self, data: np.ndarray, folded: bool = True):
        up, self.down = _powers(1 << max(18, len(data).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(folded)[data] * up[:len(data)], out=self.total[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return scramble((self.total[ends] - self.total[starts]) * self.down[starts])


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes from a start to its end, ignoring the case of A to Z."""
    return RunHasher(data)(starts, ends)


def word_groups(column: pa.Array, inside: np.ndarray = SPACED) -> Iterator[Words]:
    """The hashed words of every text, ignoring the case of A to Z, group by group."""
    data, offsets = text_buffer(column)
    for first, last in text_groups(offsets):
        low, at = offsets[first], offsets[first:last + 1] - offsets[first]
        part = data[low:low + at[-1]]
        edge = np.zeros(len(part) + 1, np.int8)
        letters = inside[part]
        starts_here = letters.copy()
        starts_here[1:] &= ~letters[:-1]
        cuts = at[:-1][at[:-1] < len(part)]
        starts_here[cuts] = letters[cuts]
        edge[:-1] = letters
        ends_here = np.zeros(len(part) + 1, bool)
        ends_here[1:] = letters & (edge[1:] == 0)
        inner = cuts[cuts > 0]
        ends_here[inner] = letters[inner - 1]
        starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
        hashes = run_hashes(part, starts, ends)
        yield Words(first, last, hashes, starts + low, ends + low, np.searchsorted(starts, at))


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's hashed runs of `size` words in order, repeats included.

    A text of fewer words gives its whole sequence as one run, a text without words none.
    """
    hashes, n = words.hashes, max(0, len(words.hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + hashes[k:k + n]
    runs = scramble(runs)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if high - low >= size:
            yield runs[low:high - size + 1]
        elif high > low:
            whole = 0
            for value in hashes[low:high].tolist():
                whole = (whole * _BASE + value) % 2**64
            yield scramble(np.array([whole], np.uint64))
        else:
            yield runs[:0]
