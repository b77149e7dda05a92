"""Words of whole texts as 64-bit hashes, computed with numpy on Arrow string columns.

A word is a maximal run of characters other than separators, by default space, tab, line feed,
vertical tab, form feed and carriage return; A-Z count as a-z. Hashing works on the UTF-8
bytes of many texts at once, so no Python object is made for a word. Two
different words share a hash with probability about 2**-64.

Texts are taken in blocks of a few megabytes, which bounds the memory of a task
whatever the batch size. A single text larger than a block forms its own block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# All of ASCII that is neither letter nor digit: with these as separators, words carry no punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and its inverse, grown to the longest block seen and kept for the next one."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > 2 * BLOCK_BYTES:  # one huge text: do not keep its tables
            return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        if n > len(self.up):
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up[:n], self.down[:n]


_POWERS = _PowerTable()


@dataclass
class Block:
    """Some consecutive texts of a column, with the words of all of them.

    ``first`` is the row of the first text. Text i has the words
    ``word_offsets[i]`` up to ``word_offsets[i + 1]``; ``starts`` and ``ends``
    are byte positions of the words in ``data``.
    """

    first: int
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray
    _sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.text_offsets) - 1

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges of the lower-cased texts."""
        up, down = _POWERS.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[:-1], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def words(self) -> np.ndarray:
        """One hash for each word."""
        return self.hash_bytes(self.starts, self.ends)

    def word_text(self, text: int, first: int, last: int) -> str:
        """The lower-cased passage of a text from word ``first`` up to, not including, word ``last``."""
        base = self.word_offsets[text]
        return self.data[self.starts[base + first] : self.ends[base + last - 1]].tobytes().decode()


def _utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), at


def blocks(column: pa.Array, separators: np.ndarray = SPACE, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks of about ``block_bytes``; null counts as empty."""
    if len(column) == 0:
        return
    data, at = _utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield _block(first, _LOWER[data[at[first] : at[last]]], at[first : last + 1] - at[first], separators)
        first = last


def _block(first: int, data: np.ndarray, text_offsets: np.ndarray, separators: np.ndarray) -> Block:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    begins = text_offsets[:-1][text_offsets[:-1] < text_offsets[1:]]  # first bytes of texts that have any
    opens[begins] = inside[1:-1][begins]
    before = begins[begins > 0] - 1
    closes[before] = inside[1:-1][before]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Block(first, data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets))


_GRAM_FACTORS = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words from each position on; the last n - 1 positions of the input have none."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for j in range(n):
        out += words[j : len(words) - n + 1 + j] * _GRAM_FACTORS[j]
    return mix(out)


def hash_words(text: str) -> np.ndarray:
    """Hashes of the words of one short text, as the blocks of a column give them."""
    return np.concatenate([b.words() for b in blocks(pa.array([text]))] or [np.zeros(0, dtype=np.uint64)])


class HashSet:
    """A set of 64-bit hashes that whole arrays are looked up in; a bitmap turns most strangers away before the search."""

    BITS = 18

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self.seen = np.zeros(1 << self.BITS, dtype=bool)
        self.seen[self._slots(self.hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the set, and their places in the sorted ``self.hashes``."""
        at = np.flatnonzero(self.seen[self._slots(hashes)])
        place = np.searchsorted(self.hashes, hashes[at])
        hit = np.flatnonzero(self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes[at]) if len(self.hashes) else at[:0]
        return at[hit], place[hit]
