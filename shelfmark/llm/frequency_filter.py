"""A Bloom filter that also tells how often something occurred, on a logarithmic scale."""

from __future__ import annotations

import numpy as np

from shelfmark.llm.words import mix

STEP = 2**0.5  # ratio of neighbouring levels
PROBES = 5
BITS_PER_PROBE = 2


def level(counts: np.ndarray) -> np.ndarray:
    """The level of each count: 1 for 1, one more for each factor of ``STEP``, rounded down."""
    return (np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9).astype(np.int64) + 1


def count_of(levels: np.ndarray) -> np.ndarray:
    """The smallest count of each level; 0 for level 0."""
    return np.where(levels > 0, STEP ** (levels - 1.0), 0.0)


def middle_of(levels: np.ndarray, unit: int = 1) -> np.ndarray:
    """The middle of the whole numbers whose level is the given one when counted in ``unit``; 0 for level 0."""
    first, after = (np.ceil(unit * STEP ** (levels - x) - 1e-6) for x in (1.0, 0.0))
    return np.where(levels > 0, (first + after - 1) / 2, 0.0)


class FrequencyFilter:
    """Holds 64-bit keys with quantised counts.

    A key of level q is entered q times, once for each level up to it. A lookup probes the levels in
    turn until one is missing. A false answer can only raise a count, and raises it by several levels
    ever more rarely. More ``probes`` take more memory and make false answers rarer.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, probes: int = PROBES) -> None:
        levels = level(counts)
        size = max(64, int(levels.sum()) * probes * BITS_PER_PROBE)
        self.probes = probes
        held = np.zeros(1 << (size - 1).bit_length(), dtype=bool)
        for q in range(1, int(levels.max(initial=0)) + 1):
            slot, step = self._start(keys[levels >= q], q)
            for _ in range(probes):
                held[slot & np.uint64(len(held) - 1)] = True
                slot = slot + step
        self.bits = np.packbits(held, bitorder="little")

    @classmethod
    def from_bits(cls, bits: np.ndarray, probes: int = PROBES) -> FrequencyFilter:
        """The filter whose ``bits`` were stored."""
        held = cls.__new__(cls)
        held.bits, held.probes = bits, probes
        return held

    @staticmethod
    def _start(keys: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray]:
        """The first slot of each key at level q and the way from each of its slots to the next."""
        first = mix(keys + np.uint64(q * 0x9E3779B97F4A7C15 % 2**64))
        return first, mix(first) | np.uint64(1)

    def _held(self, keys: np.ndarray, q: int) -> np.ndarray:
        """Positions of the keys that are in the filter at level q."""
        at, mask = np.arange(len(keys)), np.uint64(len(self.bits) * 8 - 1)
        slot, step = self._start(keys, q)
        for _ in range(self.probes):
            bit = slot & mask
            hit = np.flatnonzero((self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
            at, step = at[hit], step[hit]
            slot = slot[hit] + step
        return at

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count, 0 for those not held."""
        levels = np.zeros(len(keys), dtype=np.int64)
        left, q = np.arange(len(keys)), 1
        while len(left := left[self._held(keys[left], q)]):
            levels[left] = q
            q += 1
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The quantised count of each key, 0 for those not held."""
        return count_of(self.levels(keys))
