"""Hashes of sequences that combine like the sequences themselves.

A sequence hashes to a polynomial of its elements' digests, in four prime fields at once. The hash of two
sequences put together follows from their hashes and the length of the second alone, so prefixes of a
sequence with another head can be hashed without building it. Four values below 2**31 are kept as two 64-bit
integers.
"""

from __future__ import annotations

import numpy as np

PRIMES = np.array([2147483647, 2147483629, 2147483587, 2147483579], dtype=np.int64)[:, None]
LOW = np.int64((1 << 31) - 1)


class PrefixHash:
    """Arithmetic on hashes: int64 arrays of shape (4, n). Another ``seed`` gives other, independent hashes."""

    def __init__(self, seed: int = 0, primes: np.ndarray = PRIMES) -> None:
        self.primes = primes
        self.base = np.random.default_rng(seed).integers(2, primes - 1)
        self.inverse = np.array([[pow(int(b), -1, int(p))] for b, p in zip(self.base[:, 0], primes[:, 0], strict=True)])
        self.up = self.down = np.ones((4, 1), dtype=np.int64)

    def elements(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Hashes of sequences of one element, from two 62-bit halves of its digest."""
        return np.stack([high >> 31, high & LOW, low >> 31, low & LOW]) % self.primes

    def power(self, exponents: np.ndarray) -> np.ndarray:
        """The base to non-negative exponents, by repeated squaring."""
        out, square, rest = np.ones((4, len(exponents)), dtype=np.int64), self.base, exponents.copy()
        while rest.any():
            out = np.where(rest & 1, out * square % self.primes, out)
            square, rest = square * square % self.primes, rest >> 1
        return out

    def join(self, first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
        """Hashes of sequences put together."""
        return (first * self.power(second_length) + second) % self.primes

    def prefixes(self, elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes of sequences laid end to end; ``starts`` gives for each element where its sequence begins."""
        n = elements.shape[1]
        if n > self.up.shape[1]:
            steps = np.arange(n)
            self.up = self.power(steps)
            down = PrefixHash.__new__(PrefixHash)
            down.primes, down.base = self.primes, self.inverse
            self.down = down.power(steps)
        sums = np.zeros((4, n + 1), dtype=np.int64)
        np.cumsum(elements * self.down[:, :n] % self.primes, axis=1, out=sums[:, 1:])
        return (sums[:, 1:] - sums[:, starts]) % self.primes * self.up[:, :n] % self.primes


def pack(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes[0] << 31 | hashes[1], hashes[2] << 31 | hashes[3]


def unpack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return np.stack([high >> 31, high & LOW, low >> 31, low & LOW])
