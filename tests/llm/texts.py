"""Small made-up documents for the tests of this folder, odd rows among them."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, norm string, node long"  # the last two clash with names used inside

ODD = [
    (None, "a row without an id stands here alone", "a", "x", 1),
    (901, None, "a", None, None),
    (902, "", None, "x", 1),
    (903, " \n\t ", "b", "x", 1),
    (904, "one", "b", "x", 1),
    (904, "one", "b", "x", 1),
    (905, "ß É K 中文 🙂", "c", "x", 1),
    (906, "word " * 30_000, "c", "x", 1),
]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(SMALL))


def sentence(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(n)]
