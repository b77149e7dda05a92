"""Marked places in texts, shared by the scans for personal data and secrets.

A span is (kind, start, end) with positions in code points and an exclusive end.
Lists of spans are written as ``kind:start:end`` joined by commas, ordered by start and
then by the order of the kinds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

Span = tuple[str, int, int]


def joined(spans: Iterable[Span], kinds: list[str]) -> str:
    place = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], place[s[0]], s[2])))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
