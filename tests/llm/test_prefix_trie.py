from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, prefix_trie
from shelfmark.llm.prefix_hash import PrefixHash
from tests.llm.texts import WORD

SCHEMA = "conv_id long, turn int, role string, text string, depth string, a long"  # the last two clash with names used inside


def _expected(rows) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    head = lambda c: zlib.crc32(str(c).encode()) % 4
    rebuilt = {c: own.get(c - c % 20, [])[: head(c)] + turns[head(c) :] for c, turns in own.items()}
    nodes = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            nodes[tuple(rebuilt[c][:d])].append(c)
    children = defaultdict(list)
    for n in nodes:
        if n:
            children[n[:-1]].append(n)

    sums = {}
    for n in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[n]) - 1) * len(WORD.findall(n[-1][1])) if n else 0
        below = [sums[c] for c in children[n]]
        sums[n] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            m[0], len(n), nodes[n[:-1]][0] if n else -1, len(m), len(children[n]), *sums[n],
            hashlib.sha256(",".join(str(c) for c in m if len(rebuilt[c]) == len(n)).encode()).hexdigest(),
        )
        for n, m in nodes.items()
    )


def _rows(frame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def _trie(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(6)
    conv_id = F.col("conv_id")
    return prefix_trie.prefix_trie(turns, conv_id - conv_id % 20, F.crc32(conv_id.cast("string").cast("binary")) % 4)


@pytest.mark.parametrize("chunk", [3, prefix_trie.CHUNK])
def test_trie_matches_brute_force(spark, monkeypatch, chunk):
    """Made-up chat turns: few different texts, a missing opener, one very long conversation, odd rows."""
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["yes", "no way ", None])) for c in range(1, 70) for t in range(rng.randrange(7))]
    rows += [(c, t, "user", "yes") for c in (100, 101, 102) for t in range(4)] + [(60, t, "user", f"turn {t}") for t in range(10, 400)]
    rows += [(None, 0, "user", "yes"), (64, None, "user", "first of all"), (1001, 0, "", "")]
    assert _rows(_trie(spark, rows)) == _expected(rows)


def test_colliding_hashes_are_hashed_again(spark, monkeypatch):
    made = []

    class Colliding(PrefixHash):
        def __init__(self, seed: int) -> None:
            super().__init__(seed)
            made.append(seed)
            if seed == 0:
                self.elements = lambda high, low: np.ones((4, len(high)), dtype=np.int64)

    monkeypatch.setattr(prefix_trie, "PrefixHash", Colliding)
    rows = [(c, t, "user", f"{c % 3} {t}") for c in range(1, 9) for t in range(3)]
    assert _rows(_trie(spark, rows)) == _expected(rows)
    assert made == [0, 1]


def test_empty_table_has_no_nodes(spark):
    assert _trie(spark, []).count() == 0


def test_job_matches_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert _rows(jobs.conversation_prefixes(spark, sf001)) == _expected(rows)
