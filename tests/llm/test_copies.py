from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from shelfmark.llm import near_copies as module
from shelfmark.llm.components import components
from shelfmark.llm.exact_copies import drop_exact_copies, exact_groups
from shelfmark.llm.near_copies import drop_near_copies, near_copies, partial_keys
from tests.llm.texts import ODD, SCHEMA, sentence, words


def _exact_rows():
    return [*ODD, (7, "same  text", "a", "", 0), (3, "same\ttext", "b", "", 0), (9, "same text ", "b", "", 0), (5, "same\n text", "c", "", 0)]


def test_exact_groups_match_brute_force(spark):
    rows = _exact_rows()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(plain(text), []).append(i)
    expected = []
    for i, text, *_ in rows:
        ids = groups[plain(text)]
        keep = min((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    order = lambda r: str(r)
    docs = spark.createDataFrame(rows, SCHEMA)
    for content_hash in (F.md5, lambda text: F.length(text) % 2):  # the second makes most texts collide
        got = [tuple(r) for r in exact_groups(docs, content_hash=content_hash).collect()]
        assert sorted(got, key=order) == sorted(expected, key=order)


def test_one_whole_row_stays_of_each_exact_group(spark):
    docs = spark.createDataFrame(_exact_rows(), SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 3, 9, 901, 903, 904, 905, 906]
    assert next(r for r in rows if r.doc_id == 3).text == "same\ttext"
    assert drop_exact_copies(docs.limit(0)).count() == 0


def _components(links: set[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = {(i, i + 1) for i in range(20)} | {(100, n) for n in range(101, 140)} | {(50, 49), (49, 48), (50, 48)}
    nodes = sorted({n for link in links for n in link})
    got = {r.node: r.component for r in components(spark.createDataFrame(list(links), "a long, b long")).collect()}
    assert got == _components(links, nodes)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def _near_rows():
    rng, rows = random.Random(3), []
    for group in range(12):
        base = sentence(rng, 120)
        for copy in range(12):  # edits put copies on both sides of the limit, and many meet under one pivot
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(len(text))] = f"edit{rng.randrange(4)}"
            rows.append((800 - len(rows), " ".join(text[: 120 - 3 * (group % 3) * copy]), "a", "", 0))
    return [*rows, (2000, rows[0][1].upper(), "a", "", 0), (2001, "only four words here", "b", "", 0), (1500, "Only four  words here", "b", "", 0)]


def test_near_copies_match_all_pairs(spark):
    rows = [r for r in [*ODD, *_near_rows()] if r[0] is not None]
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    links = {
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    }
    expected = _components(links, ids)
    got = near_copies(spark.createDataFrame([*rows, ODD[0]], SCHEMA)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], r.doc_id == expected[r.doc_id])


def _pairs_tried(spark, monkeypatch, size: int) -> int:
    """Pairs compared beside those with the pivot, for near copies of one text and as many texts that just fail to be."""
    tried, possible = [], module._still_possible
    monkeypatch.setattr(module, "_still_possible", lambda *args: tried.append(possible(*args).checkpoint()) or tried[-1])
    rng, rows = random.Random(8), []
    base = sentence(rng, 150)
    for i in range(2 * size):
        text = list(base)
        for place in rng.sample(range(5, 145), 1 if i < size else 5):
            text[place] = f"edit{rng.randrange(3)}" if i < size else f"edit{i}"
        rows.append((i, " ".join(text)))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).filter("component_id = 0").count()
    assert got >= size
    return tried[-1].count()


def test_texts_beside_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    few, many = (_pairs_tried(spark, monkeypatch, size) for size in (50, 200))
    assert few <= 50 and many <= 200


def test_rows_that_share_a_doc_id_count_as_one_document(spark):
    a, b = ("one two three four five six", "seven eight nine ten eleven twelve")
    docs = spark.createDataFrame([(5, a), (5, b), (5, None), (3, b), (9, a)], "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == {(5, 2, 3), (5, 0, 5), (3, 2, 3), (9, 2, 3)}


def test_near_copies_go_and_columns_stay(spark):
    docs = spark.createDataFrame([*ODD, *_near_rows()], SCHEMA)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    expected = near_copies(docs).filter("kept").count()
    assert kept.count() == expected
    assert near_copies(docs.limit(0)).count() == 0


def test_training_corpus_keeps_one_of_copies_that_agree_by_80_percent(spark):
    rows = []
    for i in range(30):
        text = [f"w{i}x{n}" for n in range(104)]  # 100 shingles, of which the shorter text has 78 to 84
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[: 82 + i % 7]))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in rows if d % 2 == 0 or d // 2 % 7 < 2}


def test_lower_limits_get_more_partial_keys():
    for percent in (60, 80, 85, 100):
        assert 1 - (1 - (1 - (percent / 100) ** 3) ** partial_keys(percent)) ** 2 <= 0.001
