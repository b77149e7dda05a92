"""Language model, leaks, toxicity and mixing. The insults here are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import clauses, leaks, mixing, ngram_model, toxicity
from shelfmark.llm.frequency_filter import STEP, FrequencyFilter
from tests.llm.texts import ODD, SCHEMA, sentence, words


def test_filter_keeps_counts_to_a_step_and_rarely_invents_any():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 2**63, 20_000, dtype=np.uint64), rng.zipf(1.5, 20_000).clip(1, 10**9)
    held = FrequencyFilter(keys, counts)
    got = held.counts(keys)
    assert (got > counts / STEP * (1 - 1e-9)).all() and (got <= counts * 1.0001).mean() > 0.95
    assert (held.counts(rng.integers(0, 2**63, 20_000, dtype=np.uint64)) > 0).mean() < 0.05


@pytest.mark.parametrize("common, part_bytes", [(50, 1 << 15), (ngram_model.COMMON, ngram_model.PART_BYTES)])  # many parts, and one
def test_base_score_is_exact_and_the_model_does_better_on_held_out_texts(spark, monkeypatch, common, part_bytes):
    monkeypatch.setattr(ngram_model, "COMMON", common)
    monkeypatch.setattr(ngram_model, "PART_BYTES", part_bytes)
    rng = random.Random(2)
    rows = [(i, " ".join(w for x in sentence(rng, 80) for w in (x, "of", "the")).title(), "a", "", 0) for i in range(120)]
    docs = spark.createDataFrame([*ODD, *rows], SCHEMA)
    held = lambda i: i is not None and i % 7 == 2
    texts = [(i, [*words(t), "\0"]) for i, t, *_ in [*ODD, *rows]]
    seen = Counter(w for i, t in texts if not held(i) for w in t)
    total = sum(seen.values())
    expected = Counter(
        (i, held(i), len(t), sum(w in seen for w in t), round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t), 4))
        for i, t in texts
    )
    got = ngram_model.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == expected
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)
    if common > 50:
        out = [r for r in got if r.held_out]
        assert sum(r.score for r in out) > sum(r.base_score for r in out)
    assert ngram_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("common, part_bytes", [(50, 1 << 15), (ngram_model.COMMON, ngram_model.PART_BYTES)])
def test_every_bigram_counts_however_rare(spark, monkeypatch, common, part_bytes):
    monkeypatch.setattr(ngram_model, "COMMON", common)
    monkeypatch.setattr(ngram_model, "PART_BYTES", part_bytes)
    rng = random.Random(9)
    rows = [*ODD, *((i, " ".join(sentence(rng, 60)), "a", "", 0) for i in range(60))]
    held = lambda i: i is not None and i % 7 == 2
    texts = [(i, ["\0", *words(t), "\0"]) for i, t, *_ in rows]
    single = Counter(w for i, t in texts if not held(i) for w in t[1:])
    double = Counter(p for i, t in texts if not held(i) for p in zip(t, t[1:]))
    unit, back = 1 / (sum(single.values()) + len(single) + 1), ngram_model.HELD_BACK
    chance = lambda v, w: (double[v, w] + back * (single[w] + 1) * unit) / (single[v] + back)
    order = lambda pair: (pair[0] is None, pair)
    expected = sorted(((i, sum(math.log10(chance(*p)) for p in zip(t, t[1:]))) for i, t in texts), key=order)
    rows = ngram_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 7 == 2).collect()
    got = sorted(((r.doc_id, r.score, r.n_tokens) for r in rows), key=order)
    assert [i for i, *_ in got] == [i for i, _ in expected]
    for (_, score, n), (_, exact) in zip(got, expected, strict=True):  # half a step of a count for each token, and a rare false answer
        assert abs(score - exact) <= n * math.log10(STEP) / 2 + 1
    sentences = lambda rows: sum(r[1] for r in rows if r[0] is not None and r[0] < 60)
    assert math.isclose(sentences(got), sentences(expected), rel_tol=0.01)


def _brute_alignment(a: list[int], b: list[int]) -> int:
    score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            score[i + 1][j + 1] = max(0, score[i][j] + (1 if x == y else -1), score[i][j + 1] - 1, score[i + 1][j] - 1)
    return max(map(max, score))


def test_alignment_matches_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        assert leaks.align(np.array(a), np.array(b))[0] == _brute_alignment(a, b)


def test_exact_and_edited_benchmark_items_are_found_however_common(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, 40, 10**6)) for i in range(6)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(items[1][1])]
    clean = [sentence(rng, 200, 10**6) for _ in range(20)]
    rows = [(i, " ".join(t), "a", "", 0) for i, t in enumerate(clean)]
    rows += [(100 + i, " ".join([*clean[i], *items[0][1]]), "a", "", 0) for i in range(20)]
    rows.append((200, ", ".join([*clean[0][:50], *edited, *clean[1][:9]]).upper(), "a", "", 0))
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in items), (None, "x y z"), (9, None), (10, "one")], "item_id long, text string")
    docs = spark.createDataFrame([*ODD, *rows], SCHEMA)
    got = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, benchmark).collect()}
    assert set(got) == {(100 + i, 0) for i in range(20)} | {(200, 1)}
    assert (got[100, 0].start_word, got[100, 0].end_word, got[100, 0].share) == (200, 240, 1.0)
    kept = leaks.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 21
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_copies_with_an_edit_every_few_words_are_found_without_an_intact_copy(spark):
    rng = random.Random(8)
    items = [(i, [f"w{rng.randrange(10**6)}" for _ in range(8 if i < 3 else 48)]) for i in range(9)]
    clean = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in items]
    edited = lambda i, t: [f"edit{n}" if n % (6 + i % 3) == 5 else w for n, w in enumerate(t)]  # made-up corruption
    docs = spark.createDataFrame([(i, " ".join([clean[i], *edited(i, t), clean[i]])) for i, t in items], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()} == {(i, i) for i, _ in items}
    assert leaks.drop_leaks(docs, benchmark).count() == 0


@pytest.mark.parametrize("every", [4, 5])
def test_edited_copies_beside_intact_ones_are_found(spark, every):
    rng = random.Random(every)
    items = [(i, [f"w{rng.randrange(10**6)}" for _ in range(40)]) for i in range(20)]
    edited = lambda t, shift: " ".join(f"edit{n}" if n % every == shift else w for n, w in enumerate(t))  # made-up corruption
    rows = [(100 * i + c, " ".join(t)) for i, t in items for c in range(3)]
    rows += [(100 * i + 10 + shift, edited(t, shift)) for i, t in items for shift in range(every)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()} == {(d, d // 100) for d, _ in rows}


def test_grammar_weighs_attacks_by_their_clause():
    insult = lambda *before: clauses.clause_score([*before, clauses.INSULT], list(range(len(before) + 1)), [0.0] * len(before) + [1.0])
    assert insult(clauses.TARGET) > insult() > insult(clauses.REPORT) > insult(clauses.NEGATION)
    far = clauses.clause_score([clauses.NEGATION, clauses.INSULT], [0, 9], [0.0, 1.0])
    assert far == insult()
    threat = lambda *before: clauses.clause_score([*before, clauses.THREAT], list(range(len(before) + 1)), [0.0] * len(before) + [1.0])
    assert threat(clauses.TARGET) > threat()


def test_toxicity_learned_on_one_part_holds_on_the_other(spark):
    rng, rows, labels = random.Random(6), [], []
    for i in range(800):
        text, toxic = sentence(rng, 60), i % 5 == 0
        if toxic:
            for _ in range(4):
                text.insert(rng.randrange(60), rng.choice(["blorf", "snarkel", "grumpfen", "grumpfling"]))
        rows.append((i, " ".join(text), "a", "", 0))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*ODD, *rows], SCHEMA)
    known = spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int")
    judge = toxicity.learn(docs, known, F.col("doc_id") < 500)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, judge).collect()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    right = sum(got[i].predicted == t for i, t in labels if i >= 500)
    assert right >= 295
    kept = toxicity.drop_toxic(docs, judge)
    assert kept.columns == docs.columns and kept.count() == docs.count() - sum(r.predicted for r in got.values())
    nothing = toxicity.learn(docs, known.limit(0))
    assert toxicity.score_toxicity(docs, nothing).filter("predicted = 1").count() == 0


def _targets(sizes: dict, most: int) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, total, full = {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        share = rest / open_weight if open_weight else 0
        more = {s for s in names if s not in full and weight[s] * share > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in full else weight[s] * share for s in names}
        full |= more


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(sentence(rng, int(rng.paretovariate(1.1) * 20) % 3000)), rng.choice(["a", "b", "b", "b", "c", "d", "é", None]), "", 0) for i in range(1500)]
    rows += [(5000 + i, "tiny text", "z", "", 0) for i in range(3)] + [(6000, "", "empty", "", 0)]
    docs = spark.createDataFrame([*ODD, *rows], SCHEMA)
    got = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = _targets(dict(sizes), 3)
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, expected[r.source], rel_tol=1e-9, abs_tol=1e-6)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 2)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, got))
    repeated = mixing.repeat_by_mix(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
