from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    path = []
    for nodes in levels[:-1]:
        first = place - place % 8
        path.append((nodes[first:place], nodes[place + 1 : first + 8]))
        place //= 8
    return path


def _expected(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"]))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _levels([leaf for *_, leaf in sorted(groups[n])]) for n in names}
    top = _levels([trees[n][-1][0] for n in names])
    out = {}
    for at, name in enumerate(names):
        for place, (has_id, doc_id, leaf) in enumerate(sorted(groups[name])):
            path = _siblings(trees[name], place) + _siblings(top, at)
            others = _hash(*(d for before, after in path for d in before + after))
            out.setdefault((doc_id if has_id else None, leaf), []).append((trees[name][-1][0], top[-1][0], others))
    return out


@pytest.mark.parametrize("langs", [1, 3, 11])
def test_manifest_matches_brute_force(spark, monkeypatch, langs):
    monkeypatch.setattr(manifest, "LEVELS", 2)  # blocks of 64, so that a few hundred rows need several passes
    monkeypatch.setattr(manifest, "BLOCK", 64)
    lang = lambda i: None if langs > 1 and i % 3 else f"l{i % langs}"
    rows = [(i * 7 % 601, f"text É {i}", lang(i), i) for i in range(601)] + [(None, None, None, 1), (5, "x", "l0", 2), (5, "x", "l0", 2)]
    rows = [{"doc_id": a, "text": b, "lang": c, "tree": d, "leaf": _leaf([a, c, b])} for a, b, c, d in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tree long, leaf string").repartition(5)
    own = manifest.leaf(F.col("doc_id"), F.col("lang"), F.col("text"))
    built = manifest.build_manifest(docs, "lang", "doc_id")
    assert built.columns == [*docs.columns, "path", "subroot", "root"]
    got = built.select(
        "*", own.alias("own"), manifest.proof(F.col("path")).alias("proof"), manifest.folded_root(F.col("leaf"), F.col("path")).alias("folded")
    ).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.own == r.leaf and r.folded == r.root
        assert (r.subroot, r.root, r.proof) in expected[(r.doc_id, r.leaf)]


def test_job_finds_changed_documents(spark, sf001):
    got = jobs.verified_manifest(spark, sf001).collect()
    docs = [r.asDict() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = [{**d, "leaf": _leaf([d[f] for f in FIELDS])} for d in docs]
    expected, text = _expected(rows), {d["doc_id"]: d["text"] for d in docs}
    assert len(got) == len(docs)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256) in expected[(r.doc_id, r.leaf)]
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text[r.doc_id] or "")
        assert r.verified == (not changed)


def test_empty_table_has_no_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.build_manifest(docs, "lang", "doc_id").count() == 0
