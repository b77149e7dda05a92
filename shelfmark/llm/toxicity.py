"""Toxicity of documents, scored by matched clauses.

Insults are learned from labelled documents: whole words and word beginnings that stand in toxic
documents far more often than chance explains. The grammar of :mod:`clauses` weighs them in their clause,
by who is addressed, negation and reported speech. A logistic curve turns a document's sum into a score.

Learning reads a bounded sample of the labelled rows, scoring reads all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm import clauses
from shelfmark.llm.words import PUNCTUATION, Block, HashSet, blocks, hash_words

SAMPLE_ROWS = 10_000
BEGINNINGS = range(4, 11)  # bytes of word beginnings that may be learned, besides whole words
LEAST_EVIDENCE = 12.0  # log-likelihood ratio by which a feature must beat chance
MOST_INSULTS = 20_000
_CLAUSE_END = np.isin(np.arange(256), [ord(c) for c in ".!?;\n"])
# Start of the fit: intercept, slope of the log sum, slope of the sum per hundred words.
PRIOR = np.array([-3.0, 2.0, 1.0])


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word indexes and hashes: all words, then their beginnings of each length (cut between characters only)."""
    yield np.arange(len(block.starts)), block.words()
    lengths = block.ends - block.starts
    for n in BEGINNINGS:
        at = np.flatnonzero(lengths > n)
        at = at[block.data[block.starts[at] + n] & 0xC0 != 0x80]
        yield at, block.hash_bytes(block.starts[at], block.starts[at] + n) ^ np.uint64(n)


@dataclass
class Lexicon:
    """Learned insults with weights, and the grammar's own words, by hash."""

    insults: HashSet
    weights: np.ndarray
    fixed: HashSet
    fixed_symbols: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, weights: np.ndarray) -> Lexicon:
        order = np.argsort(hashes)
        own: dict[int, int] = {}
        for symbol, words in (
            (clauses.TARGET, clauses.TARGETS),
            (clauses.NEGATION, clauses.NEGATIONS),
            (clauses.REPORT, clauses.REPORTS),
            (clauses.THREAT, clauses.THREATS),
        ):
            own |= {int(hash_words(w)[0]): symbol for w in words}
        fixed = HashSet(np.array(list(own), dtype=np.uint64))
        return cls(HashSet(hashes), weights[order], fixed, np.array([own[int(h)] for h in fixed.hashes]))

    def sums(self, column: pa.Array) -> np.ndarray:
        """For each text: the sum of its clauses' scores, and its number of words."""
        out = np.zeros((len(column), 2))
        for block in blocks(column, PUNCTUATION):
            out[block.first : block.first + len(block), 1] = np.diff(block.word_offsets)
            symbols = np.zeros(len(block.starts), dtype=np.int64)
            weights = np.zeros(len(block.starts))
            at, place = self.fixed.find(block.words())
            symbols[at] = self.fixed_symbols[place]
            weights[symbols == clauses.THREAT] = 1.0
            for words, hashes in _features(block):
                at, place = self.insults.find(hashes)
                np.maximum.at(weights, words[at], self.weights[place])
                symbols[words[at]] = clauses.INSULT
            self._add_clauses(block, symbols, weights, out)
        return out

    def _add_clauses(self, block: Block, symbols: np.ndarray, weights: np.ndarray, out: np.ndarray) -> None:
        marks = np.flatnonzero(symbols)
        if not (symbols[marks] >= clauses.INSULT).any():
            return
        ends = np.concatenate([[0], np.cumsum(_CLAUSE_END[block.data])])
        text = np.searchsorted(block.word_offsets, marks, side="right") - 1
        clause = ends[block.starts[marks]]
        cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(clause) != 0)) + 1
        firsts, lasts = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(marks)]])
        attacks = np.concatenate([[0], np.cumsum(symbols[marks] >= clauses.INSULT)])
        for a, b in zip(firsts, lasts, strict=True):
            if attacks[b] > attacks[a]:
                some = marks[a:b]
                score = clauses.clause_score(symbols[some].tolist(), some.tolist(), weights[some].tolist())
                out[block.first + text[a], 0] += score


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, toxic, part) of about ``rows`` labelled documents, chosen by a hash of doc_id."""
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    few = known.filter(place < int(share * 1_000_000)).withColumn("part", F.pmod(place, F.lit(4)))
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "toxic", "part")


def _count_features(sample: DataFrame) -> DataFrame:
    """feature, toxic, clean: in how many texts of either label a word or beginning stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch.column("text"), PUNCTUATION):
                found: dict[bool, list[np.ndarray]] = {True: [], False: []}
                parts = list(_features(block))
                for i in range(len(block)):
                    a, b = block.word_offsets[i : i + 2]
                    own = [h[np.searchsorted(at, a) : np.searchsorted(at, b)] for at, h in parts]
                    found[bool(toxic[block.first + i])].append(np.unique(np.concatenate(own)))
                for label, hashes in found.items():
                    values, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]), return_counts=True)
                    none = np.zeros(len(values), dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values.view(np.int64)), pa.array(counts if label else none), pa.array(none if label else counts)],
                        names=["feature", "toxic", "clean"],
                    )

    counted = sample.select("text", "toxic").mapInArrow(run, "feature long, toxic long, clean long")
    return counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_insults(sample: DataFrame) -> Lexicon:
    """Words and beginnings that mark toxic texts, at most ``MOST_INSULTS``, with weights between 0 and 1."""
    toxic, clean = sample.agg(F.expr("count_if(toxic = 1)"), F.expr("count_if(toxic = 0)")).first()
    if not toxic or not clean:
        return Lexicon.build(np.zeros(0, dtype=np.uint64), np.zeros(0))
    chance = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / n
    part = lambda count, seen, expected: F.when(count > 0, count * F.log(seen / expected)).otherwise(0.0)
    evidence = part(F.col("toxic"), share, chance) + part(F.col("clean"), 1 - share, 1 - chance)
    rows = (
        _count_features(sample)
        .withColumns({"evidence": evidence, "share": share})
        .filter((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("share") > 0.5))
        .orderBy(F.desc("evidence"), "feature")
        .limit(MOST_INSULTS)
        .select("feature", "share")
        .toPandas()
    )
    return Lexicon.build(rows["feature"].to_numpy(np.int64).view(np.uint64), rows["share"].to_numpy(float))


def _inputs(sums: np.ndarray) -> np.ndarray:
    total, words = sums[:, 0], np.maximum(sums[:, 1], 1.0)
    return np.stack([np.ones(len(sums)), np.log1p(total), np.minimum(100.0 * total / words, 5.0)], axis=1)


def fit_curve(sums: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``PRIOR`` where rows are few."""
    x, curve = _inputs(sums), PRIOR.copy()
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-x @ curve))
        slope = x.T @ (toxic - p) - (curve - PRIOR)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3)
        curve = curve + np.linalg.solve(bend, slope)
    return curve


@dataclass
class Judge:
    """What was learned: the lexicon of the grammar and the curve from clause sums to scores."""

    lexicon: Lexicon
    curve: np.ndarray

    def judge(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score and clause sum of each text."""
        sums = self.lexicon.sums(column)
        return 1.0 / (1.0 + np.exp(-_inputs(sums) @ self.curve)), sums[:, 0]


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> Judge:
    """Learn from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; other values and rows without doc_id are left out). Only labels
    for which ``may_learn`` holds, an expression on doc_id, are learned from, and of those about
    ``sample_rows``: three quarters for the insults, the rest for the curve. Without any toxic and
    clean label only the grammar's own threats count.
    """
    sample = _sample(docs, labels if may_learn is None else labels.filter(may_learn), sample_rows)
    lexicon = learn_insults(sample.filter("part > 0"))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = shared.value.sums(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(both[:, 0]), pa.array(both[:, 1])], names=["toxic", "total", "words"])

    held = (
        sample.filter("part = 0")
        .select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(sums, "toxic int, total double, words double")
        .toPandas()
    )
    return Judge(lexicon, fit_curve(held[["total", "words"]].to_numpy(float), held["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, judge: Judge) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1), predicted (1 from 0.5 on), clause_sum.

    Scores depend on the text alone. Null and empty texts get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, total = shared.value.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(total)],
                names=["doc_id", "score", "predicted", "clause_sum"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, predicted int, clause_sum double")


def drop_toxic(docs: DataFrame, judge: Judge) -> DataFrame:
    """The rows whose text scores below 0.5, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.judge(batch.column("text"))[0] < 0.5))

    return docs.mapInArrow(run, docs.schema)
