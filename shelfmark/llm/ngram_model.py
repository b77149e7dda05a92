"""A word bigram model of the corpus, and the probability it gives to each document.

Words and bigrams are counted over all training documents, and every count is used, however rare. A token's probability
is its bigram's share of what followed the word before, smoothed by single-word probabilities.

Bigram counts are held in log-frequency Bloom filters and read by repeated probes. One filter with the common
bigrams goes to all workers. Its size is bounded for any corpus, since no more than n keys can make up one in n of all bytes.
The others are spread by hash over parts, as many as the corpus needs to keep each part's filter small. A block of
texts sends each part one packed list of the bigrams it asks for, gets their levels back and is scored as a whole.
Word counts take the same way, but exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.frequency_filter import FrequencyFilter, middle_of
from shelfmark.llm.words import Block, HashSet, blocks, mix
from shelfmark.session import ensure_checkpoint_dir

COMMON = 1 << 22  # keys with one occurrence in so many bytes of text, or more, are broadcast
COMMON_PROBES = 10  # a false answer there would turn an unseen bigram into a common one
PART_BYTES = 1 << 24  # of text for each part
MERGE_AT = 1 << 21  # keys waiting to be added up in a task
END = np.uint64(0x5D1E0F3A7C2B4961)  # the token after each text's last word
HELD_BACK = 300.0  # pseudo-count that keeps some probability for unseen followers


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the block's tokens, an end after each text, and the offsets of the texts in them."""
    words = np.insert(block.words(), block.word_offsets[1:], END)
    return words, block.word_offsets + np.arange(len(block) + 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A 48-bit hash of each token and the one before, in the upper bits; an end stands before each text's first, as every text closes with one."""
    return mix(mix(np.roll(tokens, 1)) + tokens) & np.uint64(2**64 - 2**16)


def _short(pairs: np.ndarray) -> np.ndarray:
    """The six bytes of each bigram hash that are in use, one row each."""
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]


def _whole(sent: np.ndarray) -> np.ndarray:
    """The bigram hashes whose bytes in use were sent."""
    out = np.zeros((len(sent) // 6, 8), dtype=np.uint8)
    out[:, 2:] = sent.reshape(-1, 6)
    return out.view("<u8").ravel()


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted keys, and their number; a part is a range of hashes."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the values from ``cuts[i]`` up to ``cuts[i + 1]``."""
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    offsets = (cuts * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _values(column: pa.Array, row: int, kind: type) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), dtype=kind)


class _Tally:
    """Adds up counts of keys that come in pieces; memory grows with the distinct keys only."""

    def __init__(self) -> None:
        self.pieces = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.pieces.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(MERGE_AT, len(self.pieces[0][0])):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys and their counts."""
        keys, counts = (np.concatenate(x) for x in zip(*self.pieces, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.pieces, self.waiting = [(keys[first], np.add.reduceat(counts, first) if len(first) else counts)], 0
        return self.pieces[0]


def _count(texts: DataFrame, parts: int, least: int) -> DataFrame:
    """One row per part: its word counts, the filter of its bigram counts, and the keys that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                tokens = _tokens(block)[0]
                columns = [pa.array(np.arange(parts))]
                for found, sent in ((tokens, np.asarray), (_pairs(tokens), _short)):
                    keys, n = np.unique(found, return_counts=True)
                    cuts = _cuts(keys, parts)
                    columns += [_packed(sent(keys), cuts), _packed(n.astype(np.uint32), cuts)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "words", "word_n", "pairs", "pair_n"])

    def store(part: int, words: _Tally, pairs: _Tally) -> pa.RecordBatch:
        (words, word_n), (pairs, pair_n) = words.merged(), pairs.merged()
        often, pair_often = word_n >= least, pair_n >= least
        values = {
            "words": words, "word_n": word_n, "pairs": FrequencyFilter(pairs, pair_n).bits,
            "common": words[often], "common_n": word_n[often], "common_pairs": pairs[pair_often], "common_pair_n": pair_n[pair_often],
        }
        numbers = {"part": part, "total": int(word_n.sum()), "different": len(words)}
        return pa.RecordBatch.from_pydict({k: pa.array([v]) for k, v in numbers.items()} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in values.items()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, pairs = None, _Tally(), _Tally()
        for batch in batches:
            for row, now in enumerate(batch.column("part").to_pylist()):
                if now != part:
                    if part is not None:
                        yield store(part, words, pairs)
                    part, words, pairs = now, _Tally(), _Tally()
                words.add(_values(batch.column("words"), row, np.uint64), _values(batch.column("word_n"), row, np.uint32))
                pairs.add(_whole(_values(batch.column("pairs"), row, np.uint8)), _values(batch.column("pair_n"), row, np.uint32))
        if part is not None:
            yield store(part, words, pairs)

    sent = texts.select("text").mapInArrow(count, "part long, words binary, word_n binary, pairs binary, pair_n binary")
    return sent.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part").mapInArrow(
        merge,
        "part long, total long, different long, words binary, word_n binary, pairs binary, "
        "common binary, common_n binary, common_pairs binary, common_pair_n binary",
    )


@dataclass
class Common:
    """Counts of the words and bigrams that all workers know, and the totals over all training tokens."""

    words: HashSet
    word_n: np.ndarray
    pairs: FrequencyFilter
    least: int
    total: int
    different: int

    @classmethod
    def gather(cls, stores: DataFrame, least: int) -> Common:
        total, different = stores.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()
        rows = stores.filter("length(common) + length(common_pairs) > 0").select("common", "common_n", "common_pairs", "common_pair_n").collect()
        joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), dtype=kind)
        words = joined("common", np.uint64)
        pairs = FrequencyFilter(joined("common_pairs", np.uint64), joined("common_pair_n", np.int64) / least, COMMON_PROBES)
        return cls(HashSet(words), joined("common_n", np.int64)[np.argsort(words)], pairs, least, total, different)


def _name(block: Block) -> int:
    """A number made from the block's texts; blocks of equal texts ask for the same and share their answers."""
    content = hashlib.blake2b(block.data, digest_size=8)
    content.update(block.text_offsets)
    return int.from_bytes(content.digest(), "little", signed=True)


class _Lookups:
    """The distinct words and bigrams of a block, with the counts of the common ones and the rest to ask for."""

    def __init__(self, block: Block, common: Common) -> None:
        tokens, self.offsets = _tokens(block)
        self.words, self.word_at = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair_at = np.unique(_pairs(tokens), return_inverse=True)
        self.word_n = np.zeros(len(self.words), dtype=np.int64)
        known, place = common.words.find(self.words)
        self.word_n[known] = common.word_n[place]
        self.pair_n = middle_of(common.pairs.levels(self.pairs), common.least)
        self.open_words, self.open_pairs = np.flatnonzero(self.word_n == 0), np.flatnonzero(self.pair_n == 0)

    def scores(self, unit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: tokens seen in training, base score and score."""
        alone, before = (self.word_n + 1) * unit, np.log10(1 + self.word_n / HELD_BACK)
        # Every token also is the context of one other in its text, so the context's part can be added at the token itself.
        n = self.word_n[self.word_at]
        pair_n = np.minimum(self.pair_n[self.pair_at], np.minimum(n, np.roll(n, 1)))  # no bigram occurs more often than its words
        score = np.log10(alone[self.word_at] + pair_n / HELD_BACK) - before[self.word_at]
        first = self.offsets[:-1]
        return tuple(np.add.reduceat(x, first) for x in ((n > 0).astype(np.int64), np.log10(alone)[self.word_at], score))


def _answers(marked: DataFrame, stores: DataFrame, parts: int, common: Column) -> DataFrame:
    """block, part, words, pairs: the counts of the words and the levels of the bigrams that a block asks a part for."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = _Lookups(block, common.value)
                words, pairs = found.words[found.open_words], found.pairs[found.open_pairs]
                columns = [pa.array(np.full(parts, _name(block))), pa.array(np.arange(parts)), _packed(words, _cuts(words, parts)), _packed(_short(pairs), _cuts(pairs, parts))]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "words", "pairs"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, word_n, pairs = None, None, None, None
        for batch in batches:
            column = {name: batch.column(name) for name in ("words", "word_n", "pairs")}
            rows, answers = [], ([], [])
            for row, (now, stored) in enumerate(zip(batch.column("part").to_pylist(), batch.column("stored").to_pylist(), strict=True)):
                if stored:
                    part, words, word_n = now, _values(column["words"], row, np.uint64).copy(), _values(column["word_n"], row, np.int64).copy()
                    pairs = FrequencyFilter.from_bits(_values(column["pairs"], row, np.uint8).copy())
                    continue
                asked, asked_pairs = _values(column["words"], row, np.uint64), _whole(_values(column["pairs"], row, np.uint8))
                n, levels = np.zeros(len(asked), dtype=np.uint32), np.zeros(len(asked_pairs), dtype=np.uint8)
                if now == part:  # else no training text has anything of this part
                    if len(words):
                        place = np.minimum(np.searchsorted(words, asked), len(words) - 1)
                        n = np.where(words[place] == asked, word_n[place], 0).astype(np.uint32)
                    levels = pairs.levels(asked_pairs).astype(np.uint8)
                rows.append(row)
                answers[0].append(n.tobytes())
                answers[1].append(levels.tobytes())
            kept = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ("block", "part")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(a, pa.binary()) for a in answers)], names=["block", "part", "words", "pairs"])

    nothing = F.lit(None)
    asked = marked.select("text").mapInArrow(ask, "block long, part long, words binary, pairs binary")
    rows = stores.select(nothing.cast("long").alias("block"), "part", F.lit(True).alias("stored"), "words", "word_n", "pairs").unionByName(
        asked.select("block", "part", F.lit(False).alias("stored"), "words", nothing.cast("binary").alias("word_n"), "pairs")
    )
    ordered = rows.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", F.desc("stored"))
    return ordered.mapInArrow(answer, "block long, part long, words binary, pairs binary")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words between white space, A-Z as a-z, and one end per text; null and empty texts have only
    the end. The model learns from the rows for which ``held_out`` is false or null. ``n_known``
    counts tokens seen in training, ``base_score`` sums log10((c + 1) / (N + V + 1)) over
    the tokens, with c, N and V the token's, all and the distinct tokens of training; ``score`` is the model's log10
    probability of the text. Without training rows both use zero counts.

    ``docs`` is read several times and must give its rows in the same order each time, as stored tables do; otherwise
    the job stops with an error.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = marked.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    parts, least = size // PART_BYTES + 1, size // COMMON + 1
    stores = _count(marked.filter("NOT held_out"), parts, least).checkpoint()
    known = Common.gather(stores, least)
    common, unit = docs.sparkSession.sparkContext.broadcast(known), 1.0 / (known.total + known.different + 1)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                lists = [
                    pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([batch.column(c).slice(block.first, len(block))]))
                    for c in ("doc_id", "held_out", "text")
                ]
                yield pa.RecordBatch.from_arrays([pa.array([_name(block)]), *lists], names=["block", "doc_id", "held_out", "text"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers = None, []
        for batch in batches:
            for row, (now, part) in enumerate(zip(batch.column("block").to_pylist(), batch.column("part").to_pylist(), strict=True)):
                if now != block:
                    block, answers = now, {}
                if part is not None:
                    answers[part] = [_values(batch.column(name), row, kind).copy() for name, kind in (("words", np.uint32), ("pairs", np.uint8))]
                    continue
                if len(answers) < parts:
                    raise RuntimeError("The documents came in another order when read again; store them as a table first")
                ids, held, texts = (batch.column(name)[row].values for name in ("doc_id", "held_out", "text"))
                found = _Lookups(next(blocks(texts, block_bytes=1 << 62)), common.value)
                words, pairs = (np.concatenate(x) for x in zip(*(answers[p] for p in range(parts)), strict=True))
                found.word_n[found.open_words], found.pair_n[found.open_pairs] = words, middle_of(pairs.astype(np.int64))
                n_known, base, total = found.scores(unit)
                yield pa.RecordBatch.from_arrays(
                    [ids, held, *map(pa.array, (np.diff(found.offsets), n_known, np.full(len(ids), known.total), base, total))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    packed = marked.mapInArrow(pack, f"block long, doc_id array<{id_type}>, held_out array<boolean>, text array<string>")
    rows = _answers(marked, stores, parts, common).unionByName(packed, allowMissingColumns=True)
    return rows.repartition(parts, "block").sortWithinPartitions("block", F.asc_nulls_last("part")).mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
