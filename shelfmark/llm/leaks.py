"""Benchmark items that leaked into training documents, also edited or paraphrased copies.

Seeds are runs of an item's words that some document has. The rarest run of every stretch, by its frequency over all
documents, leads straight to an alignment of the passage around it with the item (Smith-Waterman on words), and
the best local alignment decides. An edited copy may have lost just these runs while an intact copy keeps them. So
the other runs count as well, but a passage that only they point to is aligned only if it has enough of the item's words for a
leak. No alignment scores more than that number, so nothing is lost: any three unchanged words in a row are enough to be found.

Benchmark items are taken in blocks of bounded size. Each block is sent to all tasks and the documents are scanned
for it in place, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.words import PUNCTUATION, HashSet, blocks, grams

SEED_WORDS = 3
STRETCH = 3  # of so many consecutive runs the rarest is a leading seed
BLOCK_CHARACTERS = 20_000_000
LEAST_SHARE = 0.4  # of the item's words, as alignment score
ENOUGH_WORDS = 30  # an alignment of this score is a leak however long the item is


@dataclass
class Items:
    """Benchmark items of one block: their words and the places of their runs."""

    ids: np.ndarray
    words: list[np.ndarray]
    runs: HashSet
    run_items: np.ndarray  # for each place of a run, in order of the run's hash: item,
    run_places: np.ndarray  # word where it starts
    leads: np.ndarray  # and whether it is the rarest of a stretch;
    run_starts: np.ndarray  # where the places of each distinct run begin in those three

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(w) for w in self.words], dtype=np.int64)

    @classmethod
    def build(cls, ids: np.ndarray, texts: pa.Array) -> Items:
        words = [b.words()[b.word_offsets[i] : b.word_offsets[i + 1]] for b in blocks(texts, PUNCTUATION) for i in range(len(b))]
        found = [grams(w, SEED_WORDS) for w in words]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *found])
        items = np.repeat(np.arange(len(words)), [len(f) for f in found])
        places = np.concatenate([np.zeros(0, dtype=np.int64), *(np.arange(len(f)) for f in found)])
        return cls(ids, words, *cls._index(hashes, items, places, np.zeros(len(hashes), dtype=bool)))

    @staticmethod
    def _index(hashes: np.ndarray, items: np.ndarray, places: np.ndarray, leads: np.ndarray) -> tuple[HashSet, *tuple[np.ndarray, ...]]:
        order = np.argsort(hashes, kind="stable")
        runs = HashSet(hashes)
        return runs, items[order], places[order], leads[order], np.append(np.searchsorted(hashes[order], runs.hashes), len(hashes))

    def seeds(self, documents: np.ndarray) -> Items:
        """The items with only the runs that documents have, the rarest marked; ``documents`` counts each distinct run's documents."""
        of_run = np.repeat(np.arange(len(self.runs.hashes)), np.diff(self.run_starts))
        order = np.lexsort((self.run_places, self.run_items))
        item, place, run = self.run_items[order], self.run_places[order], of_run[order]
        rank = np.empty(len(documents), dtype=np.int64)
        rank[np.lexsort((self.runs.hashes, documents))] = np.arange(len(documents))
        rank[documents == 0] = len(documents)
        leads = np.zeros(len(order), dtype=bool)
        for first in np.flatnonzero(np.diff(item, prepend=-1)):
            last = first + int(np.searchsorted(item[first:], item[first], side="right"))
            for a in range(first, max(first + 1, last - STRETCH + 1)):
                leads[a + int(np.argmin(rank[run[a : min(a + STRETCH, last)]]))] = True
        known = documents[run] > 0
        index = self._index(self.runs.hashes[run[known]], item[known], place[known], leads[known])
        return Items(self.ids, self.words, *index)


def _hits(column: pa.Array, runs: HashSet) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text that has any of the runs: row, its words, places of the runs and which they are."""
    for block in blocks(column, PUNCTUATION):
        words = block.words()
        at, run = runs.find(grams(words, SEED_WORDS))
        text = np.searchsorted(block.word_offsets, at, side="right") - 1
        whole = at + SEED_WORDS <= block.word_offsets[text + 1]
        at, run, text = at[whole], run[whole], text[whole]
        cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1)) if len(text) else []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            first, last = block.word_offsets[text[a]], block.word_offsets[text[a] + 1]
            yield block.first + int(text[a]), words[first:last], at[a:b] - first, run[a:b]


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman with 1 for equal words and -1 for a changed, added or missing one: best score, and its ends in both."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best = (0, 0, 0)
    for i, word in enumerate(item):
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), top, i + 1)
    return best


def _regions(items: Items, places: np.ndarray, runs: np.ndarray, n_words: int) -> Iterator[tuple[int, int, int, bool]]:
    """Item, first and last word of the passages that seeds point to, and whether a leading one does; overlapping ones of an item are merged."""
    counts = np.diff(items.run_starts)[runs]
    at = np.repeat(items.run_starts[runs], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    item, start = items.run_items[at], np.repeat(places, counts) - items.run_places[at]
    order = np.lexsort((start, item))
    item, start, leads = item[order], start[order], items.leads[at][order]
    length = items.lengths[item]
    slack = length // 4 + 2
    opens = np.append(True, (item[1:] != item[:-1]) | (start[1:] - slack[1:] > (start + length + slack)[:-1]))
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(item)) - 1
    found = (item[first], np.maximum(0, (start - slack)[first]), np.minimum(n_words, (start + length + slack)[last]), np.logical_or.reduceat(leads, first))
    return zip(*(x.tolist() for x in found), strict=True)


def _find_block(docs: DataFrame, items: Items, least_share: float) -> DataFrame:
    context = docs.sparkSession.sparkContext
    every = context.broadcast(items.runs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(every.value.hashes), dtype=np.int64)
        for batch in batches:
            for _, _, _, runs in _hits(batch.column("text"), every.value):
                total[np.unique(runs)] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["run", "documents"])

    counted = docs.select("text").mapInArrow(count, "run long, documents long").groupBy("run").agg(F.sum("documents").alias("documents"))
    documents = np.zeros(len(items.runs.hashes), dtype=np.int64)
    rows = counted.toPandas()  # at most one row for each run of the block
    documents[rows["run"].to_numpy(np.int64)] = rows["documents"].to_numpy(np.int64)
    seeds = context.broadcast(items.seeds(documents))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = seeds.value
        for batch in batches:
            rows, found = [], []
            for row, words, places, runs in _hits(batch.column("text"), known.runs):
                for i, first, last, leads in _regions(known, places, runs, len(words)):
                    item = known.words[i]
                    least = min(least_share * len(item), ENOUGH_WORDS)
                    if not leads and np.isin(item, words[first:last]).sum() < least:
                        continue
                    score, end, item_end = align(words[first:last], item)
                    if score >= least:
                        back, length, _ = align(words[first : first + end][::-1], item[:item_end][::-1])
                        rows.append(row)
                        found.append((i, first + end - length, first + end, score, score / len(item)))
            item, start, end, score, share = np.array(found, dtype=float).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(known.ids[item.astype(np.int64)]),
                    *(pa.array(x.astype(np.int64)) for x in (start, end, score)),
                    pa.array(share),
                ],
                names=["doc_id", "item_id", "start_word", "end_word", "score", "share"],
            )

    kind = lambda c: docs.schema[c].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind('doc_id')}, item_id long, start_word long, end_word long, score long, share double"
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per document passage that copies a benchmark item: doc_id, item_id, start_word, end_word, score, share.

    Words are runs of letters and digits, A-Z as a-z, counted from 0; ``end_word`` is exclusive.
    ``score`` counts equal words less the changed, added and missing ones of the best alignment, ``share`` relates
    it to the item's length. A passage is reported from ``least_share`` on, or from ``ENOUGH_WORDS``
    for long items. Items with a null id or fewer than three words are not searched for; null and
    empty texts have no leaks. Without items or documents the result is empty.
    """
    known = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    characters = known.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = characters // BLOCK_CHARACTERS + 1
    found = []
    for part in range(parts):
        rows: pd.DataFrame = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").toPandas()
        items = Items.build(rows["item_id"].to_numpy(np.int64), pa.array(rows["text"], pa.string()))
        found.append(_find_block(docs, items, least_share))
    return reduce(DataFrame.unionAll, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents without those in which a benchmark item leaked; columns unchanged. Rows without doc_id are judged by their text too."""
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("doc_id"), "text")
    leaked = find_leaks(marked, benchmark, least_share).select("doc_id").distinct()
    return marked.join(leaked, "doc_id", "left_anti").select("row.*")
