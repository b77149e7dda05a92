"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct five-word shingles. Two small collections of partial keys, each made of a few
minhashes, are combined pairwise: every pair of a key from the first and one from the
second is a table key. That gives n squared tables for twice n partial keys. Documents that meet
under a table key are candidates, and links are confirmed on the full sets. The lower the similarity asked for, the more
partial keys are made, so that hardly a pair at the limit is missed.

Groups of thousands of near copies are not expanded into pairs. Documents with equal sets
are one node. The nodes under a table key are compared with one pivot, the node that shares most keys with others. What two
nodes have in common with their pivot bounds what they can have in common with
each other; only pairs that the bound allows, and that are not connected yet, are compared as well. So every
pair under a common key is compared, connected otherwise, or shown to be no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.components import components
from shelfmark.llm.words import blocks, grams, mix
from shelfmark.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MINHASHES = 3  # in each partial key
MISSED = 0.001  # of the pairs that are just similar enough, at most so many share no table key
LEAST_PERCENT = 85
BATCH_BYTES = 16 << 20


def partial_keys(percent: int) -> int:
    """Partial keys that each of the two collections needs for this similarity."""
    n, same = 1, (percent / 100) ** MINHASHES
    while 1 - (1 - (1 - same) ** n) ** 2 > MISSED:
        n += 1
    return n


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row of some consecutive texts, and their sorted sets of shingle hashes."""
    for block in blocks(column):
        words, offsets = block.words(), block.word_offsets
        runs = grams(words, SHINGLE_WORDS)
        sets = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            full = b - a >= SHINGLE_WORDS
            sets.append(np.unique(runs[a : b - SHINGLE_WORDS + 1] if full else grams(words[a:b], max(1, b - a))))
        yield block.first, sets


def _partial_keys(shingles: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Partial keys of several non-empty sets laid end to end: one row per set, the first collection's n keys first."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**63, 2 * n * MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = random.integers(0, 2**63, 2 * n * MINHASHES, dtype=np.uint64)
    keys = np.zeros((len(starts), 2 * n), dtype=np.uint64)
    for i, (factor, mask) in enumerate(zip(factors, masks, strict=True)):
        least = np.minimum.reduceat((shingles ^ mask) * factor, starts)
        keys[:, i // MINHASHES] = mix(keys[:, i // MINHASHES] ^ mix(least + np.uint64(i + 1)))
    return keys


def _sketch(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and its n partial keys of each collection (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column("text")):
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                hashes = np.zeros((2, len(sets)), dtype=np.uint64)
                offsets = np.zeros(len(sets) + 1, dtype=np.int32)
                offsets[some + 1] = 2 * n
                keys = np.zeros(0, dtype=np.uint64)
                if len(some):
                    flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[some]
                    hashes[0, some], hashes[1, some] = np.add.reduceat(flat, starts), np.bitwise_xor.reduceat(mix(flat), starts)
                    keys = _partial_keys(flat, starts, n).ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first : first + len(sets)],
                        pa.array(sizes.astype(np.int64)),
                        *(pa.array(h.view(np.int64)) for h in hashes),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(keys.view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "sum_hash", "xor_hash", "keys"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum_hash long, xor_hash long, keys array<long>"
    )


def _met(nodes: DataFrame, n: int) -> DataFrame:
    """node, pivot: each node with the pivots of the table keys that it shares with others."""
    parts = nodes.select("node", F.posexplode("keys").alias("place", "part"))
    often = parts.groupBy("part").agg(F.count(F.lit(1)).alias("nodes")).filter("nodes > 1")
    # A table key can only be shared if both its parts are, so the others are never combined.
    shared = parts.join(often, "part").groupBy("node").agg(
        F.sum("nodes").alias("company"),
        F.collect_list(F.when(F.col("place") < n, F.col("part"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= n, F.col("part"))).alias("second"),
    )
    tables = (
        shared.select("node", "company", "second", F.explode("first").alias("one"))
        .select("node", "company", "one", F.explode("second").alias("two"))
        .select("node", "company", F.xxhash64("one", "two").alias("table_key"))
    )
    pivots = (
        tables.groupBy("table_key")
        .agg(F.count(F.lit(1)).alias("nodes"), F.max(F.struct("company", (-F.col("node")).alias("less"))).alias("top"))
        .filter("nodes > 1")
        .select("table_key", (-F.col("top.less")).alias("pivot"))
    )
    return tables.join(pivots, "table_key").filter("node <> pivot").select("node", "pivot").distinct()


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """node, shingles for the documents in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column("text")):
                offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))
                some = pa.array([len(s) > 0 for s in sets])  # a repeated doc_id may also have a text without words
                rows = pa.RecordBatch.from_arrays([batch.column("node")[first : first + len(sets)], lists], names=["node", "shingles"])
                yield rows.filter(some)

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node")
    return texts.mapInArrow(run, "node long, shingles array<long>")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to pairs (node, pivot): both set sizes, the size of their intersection and the node's own shingles that the pivot lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, theirs = batch.column("mine"), batch.column("theirs")
            a, b = mine.values.to_numpy().view(np.uint64), theirs.values.to_numpy().view(np.uint64)
            a_at, b_at = mine.offsets.to_numpy().tolist(), theirs.offsets.to_numpy().tolist()
            own = []
            for i in range(len(batch)):
                x, y = a[a_at[i] : a_at[i + 1]], b[b_at[i] : b_at[i + 1]]
                own.append(x[y[np.minimum(np.searchsorted(y, x), len(y) - 1)] != x])
            n, n_own = np.diff(a_at), np.array([len(o) for o in own])
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *n_own]), pa.int32()), pa.array(np.concatenate([a[:0], *own]).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("pivot"), *(pa.array(x.astype(np.int64)) for x in (n, np.diff(b_at), n - n_own)), lists],
                names=["node", "pivot", "n", "n_pivot", "common", "own"],
            )

    both = pairs.join(sets.withColumnRenamed("shingles", "mine"), "node").join(
        sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("theirs")), "pivot"
    )
    return both.select("node", "pivot", "mine", "theirs").mapInArrow(
        run, "node long, pivot long, n long, n_pivot long, common long, own array<long>"
    )


def _alike(common: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these sizes together and this intersection reach the similarity: 100 * common >= percent * union."""
    return common * (100 + percent) >= sizes * percent


def _still_possible(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """node, pivot: further pairs under one pivot that may be links and are not connected yet.

    Two nodes share at most the smaller of their parts in common with the pivot, and of the rest what both have. The rest is
    looked up by shingle, but only where it can matter. A shingle found in one component alone joins nothing. A node that lacks
    ``need`` shingles for a link with the smallest possible partner must find as many in the rest; if it has fewer it is left
    out, and of those it has, all but ``need`` - 1 are enough to meet every partner, so the most common ones are left out.
    """
    rows = compared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_pivots = (
        rows.groupBy("pivot")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.min("n").alias("least_n"))
        .filter("least < most")
        .select("pivot", "least_n")
    )
    partner = f"greatest(least_n, ({percent} * n + 99) div 100)"
    need = F.expr(f"({percent} * (n + {partner}) + {99 + percent}) div {100 + percent} - common")
    node = ["pivot", "node", "component", "n", "common"]
    rows = rows.join(open_pivots, "pivot").select(*node, need.alias("need"), "own").checkpoint()

    own = rows.select(*node, "need", F.explode("own").alias("shingle"))
    between = own.groupBy("pivot", "shingle").agg(
        F.count(F.lit(1)).alias("nodes"), F.min("component").alias("least"), F.max("component").alias("most")
    ).filter("least < most").select("pivot", "shingle", "nodes")
    rare_first = F.array_sort(F.collect_list(F.struct("nodes", "shingle")))
    must = F.greatest("need", F.lit(1))
    met = own.join(between, ["pivot", "shingle"]).groupBy(*node, "need").agg(rare_first.alias("met")).filter(F.size("met") >= must)
    keyed = met.select(*node, F.explode(F.slice("met", F.lit(1), (F.size("met") - must + 1).cast("int"))).alias("key")).select(*node, "key.shingle")

    enough = rows.filter("need <= 0").select(*node)
    apart_too = enough.groupBy("pivot").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    enough = enough.join(apart_too.select("pivot"), "pivot", "left_semi")

    a, b = F.col("a"), F.col("b")
    apart = (a.component != b.component) & (a.node < b.node)
    in_pivot, sizes = F.least(a.common, b.common), a.n + b.n
    beside = F.least(a.n - a.common, b.n - b.common)
    one = F.struct("node", "component", "n", "common")
    found = []
    for table, keys, most in ((enough, ["pivot"], in_pivot), (keyed, ["pivot", "shingle"], in_pivot + beside)):
        pairs = table.select(*keys, one.alias("a")).join(table.select(*keys, one.alias("b")), keys)
        found.append(pairs.filter(apart & _alike(most, sizes, percent)).select(a.node.alias("node"), b.node.alias("pivot")))
    return found[0].union(found[1]).distinct()


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts and sets to Python in batches of at most ``BATCH_BYTES`` while this lasts."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def _grouped(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of all documents, the node of each different set, and the component of each linked node; all of it stored."""
    keys = partial_keys(percent)
    sketches = _sketch(docs, keys).checkpoint()
    equal = ["n_shingles", "sum_hash", "xor_hash"]
    full = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy(*equal).agg(F.min("doc_id").alias("node"), F.any_value("keys").alias("keys")).checkpoint()
    met = _met(classes, keys).checkpoint()
    sets = _full_sets(docs, met.select("node").union(met.select("pivot")).distinct()).checkpoint()
    compared = _compare(met, sets).checkpoint()
    links = lambda df: df.filter(_alike(F.col("common"), F.col("n") + F.col("n_pivot"), percent)).select(
        F.col("node").alias("a"), F.col("pivot").alias("b")
    )
    classes = classes.drop("keys")
    repeated = full.join(classes, equal).groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).select("a", "b")
    certain = links(compared).union(repeated.filter("a < b")).checkpoint()
    more = _compare(_still_possible(compared, components(certain), percent), sets)
    return sketches, classes, components(certain.union(links(more)))


def near_copies(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Words lie between white space, A-Z as a-z. A text with fewer than five words is one shingle of all of
    them; null, empty and blank texts have none and are linked with nothing. Documents are linked when
    100 * intersection >= ``percent`` * union of their sets, and ``component_id`` is the smallest doc_id that links lead to,
    the document's own included. ``kept`` marks the documents that have their own.
    Rows that share a doc_id count as one document. Rows without one are not compared: they have no component and are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with _small_batches(docs.sparkSession):
        sketches, classes, found = _grouped(docs, percent)
    equal = ["n_shingles", "sum_hash", "xor_hash"]
    named = sketches.join(classes, equal, "left").join(found, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_copies(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents without near copies: of each group of linked ones the smallest doc_id stays, columns unchanged."""
    copies = near_copies(docs, percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
