"""The trie of conversation prefixes: how often conversations share their first turns, and what caching them would save.

A conversation may be rebuilt with the first turns of another one in place of its own, as branches of a
dialogue are. Its text is never put together. Each stored turn has a digest, and a prefix hashes to
a product of digests that combines like the prefixes themselves (see ``prefix_hash``): the hash of a rebuilt prefix follows
from the hash of the borrowed head and that of the conversation's own turns.

Prefixes with one hash are one node of the trie. Each refers to its last stored turn, and these turns must have the same SHA-256
digest within a node; since a hash determines the parent's hash once the last turn is known, that proves whole prefixes equal. If the
check ever fails, everything is hashed again with another base.

Sums over subtrees need no walk from level to level. Each node counts for its smallest member. The nodes that count for one
conversation are the last ones on its path, so a subtree's sum is that of its members, less what their
smallest has above the subtree. A single conversation or node may hold any share of all turns: conversations are hashed in pieces whose hashes
are combined, and nodes are only aggregated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.mixing import WORD
from shelfmark.llm.prefix_hash import PrefixHash, pack, unpack
from shelfmark.session import ensure_checkpoint_dir

CHUNK = 10_000  # depths, or ids, that are summed or joined in one group
KEY = ["depth", "a", "b"]
NO_ENDS = hashlib.sha256().hexdigest()

_TURN = ["high", "low", "words"]


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names]


def _digested(turns: DataFrame) -> DataFrame:
    """conv_id, turn, words, and 120 bits of the SHA-256 of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    half = lambda start: F.conv(F.substring(content, start, 15), 16, 10).cast("long")
    return turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", half(1).alias("high"), half(16).alias("low"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )


def _own_prefixes(turns: DataFrame, hashes: PrefixHash) -> DataFrame:
    """conv_id, pos (from 1), the hash (a, b) of the conversation up to this turn, and the turn.

    Turns are sorted across partitions, each of which hashes the pieces of conversations that it has. Few conversations
    lie across a border: what their earlier pieces come to is put in front of the later ones.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "high", "low"]
    sorted_turns = turns.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, length, so_far = None, 0, np.zeros((4, 1), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            ids, high, low = _columns(batch, "conv_id", "high", "low")
            steps = np.arange(len(ids))
            starts = np.maximum.accumulate(np.where(np.concatenate([[True], ids[1:] != ids[:-1]]), steps, 0))
            found, pos = hashes.prefixes(hashes.elements(high, low), starts), steps - starts + 1
            if ids[0] == conv:
                more = int(np.searchsorted(ids, conv, side="right"))
                found[:, :more] = hashes.join(so_far, found[:, :more], pos[:more])
                pos[:more] += length
            conv, length, so_far = ids[-1], pos[-1], found[:, -1:]
            yield _named(batch, {"pos": pos}, found)

    def _named(batch: pa.RecordBatch, more: dict, found: np.ndarray) -> pa.RecordBatch:
        a, b = pack(found)
        kept = {n: batch.column(n) for n in ("conv_id", "part", *_TURN)}
        return pa.RecordBatch.from_pydict({**kept, **{n: pa.array(v) for n, v in more.items()}, "a": pa.array(a), "b": pa.array(b)})

    schema = "conv_id long, part int, high long, low long, words long, pos long, a long, b long"
    pieces = sorted_turns.mapInArrow(scan, schema).checkpoint()

    # One row per partition comes to the driver, and one per conversation that lies across a border.
    spans = sorted((r.part, r.least, r.most) for r in pieces.groupBy("part").agg(F.min("conv_id").alias("least"), F.max("conv_id").alias("most")).collect())
    split = {least for (_, _, most), (_, least, _) in zip(spans[:-1], spans[1:], strict=True) if most == least}
    if not split:
        return pieces.drop("part")
    last = F.max_by(F.struct("pos", "a", "b"), "pos").alias("last")
    carried, before = {}, {}
    for row in sorted(pieces.filter(F.col("conv_id").isin(split)).groupBy("conv_id", "part").agg(last).collect()):
        length, so_far = before.get(row.conv_id, (0, np.zeros((4, 1), dtype=np.int64)))
        carried[row.conv_id, row.part] = length, so_far
        own = unpack(np.array([row.last.a]), np.array([row.last.b]))
        before[row.conv_id] = length + row.last.pos, hashes.join(so_far, own, np.array([row.last.pos]))

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, part, pos, a, b = _columns(batch, "conv_id", "part", "pos", "a", "b")
            found, pos = unpack(a, b), pos.copy()
            for at in np.unique(part):
                for conv in np.unique(ids[part == at][[0, -1]]):
                    length, so_far = carried.get((int(conv), int(at)), (0, None))
                    if length:
                        rows = np.flatnonzero((ids == conv) & (part == at))
                        found[:, rows] = hashes.join(so_far, found[:, rows], pos[rows])
                        pos[rows] += length
            yield _named(batch, {"pos": pos}, found)

    return pieces.mapInArrow(carry, schema).drop("part")


def _members(turns: DataFrame, base: Column, head: Column, longest_head: int, hashes: PrefixHash) -> DataFrame:
    """One row per rebuilt conversation and prefix, the empty one included: its node (depth, a, b), the parent's hash, the last turn.

    ``ends`` marks the whole conversation.
    """
    own = _own_prefixes(turns, hashes)
    first = F.when(F.col("pos") <= longest_head, F.struct("pos", "a", "b", *_TURN))
    convs = own.groupBy("conv_id").agg(F.max("pos").alias("length"), F.array_sort(F.collect_list(first)).alias("first")).checkpoint()
    lenders = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("lent"))
    plans = convs.withColumns({"base": base, "head": head.cast("int")}).join(lenders, "base", "left")
    plans = plans.withColumn("lent", F.slice(F.coalesce("lent", F.array().cast(convs.schema["first"].dataType)), F.lit(1), F.col("head")))
    at = lambda turns, n, name: F.coalesce(F.try_element_at(turns, F.when(n > 0, n))[name], F.lit(0).cast("long"))
    borrowed = F.size("lent")
    plans = plans.select(
        "conv_id", "head", "lent", borrowed.alias("borrowed"), (borrowed + F.greatest(F.col("length") - F.col("head"), F.lit(0))).alias("total"),
        at(F.col("lent"), borrowed, "a").alias("lent_a"), at(F.col("lent"), borrowed, "b").alias("lent_b"),
        at(F.col("first"), F.col("head"), "a").alias("left_a"), at(F.col("first"), F.col("head"), "b").alias("left_b"),
    )
    zero = F.lit(0).cast("long")
    heads = plans.select("conv_id", "total", F.explode("lent").alias("t")).select(
        "conv_id", "total", "t.*", zero.cast("int").alias("head"), zero.cast("int").alias("borrowed"), *(zero.alias(n) for n in ("lent_a", "lent_b", "left_a", "left_b"))
    )
    rest = own.join(plans.drop("lent"), "conv_id").filter("pos > head")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pos, left, borrowed, total, high, low = _columns(batch, "pos", "head", "borrowed", "total", "high", "low")
            own, lent, gone = (unpack(*_columns(batch, a, b)) for a, b in (("a", "b"), ("lent_a", "lent_b"), ("left_a", "left_b")))
            whole = hashes.join((lent - gone) % hashes.primes, own, pos - left)
            parent = (whole - hashes.elements(high, low)) * hashes.inverse % hashes.primes
            depth = pos - left + borrowed
            (a, b), (parent_a, parent_b) = pack(whole), pack(parent)
            made = {"depth": depth, "a": a, "b": b, "parent_a": parent_a, "parent_b": parent_b, "ends": depth == total}
            kept = {n: batch.column(n) for n in ("conv_id", *_TURN)}
            yield pa.RecordBatch.from_pydict({**kept, **{n: pa.array(v) for n, v in made.items()}})

    schema = "conv_id long, high long, low long, words long, depth long, a long, b long, parent_a long, parent_b long, ends boolean"
    found = heads.unionByName(rest).mapInArrow(rebuild, schema)
    roots = plans.select("conv_id", *(zero.alias(n) for n in (*_TURN, *KEY, "parent_a", "parent_b")), (F.col("total") == 0).alias("ends"))
    return found.unionByName(roots)


def _nodes(members: DataFrame) -> DataFrame:
    """One row per node, with its smallest member as conv_id; ``proven`` tells whether the last turns agree."""
    same = (F.min("high") == F.max("high")) & (F.min("low") == F.max("low"))
    parent = [F.min(n).alias(n) for n in ("parent_a", "parent_b")]
    return members.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"), *parent, same.alias("proven"))


def _ends(members: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in groups of at most ``CHUNK``; the groups of a node then pass through its hash one after the other.
    """
    chunk = F.expr(f"conv_id div {CHUNK}")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    groups = members.filter("ends").groupBy(*KEY, chunk.alias("chunk")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(n).to_pylist() for n in (*KEY, "ids")), strict=True):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip((*KEY, "ends_sha256"), row, strict=True)) for row in done], schema=arrow)

    arrow = pa.schema([*((n, pa.int64()) for n in KEY), ("ends_sha256", pa.string())])
    return groups.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def _above(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Replace each of the ``sums`` by what the nodes of the same conv_id with less depth come to."""
    chunked = nodes.withColumn("chunk", F.expr(f"depth div {CHUNK}"))
    long = chunked.filter("chunk > 0").select("conv_id").distinct()
    upto = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = chunked.join(long, "conv_id", "left_semi").groupBy("conv_id", "chunk").agg(*(F.sum(s).alias(s) for s in sums))
    earlier = totals.select("conv_id", "chunk", *(F.sum(s).over(upto).alias(f"earlier_{s}") for s in sums))
    within = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    added = {s: F.coalesce(F.sum(s).over(within), zero) + F.coalesce(F.col(f"earlier_{s}"), zero) for s in sums}
    return chunked.join(earlier, ["conv_id", "chunk"], "left").select(*KEY, *(v.alias(f"above_{s}") for s, v in added.items()))


def prefix_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None, longest_head: int = 3) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    Turns are ordered by ``turn``, null first, and those that share it by their content's digest; null roles and texts count as
    empty. Rows without a conv_id are left out, repeated rows are turns of their own, and an empty table has no nodes. If ``base`` and ``head`` are given, both
    functions of conv_id, each conversation's first ``head`` turns, at most ``longest_head``, are replaced by as many of conversation
    ``base``: by fewer if that one is shorter, by none if it is absent.

    conv_id is the smallest conversation that starts with the prefix, n_convs their number, parent_conv_id the parent's conv_id.
    n_leaves counts the nodes without children in the subtree, the node included. saved_tokens adds up, over the
    subtree, the words of each node's last turn for all its conversations but one. ends_sha256 is the digest of the ids of
    conversations that end here.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    stored = _digested(turns)
    base, head = F.col("conv_id") if base is None else base, F.lit(0) if head is None else head
    seed = 0
    while True:
        members = _members(stored, base, head, longest_head, PrefixHash(seed)).checkpoint()
        nodes = _nodes(members).checkpoint()
        if nodes.filter("NOT proven").isEmpty():
            break
        seed += 1

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    counted = nodes.join(children, KEY, "left").select(
        *KEY, "parent_a", "parent_b", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    ).checkpoint()
    sums = ["leaves", "saved"]
    per_conv = counted.groupBy("conv_id").agg(*(F.sum(s).alias(s) for s in sums))
    below = members.join(per_conv, "conv_id").groupBy(*KEY).agg(*(F.sum(s).alias(f"all_{s}") for s in sums))
    parents = nodes.select(F.col("depth").alias("p_depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    rows = counted.join(below, KEY).join(_above(counted, sums), KEY).join(_ends(members), KEY, "left")
    rows = rows.withColumn("p_depth", F.col("depth") - 1).join(parents, ["p_depth", "parent_a", "parent_b"], "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("all_leaves") - F.col("above_leaves")).alias("n_leaves"),
        (F.col("all_saved") - F.col("above_saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
