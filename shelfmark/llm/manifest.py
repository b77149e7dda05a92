"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

Every row becomes a leaf, the SHA-256 of its fields. Within a group, such as a language, leaves stand in a
fixed order, and every eight consecutive nodes hash to their parent until one is left. The groups' own top nodes form one
more tree, whose top is the root. A row is proven by the siblings on its way to the root: whoever has the row, its
proof and the root can tell that the row is unchanged, without any other row.

The digests of a level are read with lag and lead windows. A node of level k stands in the row of its first leaf, so its
siblings are found at fixed distances, multiples of 8**k rows. One window partition holds 4,096 consecutive
leaves and serves four levels; the few thousandths of nodes that remain go through the same step again. So no
task ever reads a whole group, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.numbering import number_rows

FANOUT = 8
LEVELS = 4  # served by one window partition
BLOCK = FANOUT**LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of strings put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row's values: each as its length in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def proof(path: Column) -> Column:
    """Digest of all siblings on the way to the root, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda run: F.concat(run.before, run.after)), ""))


def folded_root(leaf_digest: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way lead to."""
    return F.aggregate(path, leaf_digest, lambda node, run: digest(run.before, node, run.after))


def _climb(nodes: DataFrame) -> DataFrame:
    """Add to nodes (tree, place, n, node, above) their ``path`` through four levels and, in the first row of a block, its ``top``.

    ``place`` counts a tree's nodes from 0, ``n`` is their number, ``above`` the path from the block's top on.
    """
    in_block = Window.partitionBy("tree", "block").orderBy("place")
    place, out = F.col("place"), nodes.withColumn("top", F.col("node"))
    for level in range(LEVELS):
        step = FANOUT**level
        slot = F.expr(f"place div {step} % {FANOUT}")
        in_level = F.expr(f"(n + {step - 1}) div {step}")
        run_length = F.least(F.lit(FANOUT), in_level - F.expr(f"place div {step}") + slot)
        before = [F.when(slot >= i, F.lag("top", i * step).over(in_block)) for i in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + i < run_length, F.lead("top", i * step).over(in_block)) for i in range(1, FANOUT)]
        has_parent = (place % step == 0) & (in_level > 1)
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        run = F.col(f"run_{level}")
        out = out.withColumn(f"run_{level}", F.when(has_parent, siblings)).withColumn(
            "top", F.when(has_parent & (slot == 0), digest(F.col("top"), run.after)).when(in_level <= 1, F.col("top"))
        )
    # Rows between two nodes of a level descend from the first of them.
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = [F.last(f"run_{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    path = F.concat(F.array_compact(F.array(*runs)), "above")
    return out.withColumn("path", path).drop(*(f"run_{level}" for level in range(LEVELS)), "above")


def _above(nodes: DataFrame) -> DataFrame:
    """tree, block, above, top: for each block of nodes (tree, place, n, node, block) the path on from its top, and the tree's top."""
    none = F.array().cast(_PATH)
    tops = (
        _climb(nodes.select("tree", "block", "place", "n", "node", none.alias("above")))
        .filter(F.col("place") % BLOCK == 0)
        .select("tree", F.col("block").alias("place"), F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"), F.col("top").alias("node"))
        .checkpoint()
    )
    if tops.filter("n > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), none.alias("above"), F.col("node").alias("tree_top"))
    return _paths(tops).select("tree", F.col("place").alias("block"), F.col("path").alias("above"), "tree_top")


def _paths(nodes: DataFrame) -> DataFrame:
    """Add to nodes (tree, place, n, node) the ``path`` to their tree's top and that ``tree_top``."""
    nodes = _in_blocks(nodes)
    return _climb(nodes.join(_above(nodes), ["tree", "block"]))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}"))


def build_manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to rows that have a ``leaf`` digest.

    Groups are ordered by their value, null first, and so are the leaves of a group by ``order``; ties go by leaf. Equal rows
    are leaves of their own. ``path`` lists for every level up to the root the siblings before and after the row's node.
    An empty table has no root and gives no rows. Other columns are kept.
    """
    named = rows.select(F.struct("*").alias("kept"), F.col(group).alias("name"), F.col(order).alias("rank"), F.col("leaf").alias("node"))
    numbered = number_rows(named, ["name", "rank", "node"], "row")
    sizes = numbered.groupBy("name").agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("n")).withColumnRenamed("name", "of")
    placed = numbered.join(sizes, F.col("name").eqNullSafe(F.col("of")))
    leaves = _in_blocks(placed.select("kept", "name", "node", "tree", "n", (F.col("row") - F.col("tree")).alias("place")))

    above = _above(leaves).checkpoint()
    groups = number_rows(
        leaves.filter("place = 0").select("tree", "name").join(above.filter("block = 0").select("tree", "tree_top"), "tree"), ["name"], "row"
    )
    one_tree = groups.select(
        F.lit(0).alias("tree"), F.col("tree").alias("group"), (F.col("row") - 1).alias("place"), F.lit(groups.count()).alias("n"), F.col("tree_top").alias("node")
    )
    roots = _paths(one_tree).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "path", F.col("tree_top").alias("root"))
    to_root = above.join(roots, "tree").select("tree", "block", F.concat("above", "path").alias("above"), "subroot", "root")
    return _climb(leaves.join(to_root, ["tree", "block"])).select("kept.*", "path", "subroot", "root")
