"""Mixing document sources to target weights by entropy balancing.

Every source gets a target number of words. Among all document rates between 0
and ``max_copies`` that meet the targets, entropy balancing takes those nearest to "each document
once" in relative entropy: rate = min(max_copies, exp(tilt * size)), with one tilt per
source. The tilts solve a convex dual problem, found by Newton steps that a
bracket keeps safe.

Documents of one source and size have the same rate, so the Newton steps read a
table of counts per (source, size), not the documents. Rates are rounded to
copies by a hash of the document; the words by which rounding misses a target are
then made up by a few documents per size class, the large ones first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.numbering import number_rows
from shelfmark.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
CORRECTIONS_PER_CLASS = 16


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """source, source_size, target for a table of (source, size, documents).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share all words by weight. A target stops at ``max_copies`` times its source's size; what
    that leaves goes to the others by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    ordered = number_rows(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "place")
    weighted = ordered.select(
        "source", "source_size", ((F.col("place") - 1) % 3 + 1).alias("weight"), (F.col("source_size") * max_copies).alias("most")
    ).checkpoint()
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:  # each pass finds more sources at their limit, so it ends; two numbers come back from each
        full = F.col("weight") * share >= F.col("most")
        held, weight = weighted.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (held or 0)) / weight if weight else share
        if raised <= share:
            break
        share = raised
    return weighted.select(
        "source", "source_size", F.least(F.col("weight") * F.lit(float(share)), F.col("most").cast("double")).alias("target")
    )


def _rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.exp(F.least(tilt * size, F.lit(50.0))))


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int = 3, tolerance: float = 1e-4, steps: int = 60) -> DataFrame:
    """Add to each source its ``tilt``, so that the rates' words meet the target within ``tolerance``.

    A source whose target is all its words ``max_copies`` times gets an unbounded tilt; one
    without words gets 0.
    """
    at_limit = F.col("target") >= F.col("source_size") * max_copies * (1 - tolerance)
    state = targets.filter(F.col("source_size") > 0).withColumns(
        {
            "tilt": F.when(at_limit, F.lit(50.0)).otherwise(F.lit(0.0)),
            "low": F.lit(-50.0),
            "high": F.lit(50.0),
            "open": ~at_limit,
        }
    )
    cells = sizes.filter(F.col("size") > 0)
    for _ in range(steps):
        state = state.checkpoint()
        if state.filter("open").isEmpty():
            break
        rate = _rate(F.col("tilt"), F.col("size"), max_copies)
        words = F.col("size") * F.col("documents")
        step = (
            cells.join(state.filter("open").select(F.col("source").alias("at"), "tilt"), F.col("source").eqNullSafe(F.col("at")))
            .groupBy("at")
            .agg(
                F.sum(words * rate).alias("value"),
                F.sum(F.when(rate < max_copies, words * rate * F.col("size")).otherwise(0.0)).alias("slope"),
            )
        )
        miss = F.col("value") - F.col("target")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - miss / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
        more = F.coalesce(F.abs(miss) > F.col("target") * tolerance, F.lit(False)) & (high - low > 1e-13)
        state = state.join(step, F.col("source").eqNullSafe(F.col("at")), "left").select(
            "source",
            "source_size",
            "target",
            F.when(more & inside, newton).when(more, _halfway(low, high)).otherwise(F.col("tilt")).alias("tilt"),
            F.when(more, low).otherwise(F.col("low")).alias("low"),
            F.when(more, high).otherwise(F.col("high")).alias("high"),
            more.alias("open"),
        )
    return targets.join(
        state.select(F.col("source").alias("at"), "tilt"), F.col("source").eqNullSafe(F.col("at")), "left"
    ).select("source", "source_size", "target", F.coalesce("tilt", F.lit(0.0)).alias("tilt"))


def _halfway(low: Column, high: Column) -> Column:
    """A point inside a bracket that closes on small tilts fast: a tilt acts through its product with sizes up to millions."""
    square = lambda x: F.signum(x) * F.pow(F.abs(x), F.lit(0.25))
    middle = (square(low) + square(high)) / 2
    return F.signum(middle) * F.pow(middle, F.lit(4.0))


def mix_sources(docs: DataFrame, max_copies: int = 3) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``size`` is the document's number of words (null text: 0), ``copies`` how often
    the mix takes it and ``taken`` the words that gives. The choice depends on
    doc_id, source and size alone, so a rerun repeats it; rows that repeat all three are
    treated alike. Null sources form a source of their own. Nothing is
    taken from sources without words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")
    ).checkpoint()
    sizes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    tilts = balance(sizes, source_targets(sizes, max_copies), max_copies).checkpoint()
    rate = _rate(F.col("tilt"), F.col("size"), max_copies)
    chance = (F.xxhash64("doc_id", "size", F.lit(17)).bitwiseAND(F.lit((1 << 52) - 1))) / F.lit(float(1 << 52))
    rounded = (
        sized.join(tilts.withColumnRenamed("source", "at"), F.col("source").eqNullSafe(F.col("at")))
        .select("doc_id", "source", "size", "source_size", "target", F.floor(rate + chance).alias("copies"), chance.alias("chance"))
        .withColumn("copies", F.least("copies", F.lit(max_copies)))
    )
    changes = _corrections(rounded, max_copies)
    same = F.col("doc_id").eqNullSafe(F.col("c_id")) & F.col("source").eqNullSafe(F.col("c_source")) & (F.col("size") == F.col("c_size"))
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return rounded.join(changes, same, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _corrections(rounded: DataFrame, max_copies: int) -> DataFrame:
    """Documents whose copies change by one, so that each source's words come near its target.

    From each source and power-of-two size class come up to
    ``CORRECTIONS_PER_CLASS`` candidates, so at most some hundreds per source,
    taken from large to small while they still fit into what is missing.
    """
    missing = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    change = F.signum("missing").cast("int")
    able = (F.col("size") > 0) & (F.col("copies") + change).between(0, max_copies) & (F.col("size") <= F.abs("missing"))
    found = rounded.join(missing.withColumnRenamed("source", "at"), F.col("source").eqNullSafe(F.col("at"))).filter(able)
    alike = found.groupBy("doc_id", "source", "size").agg(
        F.count(F.lit(1)).alias("rows"), F.first("missing").alias("missing"), F.first("chance").alias("chance")
    )
    in_class = Window.partitionBy("source", F.floor(F.log2("size"))).orderBy("chance", "doc_id")
    few = alike.withColumn("nth", F.row_number().over(in_class)).filter(F.col("nth") <= CORRECTIONS_PER_CLASS)
    listed = few.groupBy("source").agg(
        F.first("missing").alias("missing"),
        F.reverse(F.array_sort(F.collect_list(F.struct((F.col("size") * F.col("rows")).alias("words"), "size", "doc_id")))).alias("able"),
    )
    start = F.struct(F.abs("missing").alias("rest"), F.filter("able", lambda x: F.lit(False)).alias("taken"))
    chosen = F.aggregate(
        "able",
        start,
        lambda acc, x: F.when(
            x["words"] <= acc["rest"],
            F.struct((acc["rest"] - x["words"]).alias("rest"), F.concat(acc["taken"], F.array(x)).alias("taken")),
        ).otherwise(acc),
        lambda acc: acc["taken"],
    )
    return listed.select(F.col("source").alias("c_source"), change.alias("change"), F.explode(chosen).alias("x")).select(
        "c_source", "change", F.col("x.doc_id").alias("c_id"), F.col("x.size").alias("c_size")
    )


def repeat_by_mix(docs: DataFrame, max_copies: int = 3) -> DataFrame:
    """The documents as the mix takes them: each row as often as its copies say, columns unchanged."""
    mixed = mix_sources(docs, max_copies)
    copies = (
        mixed.filter("copies > 0").groupBy("doc_id", "source", "size").agg(F.first("copies").alias("copies"))
    ).select(F.col("doc_id").alias("m_id"), F.col("source").alias("m_source"), F.col("size").alias("m_size"), "copies")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("r_id"), F.col("source").alias("r_source"), size.alias("r_size"))
    same = F.col("r_id").eqNullSafe(F.col("m_id")) & F.col("r_source").eqNullSafe(F.col("m_source")) & (F.col("r_size") == F.col("m_size"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
