"""DBSCAN density clustering as grid joins.

Points are put in cubic cells of side ``eps / sqrt(d)``, so any two points of
one cell are within ``eps``; a point's neighbors lie in the cells at most
``ceil(sqrt(d))`` steps away along each axis. The work then splits into
DataFrame steps that never compare all pairs of a dense region:

1. **Core points.** Every point of a cell holding at least ``min_samples``
   points is core. A point of a sparser cell counts its neighbors exactly:
   a neighbor cell lying wholly within ``eps`` of the point adds its size
   from the cell-count table, a cell wholly beyond ``eps`` adds nothing,
   and only cells cut by the ``eps`` sphere are compared point by point -
   and only for points the whole cells have not already made core.
2. **Links between cells.** Two cells holding cores belong to one cluster
   when some core of one lies within ``eps`` of a core of the other. A few
   cores per cell, picked by seeded hashes in an aggregation (no window, so
   a crowded cell never lands in one task), settle most neighboring pairs;
   the pairs still apart are compared exactly, using only the cores that lie
   within ``eps`` of the other cell's box.
3. **Components.** The cell graph's connected components are found in a
   number of rounds that grows with the logarithm of the longest chain of
   cells (see ``components``). A component is labeled by its smallest core id.
4. **Border points.** A non-core point within ``eps`` of a core joins the
   adjacent component with the smallest label; the rest are noise.

Clusters are then numbered 0, 1, ... by the smallest point id they hold;
noise gets -1. Point ids must be unique. Distances are Euclidean, compared
squared against ``eps**2``; a point counts itself.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.components import components
from shelfmark.operators.numbering import number_rows
from shelfmark.session import ensure_checkpoint_dir

# Cores per cell tried first when linking two cells.
LINK_SAMPLES = 8


def _sq(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _dist2(a: str, b: str, d: int) -> Column:
    return _sq([(F.col(f"{a}x{i}") - F.col(f"{b}x{i}")) ** 2 for i in range(d)])


def _box_gaps(p: str, k: str, side: float, d: int) -> tuple[Column, Column]:
    """Squared least and greatest distance from point ``{p}x*`` to the box of cell ``{k}c*``."""
    near, far = [], []
    for i in range(d):
        lo = F.col(f"{k}c{i}") * F.lit(side)
        hi = lo + F.lit(side)
        x = F.col(f"{p}x{i}")
        near.append(F.greatest(lo - x, x - hi, F.lit(0.0)) ** 2)
        far.append(F.greatest(F.abs(x - lo), F.abs(x - hi)) ** 2)
    return _sq(near), _sq(far)


def _with_offsets(df: DataFrame, d: int, reach: int, with_zero: bool) -> DataFrame:
    """One row per input row and cell offset (o0..o{d-1}) within ``reach`` steps: a fixed literal list of
    at most (2*reach+1)**d offsets exploded in place, so no join is planned."""
    offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=d) if with_zero or any(o)]
    literal = F.array(*[F.struct(*[F.lit(v).alias(f"o{i}") for i, v in enumerate(o)]) for o in offsets])
    return df.withColumn("_o", F.explode(literal)).select("*", *[F.col(f"_o.o{i}").alias(f"o{i}") for i in range(d)]).drop("_o")


def _shifted(prefix_from: str, prefix_to: str, d: int) -> dict[str, Column]:
    return {f"{prefix_to}c{i}": F.col(f"{prefix_from}c{i}") + F.col(f"o{i}") for i in range(d)}


def _rename(df: DataFrame, prefix: str, d: int, with_x: bool = True) -> DataFrame:
    cols = [F.col("id").alias(f"{prefix}id")] if "id" in df.columns else []
    cols += [F.col(f"c{i}").alias(f"{prefix}c{i}") for i in range(d)]
    if with_x:
        cols += [F.col(f"x{i}").alias(f"{prefix}x{i}") for i in range(d)]
    rest = [F.col(c) for c in df.columns if c not in {"id"} | {f"c{i}" for i in range(d)} | {f"x{i}" for i in range(d)}]
    return df.select(*cols, *rest)


def _cell_key(prefix: str, d: int) -> list[str]:
    return [f"{prefix}c{i}" for i in range(d)]


def _join_on_cells(left: DataFrame, lp: str, right: DataFrame, rp: str, d: int, how: str = "inner") -> DataFrame:
    cond = [F.col(f"{lp}c{i}") == F.col(f"{rp}c{i}") for i in range(d)]
    return left.join(right, cond, how)


def core_points(pts: DataFrame, d: int, side: float, eps2: float, min_samples: int) -> DataFrame:
    """``id`` of every core point."""
    reach = math.ceil(math.sqrt(d))
    cells = pts.groupBy(*[f"c{i}" for i in range(d)]).agg(F.count(F.lit(1)).alias("n"))
    dense = _join_on_cells(_rename(pts, "", d), "", _rename(cells.where(F.col("n") >= min_samples), "k", d, False),
                           "k", d).select("id")
    sparse = _join_on_cells(
        _rename(pts, "p", d), "p", _rename(cells.where(F.col("n") < min_samples).drop("n"), "k", d, False), "k", d
    ).select("pid", *[f"px{i}" for i in range(d)], *[F.col(f"pc{i}") for i in range(d)])
    near, far = _box_gaps("p", "k", side, d)
    reachable = (
        _with_offsets(sparse, d, reach, True)
        .withColumns(_shifted("p", "k", d))
        .withColumns({"_near": near, "_far": far})
        .where(F.col("_near") <= F.lit(eps2))
    )
    with_counts = _join_on_cells(reachable, "k", _rename(cells, "q", d, False), "q", d)
    whole = with_counts.groupBy("pid").agg(
        F.sum(F.when(F.col("_far") <= F.lit(eps2), F.col("n")).otherwise(F.lit(0))).alias("_whole")
    )
    undecided = whole.where(F.col("_whole") < min_samples)
    cut = with_counts.where(F.col("_far") > F.lit(eps2)).join(undecided, "pid", "left_semi")
    others = _rename(pts, "q", d)
    pairs = _join_on_cells(cut.select("pid", *[f"px{i}" for i in range(d)], *_cell_key("k", d)), "k", others, "q", d)
    partial = pairs.where(_dist2("p", "q", d) <= F.lit(eps2)).groupBy("pid").agg(F.count(F.lit(1)).alias("_cut"))
    counted = whole.join(partial, "pid", "left").where(
        F.col("_whole") + F.coalesce(F.col("_cut"), F.lit(0)) >= min_samples
    )
    return dense.unionByName(counted.select(F.col("pid").alias("id")))


def _cell_links(cores: DataFrame, d: int, side: float, eps2: float) -> DataFrame:
    """Pairs (a cell, b cell) of neighboring core cells, a < b, with a core of each within eps."""
    reach = math.ceil(math.sqrt(d))
    core_cells = cores.select(*[f"c{i}" for i in range(d)]).distinct()
    candidates = _join_on_cells(
        _with_offsets(_rename(core_cells, "a", d, False), d, reach, False)
        .withColumns(_shifted("a", "b", d))
        .where(F.struct(*_cell_key("a", d)) < F.struct(*_cell_key("b", d))),
        "b",
        _rename(core_cells, "k", d, False),
        "k",
        d,
    ).select(*_cell_key("a", d), *_cell_key("b", d))
    # A few cores per cell, each the least of one seeded hash of the id.
    picks = [
        F.min_by(F.struct(*[F.col(f"x{i}") for i in range(d)]), F.xxhash64(F.col("id"), F.lit(seed))).alias(f"s{seed}")
        for seed in range(LINK_SAMPLES)
    ]
    sampled = cores.groupBy(*[f"c{i}" for i in range(d)]).agg(F.array_distinct(F.array(*picks)).alias("_s"))
    sampled = sampled.select(*[f"c{i}" for i in range(d)], F.explode("_s").alias("_p")).select(
        *[f"c{i}" for i in range(d)], *[F.col(f"_p.x{i}").alias(f"x{i}") for i in range(d)]
    )
    sa = _join_on_cells(candidates, "a", _rename(sampled, "s", d), "s", d)
    sb = _join_on_cells(sa, "b", _rename(sampled, "t", d), "t", d)
    linked = sb.where(_dist2("s", "t", d) <= F.lit(eps2)).select(*_cell_key("a", d), *_cell_key("b", d)).distinct()
    open_pairs = candidates.join(linked, _cell_key("a", d) + _cell_key("b", d), "left_anti")
    near_b, _ = _box_gaps("p", "b", side, d)
    near_a, _ = _box_gaps("q", "a", side, d)
    side_a = _join_on_cells(open_pairs, "a", _rename(cores, "p", d), "p", d).where(near_b <= F.lit(eps2))
    side_b = _join_on_cells(open_pairs, "b", _rename(cores, "q", d), "q", d).where(near_a <= F.lit(eps2))
    keys = _cell_key("a", d) + _cell_key("b", d)
    exact = (
        side_a.select(*keys, *[f"px{i}" for i in range(d)])
        .join(side_b.select(*keys, *[f"qx{i}" for i in range(d)]), keys)
        .where(_dist2("p", "q", d) <= F.lit(eps2))
        .select(*keys)
        .distinct()
    )
    return linked.unionByName(exact)


def _components(labels: DataFrame, links: DataFrame, d: int) -> DataFrame:
    """Cell -> smallest label reachable over links (both directions).

    A cell's own label is that of its smallest point, so it names the cell as well.
    """
    end = lambda side: _rename(labels, side, d, False).withColumnRenamed("label", side)
    named = _join_on_cells(_join_on_cells(links, "a", end("p"), "p", d).select("p", *_cell_key("b", d)), "b", end("q"), "q", d)
    found = components(named.select(F.col("p").alias("a"), F.col("q").alias("b")))
    return labels.join(found.withColumnRenamed("node", "label"), "label", "left").select(
        *[f"c{i}" for i in range(d)], F.coalesce("component", "label").alias("label")
    )


def dbscan(
    points: DataFrame,
    id_col: str,
    feature_cols: list[str],
    eps: float = 1.0,
    min_samples: int = 7,
) -> DataFrame:
    """``id_col``, cluster (0.. or -1 for noise), is_core for every point."""
    ensure_checkpoint_dir(points.sparkSession)
    d = len(feature_cols)
    side = eps / math.sqrt(d)
    eps2 = eps * eps
    pts = points.select(
        F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(feature_cols)]
    )
    pts = pts.withColumns({f"c{i}": F.floor(F.col(f"x{i}") / F.lit(side)).cast("long") for i in range(d)}).checkpoint()
    core_ids = core_points(pts, d, side, eps2, min_samples)
    cores = pts.join(core_ids, "id", "left_semi").checkpoint()
    cell_cols = [f"c{i}" for i in range(d)]
    labels = cores.groupBy(*cell_cols).agg(F.min("id").alias("label"))
    comp = _components(labels, _cell_links(cores, d, side, eps2), d).checkpoint()
    core_rows = _join_on_cells(_rename(cores.select("id", *cell_cols), "p", d, False), "p",
                               _rename(comp, "k", d, False), "k", d).select(
        F.col("pid").alias("id"), "label", F.lit(True).alias("is_core")
    )
    # Border points: non-core points within eps of a core.
    reach = math.ceil(math.sqrt(d))
    others = pts.join(core_ids, "id", "left_anti")
    near, far = _box_gaps("p", "k", side, d)
    around = (
        _with_offsets(_rename(others, "p", d), d, reach, True)
        .withColumns(_shifted("p", "k", d))
        .withColumns({"_near": near, "_far": far})
        .where(F.col("_near") <= F.lit(eps2))
    )
    touching = _join_on_cells(around, "k", _rename(comp, "m", d, False), "m", d)
    sure = touching.where(F.col("_far") <= F.lit(eps2)).select("pid", "label")
    cut = touching.where(F.col("_far") > F.lit(eps2)).select("pid", *[f"px{i}" for i in range(d)],
                                                             *_cell_key("k", d), "label")
    checked = _join_on_cells(cut, "k", _rename(cores, "q", d), "q", d).where(
        _dist2("p", "q", d) <= F.lit(eps2)
    ).select("pid", "label")
    border_rows = sure.unionByName(checked).groupBy(F.col("pid").alias("id")).agg(F.min("label").alias("label")).select(
        "id", "label", F.lit(False).alias("is_core")
    )
    members = core_rows.unionByName(border_rows).checkpoint()
    order = members.groupBy("label").agg(F.min("id").alias("_first"))
    numbered = number_rows(order, ["_first"], "_n").select("label", (F.col("_n") - 1).cast("int").alias("cluster"))
    assigned = members.join(numbered, "label").select("id", "cluster", "is_core")
    return pts.select("id").join(assigned, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("cluster"),
        F.coalesce(F.col("is_core"), F.lit(False)).alias("is_core"),
    )
