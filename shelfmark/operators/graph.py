"""A property graph of the business as vertex and edge tables.

Vertices: ``id, type, name, attrs`` (a string map for browsing and search).
Edges: ``src, dst, label`` with optional ``count``, ``total`` and
``days_since``. Ids carry a type prefix (``cat:``, ``subcat:``, ``seg:``,
``region:``, ``ship:``, ``tier:``, ``prod:``, ``loc:``, ``cust:``) so one id
space holds every kind of entity.

Every piece is an aggregation over clean lines; caps (top products, top
customer-product spends) are ordered top-k cuts with a unique tie-breaker.
Lookups take ids or search text and stay DataFrame joins and filters, so they
run on a graph of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.tiers import (
    CLV_TIERS,
    FREQUENCY_TIERS,
    MINER_RECENCY_TIERS,
    PRICE_TIERS,
    RECENCY_TIERS,
    Bands,
    assign_tier,
)
from shelfmark.operators.features import customer_profile_table
from shelfmark.operators.reports import customer_product_stats, top_products_by_sales
from shelfmark.functions.scalars import with_row

VERTEX_COLUMNS = ["id", "type", "name", "attrs"]
EDGE_COLUMNS = ["src", "dst", "label", "count", "total", "days_since"]


def _attrs(**cols: Column) -> Column:
    entries = []
    for k, v in cols.items():
        entries += [F.lit(k), v.cast("string")]
    return F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull()) if entries else F.create_map().cast(
        "map<string,string>"
    )


def _vertex(df: DataFrame, prefix: str, key: Column, vtype: str, name: Column, **attrs: Column) -> DataFrame:
    return df.select(
        F.concat(F.lit(prefix), key).alias("id"),
        F.lit(vtype).alias("type"),
        name.cast("string").alias("name"),
        _attrs(**attrs).alias("attrs"),
    )


def _edge(df: DataFrame, src: Column, dst: Column, label: str, count=None, total=None, days_since=None) -> DataFrame:
    return df.select(
        src.alias("src"),
        dst.alias("dst"),
        F.lit(label).alias("label"),
        (count if count is not None else F.lit(None)).cast("long").alias("count"),
        (total if total is not None else F.lit(None)).cast("decimal(28,4)").alias("total"),
        (days_since if days_since is not None else F.lit(None)).cast("int").alias("days_since"),
    )


def taxonomy(lines: DataFrame, price: Bands = PRICE_TIERS) -> tuple[list[DataFrame], list[DataFrame]]:
    """Category, sub-category, segment, region, ship-mode and price-tier vertices;
    sub-category ``belongs_to`` category edges. Values come from the data."""
    spark = lines.sparkSession
    cats = lines.where(F.col("category").isNotNull()).select("category").distinct()
    subs = lines.where(F.col("sub_category").isNotNull()).select("category", "sub_category").distinct()
    segs = lines.where(F.col("segment").isNotNull()).select("segment").distinct()
    regions = lines.where(F.col("region").isNotNull()).select("region").distinct()
    tiers = spark.createDataFrame([(t,) for t in price.labels], "tier string")
    vertices = [
        _vertex(cats, "cat:", F.col("category"), "category", F.col("category")),
        _vertex(subs.select("sub_category").distinct(), "subcat:", F.col("sub_category"), "subcategory", F.col("sub_category")),
        _vertex(segs, "seg:", F.col("segment"), "segment", F.col("segment")),
        _vertex(regions, "region:", F.col("region"), "region", F.col("region")),
        _vertex(tiers, "tier:", F.col("tier"), "price_tier", F.col("tier")),
    ]
    edges = [
        _edge(
            subs.where(F.col("category").isNotNull()),
            F.concat(F.lit("subcat:"), F.col("sub_category")),
            F.concat(F.lit("cat:"), F.col("category")),
            "belongs_to",
        )
    ]
    return vertices, edges


def ship_mode_vertices(lines: DataFrame) -> DataFrame:
    """ship:{mode} vertices carrying the number of orders that used the mode."""
    usage = lines.where(F.col("ship_mode").isNotNull()).groupBy("ship_mode").agg(
        F.countDistinct("order_id").alias("orders")
    )
    return _vertex(usage, "ship:", F.col("ship_mode"), "ship_mode", F.col("ship_mode"), orders=F.col("orders"))


def product_layer(lines: DataFrame, top_n: int = 200, price: Bands = PRICE_TIERS) -> tuple[DataFrame, DataFrame]:
    """The top products by sales as vertices with mean price and tier; belongs_to
    and price_tier edges."""
    top = top_products_by_sales(lines, top_n, price)
    subs = lines.groupBy("product_id").agg(F.min("sub_category").alias("sub_category"))
    prods = top.join(subs, "product_id", "left")
    v = _vertex(
        prods, "prod:", F.col("product_id"), "product", F.col("product_name"),
        total_sales=F.col("total_sales"), avg_price=F.col("avg_price"), price_tier=F.col("price_tier"),
        sub_category=F.col("sub_category"), rank=F.col("rank"),
    )
    pid = F.concat(F.lit("prod:"), F.col("product_id"))
    e = _edge(prods.where(F.col("sub_category").isNotNull()), pid, F.concat(F.lit("subcat:"), F.col("sub_category")), "belongs_to").unionByName(
        _edge(prods.where(F.col("price_tier").isNotNull()), pid, F.concat(F.lit("tier:"), F.col("price_tier")), "price_tier")
    )
    return v, e


def location_layer(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    locs = lines.where(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy("city", "state").agg(
        F.min("region").alias("region")
    )
    key = F.concat(F.col("city"), F.lit("|"), F.col("state"))
    v = _vertex(locs, "loc:", key, "location", F.concat(F.col("city"), F.lit(", "), F.col("state")),
                state=F.col("state"), region=F.col("region"))
    e = _edge(locs.where(F.col("region").isNotNull()), F.concat(F.lit("loc:"), key),
              F.concat(F.lit("region:"), F.col("region")), "in_region")
    return v, e


def customer_layer(lines: DataFrame, clv: Bands = CLV_TIERS, recency: Bands = RECENCY_TIERS,
                   frequency: Bands = FREQUENCY_TIERS) -> tuple[DataFrame, DataFrame]:
    """cust: vertices for customers with orders; belongs_to segment edges."""
    prof = customer_profile_table(lines, None, clv, recency, frequency)
    names = lines.groupBy("customer_id").agg(
        F.max_by("customer_name", "row_id").alias("customer_name"), F.max_by("segment", "row_id").alias("segment")
    )
    c = prof.join(names, "customer_id")
    v = _vertex(
        c, "cust:", F.col("customer_id"), "customer", F.col("customer_name"),
        segment=F.col("segment"), total_spent=F.col("total_spent"), order_count=F.col("order_count"),
        days_since_last=F.col("days_since_last"), clv_tier=F.col("clv_tier"), recency_tier=F.col("recency_tier"),
        frequency_tier=F.col("frequency_tier"), category_affinity=F.col("category_affinity"),
    )
    e = _edge(c.where(F.col("segment").isNotNull()), F.concat(F.lit("cust:"), F.col("customer_id")),
              F.concat(F.lit("seg:"), F.col("segment")), "belongs_to")
    return v, e


def bought_subcategory_edges(lines: DataFrame) -> DataFrame:
    """cust -> subcat edges with line count, spend and days since the last purchase."""
    as_of = lines.agg(F.max("order_date").alias("as_of"))
    agg = (
        lines.where(F.col("sub_category").isNotNull())
        .groupBy("customer_id", "sub_category")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"), F.max("order_date").alias("last"))
        .transform(with_row(as_of))
    )
    return _edge(agg, F.concat(F.lit("cust:"), F.col("customer_id")), F.concat(F.lit("subcat:"), F.col("sub_category")),
                 "bought_subcategory", F.col("n"), F.col("s"), F.datediff("as_of", "last"))


def bought_product_edges(lines: DataFrame, product_vertices: DataFrame, top_n: int = 500, min_spend: float = 500) -> DataFrame:
    """The largest customer-product spends, kept only where the product is a vertex."""
    top = customer_product_stats(lines, top_n, min_spend)
    e = _edge(top, F.concat(F.lit("cust:"), F.col("customer_id")), F.concat(F.lit("prod:"), F.col("product_id")),
              "bought", None, F.col("spend"))
    return e.join(product_vertices.select(F.col("id").alias("dst")), "dst", "left_semi").select(*EDGE_COLUMNS)


def build_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All vertices (one row per id, attributes merged) and edges (one row per (src, dst, label))."""
    tax_v, tax_e = taxonomy(lines)
    prod_v, prod_e = product_layer(lines)
    loc_v, loc_e = location_layer(lines)
    cust_v, cust_e = customer_layer(lines)
    vparts = [*tax_v, ship_mode_vertices(lines), prod_v, loc_v, cust_v]
    eparts = [*tax_e, prod_e, loc_e, cust_e, bought_subcategory_edges(lines), bought_product_edges(lines, prod_v)]
    vertices = vparts[0]
    for p in vparts[1:]:
        vertices = vertices.unionByName(p)
    vertices = vertices.groupBy("id").agg(
        F.min("type").alias("type"),
        F.min("name").alias("name"),
        F.map_from_entries(F.flatten(F.collect_list(F.map_entries("attrs")))).alias("attrs"),
    )
    edges = eparts[0]
    for p in eparts[1:]:
        edges = edges.unionByName(p)
    edges = edges.groupBy("src", "dst", "label").agg(
        F.max("count").alias("count"), F.max("total").alias("total"), F.max("days_since").alias("days_since")
    )
    return vertices, edges


# ---------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------


def get_entities(vertices: DataFrame, ids: Sequence[str]) -> DataFrame:
    wanted = vertices.sparkSession.createDataFrame([(i,) for i in ids], "id string")
    return vertices.join(wanted, "id", "left_semi")


def search_entities(vertices: DataFrame, query: str, vtype: str | None = None, limit: int | None = None) -> DataFrame:
    """Case-insensitive literal substring match on id or name; all hits, or the first ``limit`` by id."""
    q = query.lower()
    hit = F.lower(F.col("id")).contains(q) | F.coalesce(F.lower(F.col("name")).contains(q), F.lit(False))
    df = vertices.where(hit)
    if vtype:
        df = df.where(F.col("type") == vtype)
    return df if limit is None else df.orderBy("id").limit(limit)


def neighbors(vertices: DataFrame, edges: DataFrame, ids: Sequence[str] | DataFrame, max_nodes: int | None = None) -> DataFrame:
    """Outgoing neighbors of the given vertices with edge and neighbor attributes;
    all of them, or the first ``max_nodes`` of each source by neighbor id."""
    src = ids if isinstance(ids, DataFrame) else vertices.sparkSession.createDataFrame([(i,) for i in ids], "src string")
    out = edges.join(src, "src", "left_semi").join(
        vertices.select(F.col("id").alias("dst"), F.col("type").alias("dst_type"), F.col("name").alias("dst_name"),
                        F.col("attrs").alias("dst_attrs")),
        "dst",
    )
    if max_nodes is None:
        return out
    w = Window.partitionBy("src").orderBy("dst", "label")
    return out.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= max_nodes).drop("_n")


def graph_stats(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices per type, all vertices and all edges, as (kind, type, count)."""
    per_type = vertices.rollup("type").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("vertices").alias("kind"), F.coalesce(F.col("type"), F.lit("*")).alias("type"), "count"
    )
    total_edges = edges.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("edges").alias("kind"), F.lit("*").alias("type"), "count"
    )
    return per_type.unionByName(total_edges)


def entities_of_type(vertices: DataFrame, vtype: str, query: str | None = None, limit: int | None = None) -> DataFrame:
    """One type's vertices with each attribute as a column; all that match, or the first ``limit`` by id."""
    of_type = vertices.where(F.col("type") == vtype)
    # The attribute names of one type form a small vocabulary.
    keys = sorted(r.k for r in of_type.select(F.explode(F.map_keys("attrs")).alias("k")).distinct().collect())
    df = of_type
    if query:
        q = query.lower()
        df = df.where(F.lower(F.col("id")).contains(q) | F.coalesce(F.lower(F.col("name")).contains(q), F.lit(False)))
    if limit is not None:
        df = df.orderBy("id").limit(limit)
    return df.select("id", "name", *[F.col("attrs")[k].alias(k) for k in keys])


def ego_subgraph(
    vertices: DataFrame, edges: DataFrame, query: str, first_hop: int = 50, expand: int = 10, second_hop: int = 30
) -> DataFrame:
    """The first search hit, up to ``first_hop`` neighbors, then up to ``second_hop``
    new vertices from each of the first ``expand`` neighbors. Rows: id, type, name, hop."""
    center = search_entities(vertices, query, limit=1).select(F.col("id").alias("src"))
    hop1 = neighbors(vertices, edges, center, first_hop).select(F.col("dst").alias("id"))
    seen = center.select(F.col("src").alias("id")).unionByName(hop1)
    w = Window.orderBy("id")
    expanders = hop1.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= expand).select(F.col("id").alias("src"))
    cand = edges.join(expanders, "src", "left_semi").select("src", F.col("dst").alias("id")).join(seen, "id", "left_anti")
    w2 = Window.partitionBy("src").orderBy("id")
    hop2 = cand.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= second_hop).select("id").distinct()
    ids = (
        center.select(F.col("src").alias("id"), F.lit(0).alias("hop"))
        .unionByName(hop1.select("id", F.lit(1).alias("hop")))
        .unionByName(hop2.select("id", F.lit(2).alias("hop")))
        .groupBy("id").agg(F.min("hop").alias("hop"))
    )
    return vertices.join(ids, "id").select("id", "type", "name", "hop")


def induced_subgraph(vertices: DataFrame, edges: DataFrame, types: Sequence[str], max_nodes: int = 60) -> DataFrame:
    """Vertices of the chosen types (first max_nodes by id) and the edges among them.

    Rows: kind ('vertex' or 'edge'), id, dst, type_or_label, name."""
    chosen = vertices.where(F.col("type").isin(list(types))).orderBy("id").limit(max_nodes).select("id", "type", "name")
    ids = chosen.select("id")
    inner = edges.join(ids.select(F.col("id").alias("src")), "src", "left_semi").join(
        ids.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    return chosen.select(
        F.lit("vertex").alias("kind"), "id", F.lit(None).cast("string").alias("dst"), F.col("type").alias("type_or_label"), "name"
    ).unionByName(
        inner.select(F.lit("edge").alias("kind"), F.col("src").alias("id"), "dst", F.col("label").alias("type_or_label"),
                     F.lit(None).cast("string").alias("name"))
    )


def symbol_dictionary(lines: DataFrame) -> DataFrame:
    """(vocabulary, value) for the business vocabularies and the tier labels."""
    spark = lines.sparkSession
    parts = [
        lines.where(F.col(c).isNotNull()).select(F.lit(c).alias("vocabulary"), F.col(c).alias("value")).distinct()
        for c in ("segment", "region", "ship_mode", "category", "sub_category")
    ]
    constants = [
        (name, label)
        for name, bands in (
            ("clv_tier", CLV_TIERS), ("recency_tier", MINER_RECENCY_TIERS),
            ("frequency_tier", FREQUENCY_TIERS), ("price_tier", PRICE_TIERS),
        )
        for label in bands.labels
    ]
    out = spark.createDataFrame(constants, "vocabulary string, value string")
    for p in parts:
        out = out.unionByName(p)
    return out


def symbol_usage(vertices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per symbol, how many vertex values (attributes, names and types) equal it ignoring case."""
    values = vertices.select(
        F.explode(F.concat(F.map_values("attrs"), F.array(F.col("name"), F.col("type")))).alias("v")
    ).where(F.col("v").isNotNull())
    counts = values.groupBy(F.lower("v").alias("_k")).agg(F.count(F.lit(1)).alias("uses"))
    return symbols.withColumn("_k", F.lower("value")).join(counts, "_k", "left").select(
        "vocabulary", "value", F.coalesce(F.col("uses"), F.lit(0)).cast("long").alias("uses")
    )

