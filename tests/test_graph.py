import os

from shelfmark.operators import graph as G
from shelfmark.plans import graph as GP
from shelfmark.plans.common import load_clean
from tests.oracle import assert_same, duck


def test_graph_shape_and_lookups(spark, sf001, tmp_folder):
    lines = load_clean(spark, sf001)
    vertices, edges = G.build_graph(lines)
    vertices.cache()
    edges.cache()
    types = {r.type: r["count"] for r in G.graph_stats(vertices, edges).where("kind = 'vertices'").collect()}
    assert {"category", "subcategory", "segment", "region", "ship_mode", "price_tier", "product", "location", "customer"} <= set(types)
    assert types["product"] == min(200, lines.select("product_id").distinct().count())
    assert types["category"] == lines.select("category").distinct().count()
    n_sub = lines.select("sub_category").distinct().count()
    assert types["subcategory"] == n_sub
    # one row per id and per (src, dst, label)
    assert vertices.count() == vertices.select("id").distinct().count()
    assert edges.count() == edges.select("src", "dst", "label").distinct().count()
    # every edge end that is a product or customer is a vertex
    dangling = edges.join(vertices.select(F_id("dst")), "dst", "left_anti").count()
    assert dangling == 0
    customers = lines.select("customer_id").distinct().count()
    assert types["customer"] == customers
    hits = G.search_entities(vertices, "CHAIR").collect()
    assert hits and all("chair" in (h.id.lower() + (h.name or "").lower()) for h in hits)
    assert [r.id for r in G.get_entities(vertices, ["subcat:Chairs", "nope"]).collect()] == ["subcat:Chairs"]
    nb = G.neighbors(vertices, edges, ["subcat:Chairs"]).collect()
    assert [r.dst for r in nb] == ["cat:Furniture"]
    ego = G.ego_subgraph(vertices, edges, "furniture").collect()
    assert {r.hop for r in ego} <= {0, 1, 2} and any(r.hop == 0 for r in ego)
    sub = G.induced_subgraph(vertices, edges, ["category", "subcategory"]).collect()
    assert sum(1 for r in sub if r.kind == "edge") == n_sub
    listed = G.entities_of_type(vertices, "product", "v2")
    assert "price_tier" in listed.columns


def F_id(name):
    from pyspark.sql import functions as F

    return F.col("id").alias(name)


def test_build_job_writes_tables(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "kg")
    v = GP.build_knowledge_graph(spark, sf001, out)
    assert v.count() > 0 and os.path.isdir(os.path.join(out, "edges"))


def test_symbol_dictionary_matches_sql(spark, sf001):
    assert_same(GP.symbol_dictionary(spark, sf001), duck(sf001), GP.SYMBOL_DICTIONARY_SQL)


def test_symbol_usage_counts(spark, sf001):
    rows = {(r.vocabulary, r.value): r.uses for r in GP.symbol_usage(spark, sf001).collect()}
    assert rows[("category", "Furniture")] > 0


def test_graph_removes_copies_once(spark, sf001):
    vertices, edges = GP.graph_tables(spark, sf001)
    for table in (vertices, edges):
        assert "hashpartitioning(row_id" not in table._jdf.queryExecution().toString()
    fresh_vertices, fresh_edges = G.build_graph(load_clean(spark, sf001))
    assert sorted(edges.collect(), key=str) == sorted(fresh_edges.collect(), key=str)
    key = lambda row: row.id
    assert sorted(vertices.collect(), key=key) == sorted(fresh_vertices.collect(), key=key)
