"""Knowledge-graph jobs: build the vertex and edge tables and browse them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import graph as G
from shelfmark.plans.common import load_clean, store_clean, with_clean
from shelfmark.session import job_folder
from shelfmark.sources.writers import write_parquet, write_tables

# What the graph reads of the clean lines.
LINE_COLUMNS = ("row_id", "order_id", "order_date", "ship_mode", "customer_id", "customer_name", "segment", "city", "state", "region",
                "product_id", "category", "sub_category", "product_name", "sales")


def graph_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges, from clean lines that are stored once: each kind of entity reads them, and would drop resent copies anew."""
    return G.build_graph(store_clean(spark, data_dir, LINE_COLUMNS))


def write_graph(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> str:
    """Build the graph from the order lines and store vertices and edges under a new folder; return it."""
    out = output_dir or job_folder(spark, "knowledge_graph")
    vertices, edges = graph_tables(spark, data_dir)
    write_tables({"vertices": vertices, "edges": edges}, out)
    return out


def read_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges stored by :func:`write_graph`."""
    return spark.read.parquet(os.path.join(folder, "vertices")), spark.read.parquet(os.path.join(folder, "edges"))


def stored_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build and store the graph once, then read it: lookups that touch vertices or edges
    several times scan the stored tables instead of re-deriving the graph from the lines."""
    return read_graph(spark, write_graph(spark, data_dir))


def build_knowledge_graph(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write vertices and edges; return the vertices with their out-degree."""
    v, e = read_graph(spark, write_graph(spark, data_dir, output_dir))
    degree = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_edges"))
    return v.join(degree, "id", "left").select(
        "id", "type", "name", "attrs", F.coalesce(F.col("out_edges"), F.lit(0)).alias("out_edges")
    )


# Sample ids for entity lookup: one vertex of several kinds.
DEFAULT_ENTITY_IDS = ("cat:Furniture", "subcat:Chairs", "seg:Consumer", "region:West", "ship:Same Day", "tier:Premium")


def get_entities(spark: SparkSession, data_dir: str, ids: tuple[str, ...] = DEFAULT_ENTITY_IDS) -> DataFrame:
    vertices, _ = stored_graph(spark, data_dir)
    return G.get_entities(vertices, ids)


def search_entities(spark: SparkSession, data_dir: str, query: str = "chair", vtype: str | None = None) -> DataFrame:
    vertices, _ = stored_graph(spark, data_dir)
    return G.search_entities(vertices, query, vtype)


def neighbors(
    spark: SparkSession, data_dir: str, ids: tuple[str, ...] | None = None, query: str = "chair"
) -> DataFrame:
    """Outgoing neighbors of ``ids``, or of every vertex matching ``query`` when no ids are given."""
    vertices, edges = stored_graph(spark, data_dir)
    chosen = ids if ids is not None else G.search_entities(vertices, query).select(F.col("id").alias("src"))
    return G.neighbors(vertices, edges, chosen)


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = stored_graph(spark, data_dir)
    return G.graph_stats(vertices, edges)


def entities_of_type(spark: SparkSession, data_dir: str, vtype: str = "product", query: str | None = None) -> DataFrame:
    vertices, _ = stored_graph(spark, data_dir)
    return G.entities_of_type(vertices, vtype, query)


def ego_subgraph(spark: SparkSession, data_dir: str, query: str = "chair") -> DataFrame:
    vertices, edges = stored_graph(spark, data_dir)
    return G.ego_subgraph(vertices, edges, query)


def induced_subgraph(
    spark: SparkSession, data_dir: str, types: tuple[str, ...] = ("category", "subcategory", "product")
) -> DataFrame:
    vertices, edges = stored_graph(spark, data_dir)
    return G.induced_subgraph(vertices, edges, types)


def symbol_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.symbol_dictionary(load_clean(spark, data_dir, dedupe=False))


def symbol_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_clean(spark, data_dir)
    vertices, _ = G.build_graph(lines)
    return G.symbol_usage(vertices, G.symbol_dictionary(lines))


SYMBOL_DICTIONARY_SQL = with_clean(
    """SELECT DISTINCT 'segment' AS vocabulary, segment AS value FROM clean WHERE segment IS NOT NULL
UNION ALL SELECT DISTINCT 'region', region FROM clean WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'ship_mode', ship_mode FROM clean WHERE ship_mode IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM clean WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'sub_category', sub_category FROM clean WHERE sub_category IS NOT NULL
UNION ALL SELECT * FROM (VALUES ('clv_tier', 'Bronze'), ('clv_tier', 'Silver'), ('clv_tier', 'Gold'),
  ('recency_tier', 'Active'), ('recency_tier', 'Warm'), ('recency_tier', 'Cold'),
  ('frequency_tier', 'Low'), ('frequency_tier', 'Medium'), ('frequency_tier', 'High'),
  ('price_tier', 'Budget'), ('price_tier', 'Mid'), ('price_tier', 'Premium'))"""
)
