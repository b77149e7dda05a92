"""Jobs over the ``documents`` table of a data folder, with production settings."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (
    exact_copies,
    leaks,
    licenses,
    manifest,
    mixing,
    near_copies,
    ngram_model,
    page_text,
    personal,
    prefix_trie,
    secrets,
    token_counts,
    toxicity,
)
from shelfmark.sources.tables import read_table


def fold(parts: int) -> Column:
    """The part, from 0, that a document falls into by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: documents whose five-word shingles agree by 85 percent."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers, and what their contexts reveal besides."""
    return personal.find_personal_data(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of the corpus, one seventh of it held out."""
    return ngram_model.score_texts(read_table(spark, data_dir, "documents"), fold(7) == 2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy a benchmark item, exactly or edited."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys, tokens and private keys in documents."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; one fifth of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    judge = toxicity.learn(docs, read_table(spark, data_dir, "labels"), fold(5) != 0)
    held_out = F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out")
    return toxicity.score_toxicity(docs, judge).select("doc_id", held_out, "score", "predicted", "clause_sum")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, white space aside, and the one of each that stays."""
    return exact_copies.exact_groups(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document; the folder with tokenizers is named by TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix with target weights per source takes each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of the documents by language, and whether it tells a third of them, put in lower case, from the originals."""
    text, received = F.col("text"), F.translate("text", ascii_uppercase, ascii_lowercase)
    fields = lambda text: manifest.leaf(*(text if name == "text" else F.col(name) for name in manifest.FIELDS))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", fields(text).alias("leaf"), F.when(fold(3) == 0, fields(received)).alias("received")
    )
    rows = manifest.build_manifest(docs, group="lang", order="doc_id")
    proven = rows.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof(F.col("path")).alias("proof_sha256"),
        manifest.folded_root(F.coalesce("received", "leaf"), F.col("path")).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared prefixes of conversations, each rebuilt on up to three first turns of the conversation that opens its group of 20."""
    conv_id = F.col("conv_id")
    head = F.crc32(conv_id.cast("string").cast("binary")) % 4
    return prefix_trie.prefix_trie(read_table(spark, data_dir, "conversations"), conv_id - conv_id % 20, head, longest_head=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages, page_text.learn(pages))
