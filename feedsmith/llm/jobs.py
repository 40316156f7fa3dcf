"""Runnable corpus jobs ``(spark, tables_dir) -> DataFrame`` with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import (decontaminate, importance, language_id, line_dedup, minhash, mixing, neighbours, ngram_lm, secret_scan, simhash,
                           surrogates, token_alignment, url_rules)
from feedsmith.llm.text import written
from feedsmith.plans.catalog import read_table


def _hash_part(modulus: int):
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them, held out, is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_hash_part(3) == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model) \
                      .select("doc_id", "held_out", "lang_pred", "score", "fits")


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines found in ten or more documents are dropped."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_key")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.Mix(read_table(spark, tables_dir, "documents")).shares()


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all places, and a digest of the strong ones."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[secret_scan.count_of("strong", k).alias(f"n_{k}") for k in secret_scan.STRONG],
                        F.sha2(secret_scan.listed(F.col("strong")), 256).alias("base_sha256"),
                        secret_scan.listed(F.concat("strong", "linked")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_rules.judge(read_table(spark, tables_dir, "pages"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a language model; a seventh of them, held out, is never learned from."""
    held_out = F.coalesce(_hash_part(7) == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = ngram_lm.train(docs.where("not held_out"))
    return ngram_lm.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(model.totals.get("tokens", 0))).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced; ``key`` defaults to the environment's SURROGATE_KEY, else to a
    random one, with which no later run agrees."""
    key = key or os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    return surrogates.pseudonymize(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.search(vectors, vectors.where("vec_id % 50 = 0"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how many stand for their usual counterparts."""
    aligned = token_alignment.align(read_table(spark, tables_dir, "documents"), tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.rate(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of documents with mostly the same word shingles that every document belongs to."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark's texts, and which twentieth is drawn for it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weighed = importance.weigh(docs, read_table(spark, tables_dir, "benchmark")).drop("text")
    return importance.ranked(written(weighed, "weighed")).select("doc_id", "n_features", "weight", "score", "rank")
