"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns
one row per document or page with the operator's findings, reduced to counts
and digests where the full output would repeat the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    bpe,
    byte_bpe,
    centroid_clusters,
    collocations,
    exact_dedup,
    html_text,
    language_id,
    mixing,
    near_copies,
    personal_data,
    repeated_text,
    text_quality,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them and tested on the rest."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures they rest on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    judged = text_quality.judge_quality(docs, _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *text_quality.STATS, "base_failed", "kept", "failed_measures")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are linked by near-equal word shingles."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"), shingle_words=3, similarity=0.9)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.FORMATS), F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans")
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text.

    The tokenizer file defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"), tokenizer_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    found = repeated_text.remove_repeated_text(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each group that stays."""
    return exact_dedup.find_exact_copies(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of each document's byte-level ids and decoded bytes.

    The rank file defaults to ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), rank_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding vector, with the clusters' inertia and a digest of the centroid."""
    found = centroid_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    written = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(written, 256)).drop("centroid")
