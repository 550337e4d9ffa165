"""Corpus jobs ``job(spark, base_dir)`` over the tables ``documents``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import decontaminate, exact_dedup, html_text, language_id, pieces, pitman_yor, repeats, secret_scan, sharding, simhash, token_count, whitening
from tillage.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_path() -> str:
    """The piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def text_bucket(name: str, buckets: int = 5):
    """A document's fold: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % buckets


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by models trained on four fifths of the labelled documents.

    ``held_out`` marks the documents that training never sees.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    models = language_id.fit_languages(docs.where(text_bucket("doc_id") != 0))
    found = language_id.identify_languages(docs.drop("lang"), models)
    return found.select("doc_id", F.coalesce(text_bucket("doc_id") == 0, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "accepted", "cross_entropy")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark: words hit, items found, and the verdict."""
    found = decontaminate.find_contamination(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), "contaminated", "removal_spans")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 bits apart."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=2)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids, with a check that decoding restores the text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, pieces.load_piece_model(piece_model_path())).drop("text")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals documents to 16 shards by their id alone, and shows where each would go with 17."""
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.rendezvous_shard(key, [1.0] * 16).alias("shard"),
        sharding.rendezvous_shard(key, [1.0] * 17).alias("grown_shard"))
    return sharding.number_rows(docs, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = token_count.count_tokens(docs, piece_model_path())
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays for its text, and how many share the text."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them.

    ``held_out`` marks the documents that training never sees; ``base_score`` is the plain smoothed
    word frequency to compare with.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = pitman_yor.fit_model(docs.where(~F.coalesce(text_bucket("doc_id") == 1, F.lit(False))).select("text"))
    scored = pitman_yor.score_texts(docs, model)
    return scored.select("doc_id", F.coalesce(text_bucket("doc_id") == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps when passages of 50 bytes that an earlier document has are removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    found = repeats.remove_repeats(docs)
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and a hash of what the rules find, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"))
    listed = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed("found"), 256).alias("base_sha256"), listed("spans").alias("spans"))
