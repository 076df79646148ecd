"""The corpus operators as jobs over a data folder: ``(spark, data_dir) -> DataFrame``.

Each job applies one operator to its whole table and returns a narrow result: ids, figures and
digests instead of texts.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm import (bpe, clusters, decontamination, extraction, host_rules, language, passages, private_data,
                            quality, sharding, similarity, warc)
from eventtally.llm.tables import table
from eventtally.session import new_work_dir


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places every document in one of 8 shards with equal row counts and the corpus's mixture."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.proportional_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def judge_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps or drops every document by its own counts and by its source's failure rate."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return host_rules.judge_documents(docs).select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "host_rate")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of every document; one id in three, by hash, is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language.train(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model)


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both."""

    def digests(encoder: bpe.Encoder, ids: np.ndarray) -> tuple[int, str, str]:
        decimal = " ".join(map(encoder.texts.__getitem__, ids.tolist()))
        return len(ids), hashlib.sha256(decimal.encode()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.with_encoder(docs, rank_file(), "text", digests,
                            "n_tokens long, ids_sha256 string, decoded_sha256 string")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page in a new folder under the shared one, then lists the records read back."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(table(spark, data_dir, "pages"), path, datetime(2026, 10, 5))
    return warc.read_archives(spark, path).drop("payload", "url")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extraction.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with up to a fifth of its words edited."""
    return decontamination.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of 0.9 or more over 3-word shingles."""
    return similarity.similar_groups(table(spark, data_dir, "documents"))


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, small edits allowed."""
    return passages.shared_passages(table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document from 0 to 1 and keeps those that are more likely good than bad."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.train(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts every embedding in one of 8 clusters, with digests of the final centroids."""
    found = clusters.cluster(table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what strict patterns find, and all spans."""
    found = private_data.personal_data(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
              for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
