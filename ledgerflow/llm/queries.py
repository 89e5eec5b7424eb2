"""The text operators bound to their tables: every query takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bpe, licenses, packing, quality_model, quality_rules, repeats, secret_scan, shards, shingle_join, toxicity, vector_search)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts of the table, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is abusive; a third of the labels is held out."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), _fold(3, 1))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in each document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality; a quarter of the labels is held out."""
    return quality_model.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), _fold(4, 2))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in training sequences of 2,048 words."""
    return packing.pack_documents(_table(spark, root, "documents")).drop("text")


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lands in 16 shuffled shards, with the size and checksum of its text."""
    return shards.document_layout(_table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in each document, also below layers of encoding."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return shingle_join.jaccard_components(_table(spark, root, "documents"), shingle_words=3, percent=90)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the verdict of the weak quality rules for each document."""
    return quality_rules.rate_quality(_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of each document's ids and decoded text."""
    return bpe.token_digests(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages that occur earlier, and a checksum of the rest."""
    return repeats.drop_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
