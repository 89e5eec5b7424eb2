"""Turns raw documents into packed training sequences, one written stage after the other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality_model import keep_quality
from ledgerflow.llm.quality_rules import keep_good
from ledgerflow.llm.secret_scan import redact_secrets
from ledgerflow.llm.shingle_join import drop_near_copies
from ledgerflow.session import shared_dir


def apply_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the weak quality rules reject together."""
    return keep_good(docs)


def apply_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier finds poor. It is fitted on all labelled documents, as few
    poor ones are left to learn from after the rules."""
    return keep_quality(docs, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces credentials in the texts."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every remaining document, with its text, in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near copies", drop_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``<root>/documents.parquet``; each stage is written to the shared folder and read
    again, so a failure later on never repeats it."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
