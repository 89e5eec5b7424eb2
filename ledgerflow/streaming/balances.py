"""Customers' running totals kept current from a stream of approve and reject requests.

Only the first decision (lowest request id) on a Pending invoice applies, and requests can arrive
out of request-id order, so each micro-batch merges its decisions into a versioned table of the
winning decision per invoice, then recomputes the totals of just the customers whose winners
changed. Every output is written as version ``batch_id`` and each batch reads version
``batch_id - 1``: a retried batch rewrites the same version, so nothing is ever posted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.ledger import approval_postings, posted_customer_totals
from ledgerflow.sources.requests import PAYLOAD, field_value, rejection_reason
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.common import path_exists, run_folders, stream_table

ROUTES = ("invoices/approve", "invoices/reject")
WINNERS = "invoice_id bigint, request_id bigint, action string"
TOTALS = ("customer_id bigint, outstanding decimal(22,2), total_payments decimal(22,2), last_transaction date, "
          "approvals bigint")


def decision_stream(requests: DataFrame) -> DataFrame:
    """Accepted approve and reject requests: request_id, invoice_id, action.

    There is no watermark, so a request counts however late it arrives. One delivered twice does no harm:
    only the lowest request id of an invoice is kept.
    """
    rows = (requests.filter(F.col("route").isin(*ROUTES)).withColumn(PAYLOAD, F.expr("try_parse_json(body)"))
            .filter(rejection_reason(F.col("route"), ROUTES).isNull()))
    return rows.select("request_id", field_value("invoice_id", "bigint").alias("invoice_id"),
                       F.substring_index("route", "/", -1).alias("action"))


def _version(folder: str, name: str, version: int) -> str:
    return os.path.join(folder, name, f"v={version}")


def merge_batch(spark: SparkSession, folder: str, batch: DataFrame, batch_id: int, invoices: DataFrame,
                customers: DataFrame) -> None:
    """Fold one micro-batch of decisions into the winners and the customer totals."""
    prev_w = _version(folder, "winners", batch_id - 1)
    prev_t = _version(folder, "totals", batch_id - 1)
    winners = spark.read.parquet(prev_w) if path_exists(spark, prev_w) else spark.createDataFrame([], WINNERS)
    totals = spark.read.parquet(prev_t) if path_exists(spark, prev_t) else spark.createDataFrame([], TOTALS)
    best = F.min(F.struct("request_id", "action"))
    incoming = batch.groupBy("invoice_id").agg(best.alias("_w")).select(
        "invoice_id", F.col("_w.request_id").alias("request_id"), F.col("_w.action").alias("action"))
    merged = (winners.unionByName(incoming).groupBy("invoice_id").agg(best.alias("_w"))
              .select("invoice_id", F.col("_w.request_id").alias("request_id"), F.col("_w.action").alias("action")))
    merged.write.mode("overwrite").parquet(_version(folder, "winners", batch_id))
    merged = spark.read.parquet(_version(folder, "winners", batch_id))
    pending = invoices.filter(F.col("status") == "Pending").select(F.col("id").alias("invoice_id"), "customer_id")
    touched = (incoming.select("invoice_id").join(pending, "invoice_id")
               .select(F.col("customer_id").alias("_touched")).distinct())
    applied = (merged.join(pending, "invoice_id").join(touched, F.col("customer_id") == F.col("_touched"), "left_semi")
               .select("request_id", "invoice_id", "action"))
    fresh = posted_customer_totals(customers, approval_postings(applied, invoices))
    touched_ids = touched.select(F.col("_touched").try_cast("bigint").alias("customer_id"))
    kept = totals.join(touched_ids, "customer_id", "left_anti")
    kept.unionByName(fresh.select(*spark.createDataFrame([], TOTALS).columns)).write.mode("overwrite").parquet(
        _version(folder, "totals", batch_id))


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    base = os.path.join(folder, "totals")
    if not path_exists(spark, base):
        return spark.createDataFrame([], TOTALS)
    versions = spark.read.parquet(base)
    top = versions.agg(F.max("v").alias("v"))
    return versions.join(top, "v", "left_semi").drop("v")


def stream_customer_balances(spark: SparkSession, root: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the request log as a stream, posting approvals to customers; return the totals."""
    checkpoint, sink = run_folders(spark, "customer_balances", run_id)
    invoices = read_table(spark, root, "invoices")
    customers = read_table(spark, root, "customers")

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, sink, batch, batch_id, invoices, customers)

    requests = stream_table(spark, root, "api_requests", max_files_per_trigger)
    q = (decision_stream(requests).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_totals(spark, sink)
