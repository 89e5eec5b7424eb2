"""Invoice decisions and payment requests applied together, so that they act on each other.

A receipt that settles an invoice stops later decisions on it, and a deleted payment takes no more requests.
Still nothing is replayed row by row: what a request finds depends only on whether another one came before
it, so the first and last request of each kind per document tell how the document ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY
from ledgerflow.plans.ledger import Run, apply_decisions, approval_postings, log_reminders, payment_settlement_run, post_to_customers
from ledgerflow.sources.requests import checked_requests, field_value

DECISIONS = ("invoices/approve", "invoices/reject")
PAYMENT_ROUTES = ("payments/record", "payments/remind", "payments/void", "payments/delete")


def _payment_requests(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Requests on payments with the status each one sets, and the payment's deletion, if any."""
    asked = requests.where(F.col("route").isin(*PAYMENT_ROUTES))
    deleted = asked.where("route = 'payments/delete'").groupBy("payment_id").agg(F.min("request_id").alias("gone"))
    stored = payments.select(F.col("id").alias("payment_id"), F.lit(True).alias("known"), "amount_due", "invoice_id")
    due, got = F.coalesce("amount_due", F.lit(0).cast(MONEY)), F.col("amount_received")
    status = (F.when(F.col("route") == "payments/remind", F.col("stage")).when(F.col("route") == "payments/void", "Void")
              .when(F.col("route") == "payments/record",
                    F.when(got >= due, "Paid").when(got > 0, "Partially Paid").otherwise("Initial Request")))
    return asked.join(deleted, "payment_id", "left").join(stored, "payment_id", "left").select(
        "request_id", "route", "payment_id", "invoice_id", "known", status.alias("status"),
        (F.col("known").isNotNull() & (F.col("request_id") <= F.coalesce("gone", "request_id"))).alias("acts"))


def ledger_replay(api_requests: DataFrame, invoices: DataFrame, payments: DataFrame, customers: DataFrame) -> Run:
    """How each invoice and payment ends that a request in the raw log acted on, as if applied one at a time.

    ``set_by`` is the last request that acted on the document. Deleted payments end without a status; invoices
    that they settled stay Paid. The next ``invoices``, ``payments`` and ``customers`` follow, and the table
    ``refused_requests`` names each request that changed nothing.
    """
    requests = checked_requests(api_requests, [*DECISIONS, *PAYMENT_ROUTES]).where("accepted").select(
        "request_id", "received_at", "route", field_value("invoice_id", "bigint").alias("decided"), field_value("payment_id", "bigint").alias("payment_id"),
        field_value("amount_received", MONEY).alias("amount_received"), field_value("stage", "string").alias("stage"))
    on_payments = _payment_requests(requests, payments)
    acted = on_payments.where("acts")
    ended = acted.groupBy(F.col("payment_id").alias("id")).agg(
        F.max_by("status", "request_id").alias("status"), F.max("request_id").alias("set_by"),
        F.bool_or(F.col("route") == "payments/delete").alias("deleted"))

    settled = acted.where("route = 'payments/record' and status = 'Paid' and invoice_id is not null").groupBy(F.col("invoice_id").alias("_number")).agg(
        F.min("request_id").alias("first_paid"), F.max("request_id").alias("last_paid"))
    decisions = requests.where(F.col("route").isin(*DECISIONS)).select(
        "request_id", "received_at", F.col("decided").alias("invoice_id"), F.substring_index("route", "/", -1).alias("action"))
    first = decisions.groupBy(F.col("invoice_id").alias("_decided")).agg(
        F.min("request_id").alias("request_id"), F.min_by("action", "request_id").alias("action"), F.min_by("received_at", "request_id").alias("received_at"))
    met = (invoices.select("id", "invoice_number", F.col("status").alias("_was")).join(first, F.col("id") == F.col("_decided"), "left")
           .join(settled, F.col("invoice_number") == F.col("_number"), "left").where("_decided is not null or _number is not null"))
    decides = (F.col("_was") == "Pending") & (F.col("request_id") < F.coalesce("first_paid", F.col("request_id") + 1))
    met = met.withColumn("decides", F.coalesce(decides, F.lit(False))).where("decides or _number is not null")
    approved = F.col("decides") & (F.col("action") == "approve")
    status = F.when(F.col("_number").isNotNull(), "Paid").when(approved, "Approved").otherwise("Rejected")
    changed = met.select("id", status.alias("status"), F.coalesce("last_paid", "request_id").alias("set_by"),
                         F.when(approved, F.col("received_at")).alias("approved_at"))
    result = changed.select(F.lit("invoice").alias("kind"), "*").unionByName(ended.select(
        F.lit("payment").alias("kind"), "id", "status", "set_by", F.lit(None).cast("timestamp_ntz").alias("approved_at")))

    applied = met.where("decides").select("request_id", F.col("id").alias("invoice_id"), "action", "received_at")
    paid = changed.where("status = 'Paid'").select(F.col("id").alias("_paid"))
    decided = apply_decisions(invoices, applied).join(paid, F.col("id") == F.col("_paid"), "left")
    next_invoices = decided.select(*[F.when(F.col("_paid").isNotNull(), "Paid").otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
                                     for c in invoices.columns])
    received = log_reminders(api_requests, payment_settlement_run(api_requests, payments, invoices).snapshots["payments"]).snapshots["payments"]
    ends = ended.select(F.col("id").alias("_id"), F.col("status").alias("_status"), "deleted")
    next_payments = received.join(ends, F.col("id") == F.col("_id"), "left").where("deleted is null or not deleted").select(
        *[F.when(F.col("_id").isNotNull(), F.col("_status")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in payments.columns])

    known = invoices.select(F.col("id").alias("invoice_id"), F.lit(True).alias("known"))
    idle = decisions.join(applied.select("request_id"), "request_id", "left_anti").join(known, "invoice_id", "left").select(
        "request_id", F.concat(F.lit("invoices/"), "action").alias("route"), F.col("invoice_id").alias("id"),
        F.when(F.col("known"), "already processed").otherwise("not found").alias("reason"))
    lost = on_payments.where("not acts").select(
        "request_id", "route", F.col("payment_id").alias("id"), F.when(F.col("known"), "deleted").otherwise("not found").alias("reason"))
    return Run(result=result, snapshots={
        "invoices": next_invoices, "payments": next_payments, "customers": post_to_customers(customers, approval_postings(applied, invoices))},
        extras={"refused_requests": idle.unionByName(lost)})
