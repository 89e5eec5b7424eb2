"""Ledger transitions: each applies a table of landed requests to a snapshot and yields the next.

Requests are reduced to one row per key by the operation's own rule before they meet the large
table (the first decision per invoice, the last receipt per payment, the latest update per
customer), and those reductions are grouped aggregates, combined map-side. The result equals
applying the requests one at a time in ``request_id`` order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY, blank_to
from ledgerflow.operators.numbering import next_ids, number_new_rows, seed_numbers
from ledgerflow.sources.requests import commands


@dataclass
class Run:
    """A transition's report rows plus the next snapshots of the tables it changes."""

    result: DataFrame
    snapshots: dict[str, DataFrame] = field(default_factory=dict)
    extras: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, out: str, input_root: str | None = None) -> None:
        """Write the report, every next snapshot and every extra under ``out`` as Parquet.

        Snapshots go to a new folder, never over the tables they were computed from; pass
        ``input_root`` to have that checked.
        """
        out = out.rstrip("/")
        if input_root is not None and out == input_root.rstrip("/"):
            raise ValueError("a snapshot must not overwrite its own input")
        self.result.write.mode("overwrite").parquet(f"{out}/result.parquet")
        for name, df in {**self.snapshots, **self.extras}.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")


# Invoice approval ------------------------------------------------------------------------------

def invoice_decisions(api_requests: DataFrame) -> DataFrame:
    """Accepted approve and reject requests: request_id, received_at, invoice_id, action."""
    approve = commands(api_requests, "invoices/approve").withColumn("action", F.lit("approve"))
    reject = commands(api_requests, "invoices/reject").withColumn("action", F.lit("reject"))
    return approve.unionByName(reject).select("request_id", "received_at", "invoice_id", "action")


def decide_invoices(decisions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Outcome of every decision: the first request on a Pending invoice wins, the rest are refused."""
    first = decisions.groupBy("invoice_id").agg(F.min("request_id").alias("_first"))
    state = invoices.select(F.col("id").alias("_inv"), F.col("status").alias("_status"))
    d = (decisions.join(first, "invoice_id", "left")
         .join(state, decisions["invoice_id"] == state["_inv"], "left"))
    outcome = (F.when(F.col("_inv").isNull(), F.lit("not found"))
               .when((F.col("_status") == "Pending") & (F.col("request_id") == F.col("_first")),
                     F.lit("applied"))
               .otherwise(F.lit("already processed")))
    return d.select("request_id", "invoice_id", "action", outcome.alias("outcome"), "received_at")


def apply_decisions(invoices: DataFrame, applied: DataFrame) -> DataFrame:
    """Next invoices snapshot: decided invoices become Approved or Rejected with their timestamp."""
    a = applied.select(F.col("invoice_id").alias("_id"), F.col("action").alias("_action"),
                       F.col("received_at").alias("_at"))
    j = invoices.join(a, invoices["id"] == a["_id"], "left")
    approve = F.col("_action") == "approve"
    reject = F.col("_action") == "reject"
    return j.select(*[
        (F.when(approve, F.lit("Approved")).when(reject, F.lit("Rejected")).otherwise(F.col(c)).alias(c)
         if c == "status" else
         F.when(approve, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "approved_at" else
         F.when(reject, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "rejected_at" else
         F.when(F.col("_action").isNotNull(), F.col("_at")).otherwise(F.col(c)).alias(c)
         if c == "updated_at" else F.col(c))
        for c in invoices.columns])


def approval_postings(applied: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per customer id text: sums of balance and paid of invoices approved here, and the invoice
    date of the approval with the highest request id."""
    approved = applied.filter(F.col("action") == "approve").select("request_id", "invoice_id")
    inv = invoices.select("id", "customer_id", "balance_amount", "paid_amount", "invoice_date")
    j = approved.join(inv, approved["invoice_id"] == inv["id"], "inner")
    return (j.groupBy("customer_id")
            .agg(F.sum(F.coalesce("balance_amount", F.lit(0).cast(MONEY))).alias("add_outstanding"),
                 F.sum(F.coalesce("paid_amount", F.lit(0).cast(MONEY))).alias("add_payments"),
                 F.max_by("invoice_date", "request_id").alias("last_date"),
                 F.count(F.lit(1)).alias("approvals")))


def post_to_customers(customers: DataFrame, postings: DataFrame) -> DataFrame:
    """Next customers snapshot: stored totals plus the postings (a NULL total stays NULL)."""
    p = postings.withColumnRenamed("customer_id", "_key")
    j = customers.join(p, customers["id"].cast("string") == p["_key"], "left")
    hit = F.col("_key").isNotNull()
    out = []
    for c in customers.columns:
        if c == "outstanding":
            out.append(F.when(hit, (F.col(c) + F.col("add_outstanding")).cast(MONEY)).otherwise(F.col(c)).alias(c))
        elif c == "total_payments":
            out.append(F.when(hit, (F.col(c) + F.col("add_payments")).cast(MONEY)).otherwise(F.col(c)).alias(c))
        elif c == "last_transaction":
            out.append(F.when(hit, F.col("last_date")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def posted_customer_totals(customers: DataFrame, postings: DataFrame) -> DataFrame:
    """Customers changed by the postings, with totals after posting and the approval count."""
    p = postings.withColumnRenamed("customer_id", "_key")
    j = customers.join(p, customers["id"].cast("string") == p["_key"], "inner")
    return j.select(F.col("id").alias("customer_id"),
                    (F.col("outstanding") + F.col("add_outstanding")).cast("decimal(22,2)").alias("outstanding"),
                    (F.col("total_payments") + F.col("add_payments")).cast("decimal(22,2)").alias("total_payments"),
                    F.col("last_date").alias("last_transaction"), "approvals")


def invoice_approval_run(api_requests: DataFrame, invoices: DataFrame, customers: DataFrame) -> Run:
    """Decide invoices in request order and post newly approved amounts to customers."""
    outcomes = decide_invoices(invoice_decisions(api_requests), invoices)
    applied = outcomes.filter(F.col("outcome") == "applied")
    postings = approval_postings(applied, invoices)
    return Run(
        result=outcomes.select("request_id", "invoice_id", "action", "outcome"),
        snapshots={"invoices": apply_decisions(invoices, applied),
                   "customers": post_to_customers(customers, postings)},
        extras={"postings": posted_customer_totals(customers, postings)})


# Payment receipts and settlement ---------------------------------------------------------------

def payment_settlement_run(api_requests: DataFrame, payments: DataFrame, invoices: DataFrame) -> Run:
    """Apply receipts (each replaces the previous one) and mark fully paid invoices Paid."""
    receipts = commands(api_requests, "payments/record")
    pay = payments.select(F.col("id").alias("payment_id"), "amount_due", "invoice_id",
                          F.col("notes").alias("_stored_notes"))
    r = receipts.join(pay, "payment_id", "inner")
    due = F.coalesce(F.col("amount_due"), F.lit(0).cast(MONEY))
    got = F.col("amount_received")
    status = (F.when(got >= due, F.lit("Paid")).when(got > 0, F.lit("Partially Paid"))
              .otherwise(F.lit("Initial Request")))
    r = r.withColumn("_status", status)
    note_ok = F.col("notes").isNotNull() & (F.col("notes") != "")
    paid_date = F.when(F.col("paid_date") != "", F.col("paid_date")).try_cast("date")
    last = (r.groupBy("payment_id")
            .agg(F.max_by("amount_received", "request_id").alias("amount_received"),
                 F.max_by(blank_to("payment_method", ""), "request_id").alias("payment_method"),
                 F.max_by(blank_to("txn_ref", ""), "request_id").alias("txn_ref"),
                 F.max_by(paid_date, "request_id").alias("paid_date"),
                 F.max_by(F.col("notes"), F.when(note_ok, F.col("request_id"))).alias("_note"),
                 F.first("_stored_notes").alias("_stored_notes"),
                 F.max_by("_status", "request_id").alias("status"),
                 F.max(F.col("_status") == "Paid").alias("_ever_paid"),
                 F.first("invoice_id").alias("_invoice_id")))
    result = last.select("payment_id", "amount_received", "payment_method", "txn_ref", "paid_date",
                         F.coalesce("_note", "_stored_notes").alias("notes"), "status")
    settled = (last.filter(F.col("_ever_paid") & F.col("_invoice_id").isNotNull())
               .select(F.col("_invoice_id").alias("_settled")).distinct())
    inv = invoices.join(settled, invoices["invoice_number"] == settled["_settled"], "left")
    next_invoices = inv.select(*[
        F.when(F.col("_settled").isNotNull(), F.lit("Paid")).otherwise(F.col(c)).alias(c)
        if c == "status" else F.col(c) for c in invoices.columns])
    changes = result.withColumnRenamed("payment_id", "_pid")
    pj = payments.join(changes, payments["id"] == changes["_pid"], "left")
    changed = ("amount_received", "payment_method", "txn_ref", "paid_date", "notes", "status")
    next_payments = pj.select(*[
        F.when(F.col("_pid").isNotNull(), changes[c]).otherwise(payments[c]).alias(c)
        if c in changed else payments[c] for c in payments.columns])
    return Run(result=result, snapshots={"payments": next_payments, "invoices": next_invoices},
               extras={"settled_invoices": settled})


# Payment requests, reminders, voids and deletes ------------------------------------------------

def reminder_notices(api_requests: DataFrame, payments: DataFrame) -> DataFrame:
    """One reminder notice per remind request whose payment has an email."""
    rem = commands(api_requests, "payments/remind")
    pay = payments.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        F.col("id").alias("payment_id"), "email", "amount_due", "amount_received", "invoice_id", "due_date")
    j = rem.join(pay, "payment_id", "inner")
    return j.select(
        "request_id", "payment_id", "email", "stage",
        F.col("stage").eqNullSafe(F.lit("Overdue")).alias("overdue"),
        (F.coalesce("amount_due", F.lit(0).cast(MONEY))
         - F.coalesce("amount_received", F.lit(0).cast(MONEY))).cast("decimal(13,2)").alias("balance"),
        blank_to("invoice_id", "MANUAL").alias("invoice_no"), "due_date")


def log_reminders(api_requests: DataFrame, payments: DataFrame) -> Run:
    """Append each reminder to its payment's log in request order; status becomes the last stage."""
    rem = commands(api_requests, "payments/remind")
    entries = (rem.groupBy(F.col("payment_id"))
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("request_id"), F.col("stage"), F.to_date("received_at").alias("date"),
                   F.col("method"), F.coalesce(F.col("note"), F.lit("")).alias("note")))).alias("_new"),
                    F.max_by("stage", "request_id").alias("_stage")))
    j = payments.join(entries, payments["id"] == entries["payment_id"], "inner")
    new_log = F.concat(F.col("reminder_log"), F.transform("_new", lambda e: F.struct(
        e["stage"].alias("stage"), e["date"].alias("date"), e["method"].alias("method"),
        e["note"].alias("note"))))
    result = j.select(F.col("id").alias("payment_id"), F.col("_stage").alias("status"),
                      new_log.alias("reminder_log"))
    changes = result.withColumnRenamed("payment_id", "_pid")
    pj = payments.join(changes, payments["id"] == changes["_pid"], "left")
    next_payments = pj.select(*[
        F.when(F.col("_pid").isNotNull(), changes[c]).otherwise(payments[c]).alias(c)
        if c in ("status", "reminder_log") else payments[c] for c in payments.columns])
    return Run(result=result, snapshots={"payments": next_payments})


def open_payments(api_requests: DataFrame, payments: DataFrame) -> Run:
    """New payment requests numbered per creator, fully paid at once or as an initial request."""
    req = commands(api_requests, "payments/create").withColumn("created_by", F.col("actor_id"))
    seeds = seed_numbers(payments, "payment_no", "PAY-", ["created_by"])
    numbered_rows = number_new_rows(req, seeds, "PAY-", 6, "payment_no", group_cols=["created_by"])
    full = F.col("payment_type").eqNullSafe(F.lit("Full Paid"))
    zero = F.lit(0).cast(MONEY)
    request_date = F.to_date("received_at")
    result = numbered_rows.select(
        "request_id", "payment_no",
        F.when(full, F.lit("Paid")).otherwise(F.lit("Initial Request")).alias("status"),
        request_date.alias("request_date"),
        F.when(full, F.coalesce(F.nullif("amount_due", zero), F.nullif("amount_received", zero), zero))
         .otherwise(F.coalesce("amount_due", zero)).alias("amount_due"),
        F.when(full, F.coalesce("amount_received", zero)).otherwise(zero).alias("amount_received"),
        F.when(full, F.coalesce("payment_method", F.lit(""))).otherwise(F.lit("")).alias("payment_method"),
        F.when(full, F.coalesce("txn_ref", F.lit(""))).otherwise(F.lit("")).alias("txn_ref"),
        F.when(full, request_date).alias("paid_date"),
        "invoice_id", "customer_id", "customer_name", "email", "due_date", "created_by", "received_at")
    with_ids = next_ids(result, payments)
    new_rows = with_ids.select(
        "id", "payment_no", "invoice_id", "customer_id", "customer_name",
        F.coalesce("email", F.lit("")).alias("email"), "request_date", "due_date", "amount_due",
        "amount_received", "payment_method", "txn_ref", "paid_date", "status",
        F.lit("").alias("notes"),
        F.array().cast(payments.schema["reminder_log"].dataType).alias("reminder_log"),
        "created_by", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return Run(result=result.select("request_id", "payment_no", "status", "request_date", "amount_due",
                                    "amount_received", "payment_method", "txn_ref", "paid_date"),
               snapshots={"payments": payments.unionByName(new_rows)})


def void_payments(api_requests: DataFrame, payments: DataFrame) -> Run:
    """Payments named by a void request become Void; nothing else changes."""
    named = commands(api_requests, "payments/void").select(F.col("payment_id").alias("_pid")).distinct()
    j = payments.join(named, payments["id"] == named["_pid"], "left")
    hit = F.col("_pid").isNotNull()
    nxt = j.select(*[F.when(hit, F.lit("Void")).otherwise(F.col(c)).alias(c) if c == "status"
                     else F.col(c) for c in payments.columns])
    result = j.filter(hit).select(F.col("id").alias("payment_id"), F.lit("Void").alias("status"),
                                  "amount_received")
    return Run(result=result, snapshots={"payments": nxt})


def delete_payments(api_requests: DataFrame, payments: DataFrame) -> Run:
    """The payment table without the payments named by delete requests."""
    named = commands(api_requests, "payments/delete").select(F.col("payment_id").alias("id"))
    remaining = payments.join(named, "id", "left_anti")
    return Run(result=remaining.select("id", "payment_no", "status"), snapshots={"payments": remaining})


# Sales ledger, leads and notes -----------------------------------------------------------------

def post_sales_status(api_requests: DataFrame, sales_invoices: DataFrame) -> Run:
    """Latest status per sales invoice; a paid amount, when a request carries one, resets the balance."""
    req = commands(api_requests, "sales_invoices/status")
    per = (req.groupBy(F.col("invoice_id").alias("_sid"))
           .agg(F.max_by("status", "request_id").alias("_status"),
                F.max(F.when(F.col("paid_amount").isNotNull(), F.col("request_id"))).alias("_paid_req"),
                F.max_by("paid_amount", F.when(F.col("paid_amount").isNotNull(), F.col("request_id")))
                .alias("_paid")))
    j = sales_invoices.join(per, sales_invoices["id"] == per["_sid"], "left")
    hit = F.col("_sid").isNotNull()
    has_paid = F.col("_paid_req").isNotNull()
    paid = F.when(has_paid, F.col("_paid")).otherwise(F.col("paid_amount"))
    balance = F.when(has_paid, (F.col("total_amount") - F.col("_paid")).cast("decimal(13,2)")).otherwise(
        F.col("balance_amount").cast("decimal(13,2)"))
    result = j.filter(hit).select("id", F.col("_status").alias("status"), paid.alias("paid_amount"),
                                  balance.alias("balance_amount"))
    nxt = j.select(*[
        F.when(hit, F.col("_status")).otherwise(F.col(c)).alias(c) if c == "status" else
        paid.cast(MONEY).alias(c) if c == "paid_amount" else
        balance.cast(MONEY).alias(c) if c == "balance_amount" else F.col(c)
        for c in sales_invoices.columns])
    return Run(result=result, snapshots={"sales_invoices": nxt})


def update_lead_status(api_requests: DataFrame, leads: DataFrame) -> Run:
    """Latest status request per existing lead, with its arrival as ``updated_at``."""
    req = commands(api_requests, "leads/status")
    per = (req.groupBy(F.col("lead_id"))
           .agg(F.max_by("status", "request_id").alias("_status"),
                F.max_by("received_at", "request_id").alias("_at")))
    j = leads.join(per, leads["id"] == per["lead_id"], "left")
    hit = F.col("lead_id").isNotNull()
    result = j.filter(hit).select(F.col("id").alias("lead_id"), F.col("_status").alias("status"),
                                  F.col("_at").alias("updated_at"))
    nxt = j.select(*[F.when(hit, F.col("_status")).otherwise(leads[c]).alias(c) if c == "status" else
                     F.when(hit, F.col("_at")).otherwise(leads[c]).alias(c) if c == "updated_at" else
                     leads[c] for c in leads.columns])
    return Run(result=result, snapshots={"leads": nxt})


def dismiss_reminders(api_requests: DataFrame, lead_notes: DataFrame) -> Run:
    """Notes dismissed by their own author; requests by anyone else change nothing."""
    req = commands(api_requests, "notes/dismiss").select(
        F.col("note_id").alias("_nid"), F.col("actor_id").alias("_actor")).distinct()
    j = lead_notes.join(req, (lead_notes["id"] == req["_nid"]) & (lead_notes["commented_by"] == req["_actor"]),
                        "left_semi")
    hits = j.select(F.col("id").alias("note_id"), F.lit(True).alias("dismissed"))
    h = hits.withColumnRenamed("note_id", "_hit")
    nj = lead_notes.join(h.select("_hit"), lead_notes["id"] == h["_hit"], "left")
    nxt = nj.select(*[F.when(F.col("_hit").isNotNull(), F.lit(True)).otherwise(F.col(c)).alias(c)
                      if c == "dismissed" else F.col(c) for c in lead_notes.columns])
    return Run(result=hits, snapshots={"lead_notes": nxt})


# Invoices submitted --------------------------------------------------------------------------

def submit_invoices(api_requests: DataFrame, invoices: DataFrame) -> Run:
    """New Pending invoices numbered INVnnn after the highest-id invoice, amounts as given."""
    req = commands(api_requests, "invoices/create")
    seeds = seed_numbers(invoices, "invoice_number", "INV")
    rows = number_new_rows(req, seeds, "INV", 3, "invoice_number")
    pax = F.coalesce(F.col("pax"), F.array().cast("array<struct<name:string>>"))
    result = rows.select("request_id", "invoice_number", "customer_id", "customer_name",
                         F.lit("Pending").alias("status"), "total_amount", "grand_total",
                         F.size(pax).cast("int").alias("pax_count"))
    with_ids = next_ids(rows.withColumn("pax", pax), invoices)
    new_rows = with_ids.select(*[
        F.col(c) if c in with_ids.columns and c not in ("status", "created_by", "created_at", "updated_at",
                                                         "approved_at", "rejected_at")
        else F.lit("Pending").alias(c) if c == "status"
        else F.col("actor_id").alias(c) if c == "created_by"
        else F.col("received_at").alias(c) if c in ("created_at", "updated_at")
        else F.lit(None).cast(invoices.schema[c].dataType).alias(c)
        for c in invoices.columns])
    new_rows = new_rows.withColumn("items", F.coalesce("items", F.array().cast(invoices.schema["items"].dataType)))
    return Run(result=result, snapshots={"invoices": invoices.unionByName(new_rows)})


# DuckDB statements of what the transitions return, over the same tables -----------------------

def _with(sql: str) -> str:
    from ledgerflow.sources.requests import CHECKED_REQUESTS_CTE
    return "WITH " + CHECKED_REQUESTS_CTE + ", " + sql


INVOICE_APPROVAL_RUN_SQL = _with("""
d AS (SELECT request_id, json_extract_string(body, '$.invoice_id')::BIGINT AS invoice_id,
        split_part(route, '/', 2) AS action FROM accepted WHERE route IN ('invoices/approve', 'invoices/reject')),
f AS (SELECT invoice_id, MIN(request_id) AS first_id FROM d GROUP BY 1)
SELECT d.request_id, d.invoice_id, d.action,
  CASE WHEN i.id IS NULL THEN 'not found'
       WHEN i.status = 'Pending' AND d.request_id = f.first_id THEN 'applied'
       ELSE 'already processed' END AS outcome
FROM d JOIN f USING (invoice_id) LEFT JOIN invoices i ON i.id = d.invoice_id
""")

PAYMENT_SETTLEMENT_RUN_SQL = _with("""
r AS (SELECT a.request_id, p.id AS payment_id, p.amount_due, p.notes AS stored_notes,
        TRY_CAST(json_extract_string(body, '$.amount_received') AS DECIMAL(12,2)) AS amt,
        COALESCE(json_extract_string(body, '$.payment_method'), '') AS method,
        COALESCE(json_extract_string(body, '$.txn_ref'), '') AS ref,
        TRY_CAST(NULLIF(json_extract_string(body, '$.paid_date'), '') AS DATE) AS paid_date,
        json_extract_string(body, '$.notes') AS note
      FROM accepted a JOIN payments p ON p.id = json_extract_string(a.body, '$.payment_id')::BIGINT
      WHERE a.route = 'payments/record'),
s AS (SELECT *, CASE WHEN amt >= COALESCE(amount_due, 0) THEN 'Paid' WHEN amt > 0 THEN 'Partially Paid'
                     ELSE 'Initial Request' END AS status FROM r)
SELECT payment_id, arg_max_null(amt, request_id) AS amount_received, arg_max_null(method, request_id) AS payment_method,
  arg_max_null(ref, request_id) AS txn_ref, arg_max_null(paid_date, request_id) AS paid_date,
  COALESCE(arg_max_null(note, request_id) FILTER (WHERE note IS NOT NULL AND note <> ''), any_value(stored_notes)) AS notes,
  arg_max_null(status, request_id) AS status
FROM s GROUP BY payment_id
""")

REMINDER_NOTICES_SQL = _with("""
r AS (SELECT request_id, json_extract_string(body, '$.payment_id')::BIGINT AS payment_id,
        json_extract_string(body, '$.stage') AS stage FROM accepted WHERE route = 'payments/remind')
SELECT r.request_id, r.payment_id, p.email, r.stage, COALESCE(r.stage = 'Overdue', false) AS overdue,
  (COALESCE(p.amount_due, 0) - COALESCE(p.amount_received, 0))::DECIMAL(13,2) AS balance,
  CASE WHEN p.invoice_id IS NULL OR p.invoice_id = '' THEN 'MANUAL' ELSE p.invoice_id END AS invoice_no,
  p.due_date
FROM r JOIN payments p ON p.id = r.payment_id WHERE p.email IS NOT NULL AND p.email <> ''
""")

LOG_REMINDERS_SQL = _with("""
r AS (SELECT request_id, json_extract_string(body, '$.payment_id')::BIGINT AS payment_id,
        json_extract_string(body, '$.stage') AS stage, json_extract_string(body, '$.method') AS method,
        COALESCE(json_extract_string(body, '$.note'), '') AS note, received_at::DATE AS d
      FROM accepted WHERE route = 'payments/remind'),
g AS (SELECT payment_id, arg_max_null(stage, request_id) AS status,
        list({'stage': stage, 'date': d, 'method': method, 'note': note} ORDER BY request_id) AS added
      FROM r GROUP BY payment_id)
SELECT p.id AS payment_id, g.status, list_concat(p.reminder_log, g.added) AS reminder_log
FROM g JOIN payments p ON p.id = g.payment_id
""")

POST_SALES_STATUS_SQL = _with("""
r AS (SELECT request_id, json_extract_string(body, '$.invoice_id')::BIGINT AS sid,
        json_extract_string(body, '$.status') AS status,
        TRY_CAST(json_extract_string(body, '$.paid_amount') AS DECIMAL(12,2)) AS paid
      FROM accepted WHERE route = 'sales_invoices/status'),
g AS (SELECT sid, arg_max_null(status, request_id) AS status, arg_max_null(paid, request_id) FILTER (WHERE paid IS NOT NULL) AS paid,
        COUNT(paid) AS n_paid FROM r GROUP BY sid)
SELECT s.id, g.status, CASE WHEN g.n_paid > 0 THEN g.paid ELSE s.paid_amount END AS paid_amount,
  (CASE WHEN g.n_paid > 0 THEN s.total_amount - g.paid ELSE s.balance_amount END)::DECIMAL(13,2) AS balance_amount
FROM g JOIN sales_invoices s ON s.id = g.sid
""")

VOID_PAYMENTS_SQL = _with("""
v AS (SELECT DISTINCT json_extract_string(body, '$.payment_id')::BIGINT AS pid FROM accepted WHERE route = 'payments/void')
SELECT p.id AS payment_id, 'Void' AS status, p.amount_received FROM payments p JOIN v ON v.pid = p.id
""")

UPDATE_LEAD_STATUS_SQL = _with("""
r AS (SELECT request_id, received_at, json_extract_string(body, '$.lead_id')::BIGINT AS lead_id,
        json_extract_string(body, '$.status') AS status FROM accepted WHERE route = 'leads/status')
SELECT l.id AS lead_id, arg_max_null(r.status, r.request_id) AS status, arg_max_null(r.received_at, r.request_id) AS updated_at
FROM r JOIN leads l ON l.id = r.lead_id GROUP BY l.id
""")

DISMISS_REMINDERS_SQL = _with("""
r AS (SELECT actor_id, json_extract_string(body, '$.note_id')::BIGINT AS note_id FROM accepted WHERE route = 'notes/dismiss')
SELECT DISTINCT n.id AS note_id, true AS dismissed FROM lead_notes n JOIN r ON r.note_id = n.id AND r.actor_id = n.commented_by
""")

DELETE_PAYMENTS_SQL = _with("""
r AS (SELECT json_extract_string(body, '$.payment_id')::BIGINT AS pid FROM accepted WHERE route = 'payments/delete')
SELECT id, payment_no, status FROM payments WHERE id NOT IN (SELECT pid FROM r)
""")

SUBMIT_INVOICES_SQL = _with("""
seed AS (SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(arg_max_null(invoice_number, id), '^INV(\\d+)', 1), '') AS BIGINT), 0) AS n FROM invoices),
r AS (SELECT request_id, row_number() OVER (ORDER BY request_id) AS k,
        json_extract_string(body, '$.customer_id') AS customer_id, json_extract_string(body, '$.customer_name') AS customer_name,
        TRY_CAST(json_extract(body, '$.total_amount') AS DECIMAL(12,2)) AS total_amount,
        TRY_CAST(json_extract(body, '$.grand_total') AS DECIMAL(12,2)) AS grand_total,
        CASE WHEN json_type(body, '$.pax') = 'ARRAY' THEN json_array_length(body, '$.pax') ELSE 0 END::INT AS pax_count
      FROM accepted WHERE route = 'invoices/create')
SELECT request_id, 'INV' || printf('%03d', seed.n + k) AS invoice_number,
  customer_id, customer_name, 'Pending' AS status, total_amount, grand_total, pax_count
FROM r, seed
""")

OPEN_PAYMENTS_SQL = _with("""
seed AS (SELECT created_by, COALESCE(TRY_CAST(NULLIF(regexp_extract(arg_max_null(payment_no, id), '^PAY-(\\d+)', 1), '') AS BIGINT), 0) AS n
         FROM payments GROUP BY created_by),
r AS (SELECT request_id, actor_id, received_at::DATE AS request_date,
        row_number() OVER (PARTITION BY actor_id ORDER BY request_id) AS k,
        json_extract_string(body, '$.payment_type') AS payment_type,
        TRY_CAST(json_extract(body, '$.amount_due') AS DECIMAL(12,2)) AS due,
        TRY_CAST(json_extract(body, '$.amount_received') AS DECIMAL(12,2)) AS got,
        json_extract_string(body, '$.payment_method') AS method, json_extract_string(body, '$.txn_ref') AS ref
      FROM accepted WHERE route = 'payments/create')
SELECT request_id, 'PAY-' || printf('%06d', COALESCE(seed.n, 0) + k) AS payment_no,
  CASE WHEN payment_type = 'Full Paid' THEN 'Paid' ELSE 'Initial Request' END AS status, request_date,
  (CASE WHEN payment_type = 'Full Paid' THEN COALESCE(NULLIF(due, 0), NULLIF(got, 0), 0) ELSE COALESCE(due, 0) END)::DECIMAL(12,2) AS amount_due,
  (CASE WHEN payment_type = 'Full Paid' THEN COALESCE(got, 0) ELSE 0 END)::DECIMAL(12,2) AS amount_received,
  CASE WHEN payment_type = 'Full Paid' THEN COALESCE(method, '') ELSE '' END AS payment_method,
  CASE WHEN payment_type = 'Full Paid' THEN COALESCE(ref, '') ELSE '' END AS txn_ref,
  CASE WHEN payment_type = 'Full Paid' THEN request_date END AS paid_date
FROM r LEFT JOIN seed ON seed.created_by IS NOT DISTINCT FROM r.actor_id
""")
