"""Monitoring and account reviews: response times, agent scorecards, collections, reconciliation,
data-quality checks, funnels and approximate statistics for high-volume intake.

Every figure is aggregated per key on its own fact table first and only then joined to the entity
it describes, so a customer or agent with a large share of the rows never multiplies a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import BILLING_AS_OF, LEAD_AS_OF, MONEY, day, ts, zero
from ledgerflow.plans.dashboard import approved_per_customer
from ledgerflow.plans.leads import SLA_MINUTES, sla_breaches


def lead_response_times(leads: DataFrame, lead_notes: DataFrame) -> DataFrame:
    """Per assigned lead: the assignee's first note after assignment and whether it met the deadline."""
    assigned = leads.filter(F.col("assigned_to").isNotNull() & F.col("assigned_at").isNotNull()).select(
        "id", "assigned_to", "department_id", "assigned_at")
    notes = lead_notes.select(F.col("lead_id").alias("_nl"), F.col("commented_by").alias("_nc"),
                              F.col("created_at").alias("_nt"))
    cond = ((assigned["id"] == notes["_nl"]) & (assigned["assigned_to"] == notes["_nc"])
            & (notes["_nt"] > assigned["assigned_at"]))
    first = (assigned.select("id", "assigned_to", "assigned_at").join(notes, cond, "inner")
             .groupBy(F.col("id").alias("_fid")).agg(F.min("_nt").alias("first_response_at")))
    j = assigned.join(first, assigned["id"] == first["_fid"], "left")
    # The difference of two zoneless times: no clock change of the session's zone falls into it.
    seconds = (F.col("first_response_at") - F.col("assigned_at")).cast("interval second").cast("bigint")
    deadline = F.col("assigned_at") + F.expr(f"INTERVAL {SLA_MINUTES} MINUTES")
    return j.select("id", "assigned_to", "department_id", "first_response_at",
                    seconds.alias("response_seconds"),
                    F.coalesce(F.col("first_response_at") <= deadline, F.lit(False)).alias("within_sla"))


LEAD_RESPONSE_TIMES_SQL = """
WITH f AS (SELECT l.id, MIN(n.created_at) AS first_response_at FROM leads l
           JOIN lead_notes n ON n.lead_id = l.id AND n.commented_by = l.assigned_to AND n.created_at > l.assigned_at
           WHERE l.assigned_to IS NOT NULL AND l.assigned_at IS NOT NULL GROUP BY l.id)
SELECT l.id, l.assigned_to, l.department_id, f.first_response_at,
  CAST(floor((epoch_us(f.first_response_at) - epoch_us(l.assigned_at)) / 1000000) AS BIGINT) AS response_seconds,
  COALESCE(f.first_response_at <= l.assigned_at + INTERVAL 30 MINUTE, false) AS within_sla
FROM leads l LEFT JOIN f ON f.id = l.id WHERE l.assigned_to IS NOT NULL AND l.assigned_at IS NOT NULL
"""


def agent_scorecard(leads: DataFrame, lead_notes: DataFrame, agent_red_flags: DataFrame,
                    department_staff: DataFrame, as_of: str = LEAD_AS_OF) -> DataFrame:
    """Per agent of any department: leads held, answered in time, breaching now, recent flags, notes."""
    agents = department_staff.select("staff_id").distinct()
    held = leads.groupBy(F.col("assigned_to").alias("staff_id")).agg(F.count(F.lit(1)).alias("leads_held"))
    in_time = (lead_response_times(leads, lead_notes).filter(F.col("within_sla"))
               .groupBy(F.col("assigned_to").alias("staff_id")).agg(F.count(F.lit(1)).alias("within_sla")))
    breaching = (sla_breaches(leads, lead_notes, as_of).groupBy(F.col("assigned_to").alias("staff_id"))
                 .agg(F.count(F.lit(1)).alias("breaches")))
    end = F.to_date(ts(as_of))
    flags = (agent_red_flags.filter(F.col("flag_date").between(F.date_sub(end, 29), end))
             .groupBy("staff_id").agg(F.count(F.lit(1)).alias("flags_30d")))
    notes = (lead_notes.filter(F.col("created_at") <= ts(as_of))
             .groupBy(F.col("commented_by").alias("staff_id")).agg(F.count(F.lit(1)).alias("notes_written")))
    out = agents
    for part in (held, in_time, breaching, flags, notes):
        out = out.join(part, "staff_id", "left")
    counts = ("leads_held", "within_sla", "breaches", "flags_30d", "notes_written")
    return out.select("staff_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


AGENT_SCORECARD_SQL = """
WITH a AS (SELECT DISTINCT staff_id FROM department_staff),
h AS (SELECT assigned_to AS staff_id, COUNT(*) AS c FROM leads GROUP BY 1),
w AS (SELECT l.assigned_to AS staff_id, COUNT(DISTINCT l.id) AS c FROM leads l
      JOIN lead_notes n ON n.lead_id = l.id AND n.commented_by = l.assigned_to AND n.created_at > l.assigned_at
       AND n.created_at <= l.assigned_at + INTERVAL 30 MINUTE
      WHERE l.assigned_at IS NOT NULL GROUP BY 1),
b AS (SELECT l.assigned_to AS staff_id, COUNT(*) AS c FROM leads l
      WHERE l.sla_deadline < TIMESTAMP '2026-06-30 12:00:00' AND l.red_flag_triggered IS NOT DISTINCT FROM false
        AND l.assigned_to IS NOT NULL AND l.status = 'New'
        AND NOT EXISTS (SELECT 1 FROM lead_notes n WHERE n.lead_id = l.id AND n.commented_by = l.assigned_to
                        AND n.created_at > l.assigned_at) GROUP BY 1),
f AS (SELECT staff_id, COUNT(*) AS c FROM agent_red_flags
      WHERE flag_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY 1),
n AS (SELECT commented_by AS staff_id, COUNT(*) AS c FROM lead_notes
      WHERE created_at <= TIMESTAMP '2026-06-30 12:00:00' GROUP BY 1)
SELECT a.staff_id, COALESCE(h.c, 0)::BIGINT AS leads_held, COALESCE(w.c, 0)::BIGINT AS within_sla,
  COALESCE(b.c, 0)::BIGINT AS breaches, COALESCE(f.c, 0)::BIGINT AS flags_30d, COALESCE(n.c, 0)::BIGINT AS notes_written
FROM a LEFT JOIN h USING (staff_id) LEFT JOIN w USING (staff_id) LEFT JOIN b USING (staff_id)
LEFT JOIN f USING (staff_id) LEFT JOIN n USING (staff_id)
"""


def customer_by_code(customers: DataFrame) -> DataFrame:
    """One row per customer code: the lowest-id customer's id, email and phone."""
    pick = F.min(F.struct(F.col("id").alias("id"), F.col("email").alias("email"), F.col("phone").alias("phone")))
    return customers.groupBy(F.col("customer_id").alias("_code")).agg(pick.alias("_c"))


def collections_worklist(payments: DataFrame, customers: DataFrame, as_of: str = BILLING_AS_OF) -> DataFrame:
    """Overdue requests still owing money, with reminder history and a contact for the customer."""
    balance = (F.col("amount_due") - F.col("amount_received")).cast("decimal(13,2)")
    rows = payments.filter(~F.col("status").isin("Paid", "Void") & (balance > 0)
                           & (F.col("due_date") < day(as_of))).withColumn("balance", balance)
    cust = customer_by_code(customers)
    j = rows.join(cust, rows["customer_id"] == cust["_code"], "left")
    last = F.try_element_at(F.col("reminder_log"), F.lit(-1))
    email = F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.col("email")).otherwise(F.col("_c.email"))
    return j.select("id", "customer_id", "balance",
                    F.datediff(day(as_of), F.col("due_date")).alias("days_overdue"),
                    F.size("reminder_log").alias("reminders"), last["stage"].alias("last_stage"),
                    last["date"].alias("last_reminder_date"), email.alias("email"),
                    F.col("_c.phone").alias("phone"))


COLLECTIONS_WORKLIST_SQL = """
WITH c AS (SELECT customer_id AS code, arg_min_null(email, id) AS email, arg_min_null(phone, id) AS phone FROM customers GROUP BY 1)
SELECT p.id, p.customer_id, (p.amount_due - p.amount_received)::DECIMAL(13,2) AS balance,
  (DATE '2026-07-01' - p.due_date)::INT AS days_overdue, len(p.reminder_log)::INT AS reminders,
  p.reminder_log[-1].stage AS last_stage, p.reminder_log[-1].date AS last_reminder_date,
  CASE WHEN p.email IS NOT NULL AND p.email <> '' THEN p.email ELSE c.email END AS email, c.phone
FROM payments p LEFT JOIN c ON c.code = p.customer_id
WHERE p.status NOT IN ('Paid', 'Void') AND p.amount_due - p.amount_received > 0 AND p.due_date < DATE '2026-07-01'
"""


def customer_balance_reconciliation(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Stored outstanding beside the balances the customer's Approved invoices imply."""
    per = approved_per_customer(invoices)
    j = customers.select("id", "outstanding").join(per, F.col("id").cast("string") == per["customer_id"], "left")
    approved_sum = F.coalesce(F.col("balance_sum"), zero())
    return j.select("id", F.col("outstanding").alias("stored"),
                    F.coalesce(F.col("latest_balance"), zero(MONEY)).alias("latest_balance"),
                    approved_sum.alias("approved_balance_sum"),
                    F.coalesce(F.col("approved_count"), F.lit(0)).cast("bigint").alias("approved_count"),
                    (F.col("outstanding") - approved_sum).cast("decimal(23,2)").alias("drift"))


CUSTOMER_BALANCE_RECONCILIATION_SQL = """
WITH a AS (SELECT customer_id, arg_max_null(balance_amount, id) AS latest, SUM(balance_amount) AS s, COUNT(*) AS n
           FROM invoices WHERE status = 'Approved' GROUP BY 1)
SELECT c.id, c.outstanding AS stored, COALESCE(a.latest, 0)::DECIMAL(12,2) AS latest_balance,
  COALESCE(a.s, 0)::DECIMAL(22,2) AS approved_balance_sum, COALESCE(a.n, 0)::BIGINT AS approved_count,
  (c.outstanding - COALESCE(a.s, 0))::DECIMAL(23,2) AS drift
FROM customers c LEFT JOIN a ON a.customer_id = CAST(c.id AS VARCHAR)
"""


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by two or more customers, with their ids ascending."""
    key = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    rows = customers.select(key.alias("email_key"), "id").filter(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return (rows.groupBy("email_key").agg(F.count(F.lit(1)).alias("customers"),
                                          F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("customers") >= 2))


DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, COUNT(*) AS customers, list_sort(list(id)) AS ids
FROM customers WHERE email IS NOT NULL AND lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) <> ''
GROUP BY 1 HAVING COUNT(*) >= 2
"""


def payment_invoice_match(payments: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Each linked payment checked against its invoice: missing, other customer, other amount, or ok."""
    linked = payments.filter(F.col("invoice_id").isNotNull() & (F.col("invoice_id") != "")).select(
        "id", "invoice_id", "customer_id", "amount_due")
    inv = invoices.groupBy(F.col("invoice_number").alias("_num")).agg(F.min(F.struct(
        F.col("id").alias("id"), F.col("customer_id").alias("customer_id"),
        F.col("total_amount").alias("total_amount"))).alias("_inv"))
    cust = customers.groupBy(F.col("customer_id").alias("_code")).agg(F.min("id").alias("_cid"))
    j = (linked.join(inv, linked["invoice_id"] == inv["_num"], "left")
         .join(cust, linked["customer_id"] == cust["_code"], "left"))
    same_customer = F.coalesce(F.col("_cid").cast("string") == F.col("_inv.customer_id"), F.lit(False))
    same_amount = F.coalesce(F.col("amount_due") == F.col("_inv.total_amount"), F.lit(False))
    result = (F.when(F.col("_inv").isNull(), F.lit("no invoice"))
              .when(~same_customer, F.lit("customer mismatch"))
              .when(~same_amount, F.lit("amount mismatch")).otherwise(F.lit("ok")))
    return j.select("id", "invoice_id", result.alias("result"))


PAYMENT_INVOICE_MATCH_SQL = """
WITH i AS (SELECT invoice_number, arg_min_null(customer_id, id) AS customer_id, arg_min_null(total_amount, id) AS total_amount,
                  MIN(id) AS iid FROM invoices GROUP BY 1),
c AS (SELECT customer_id AS code, MIN(id) AS cid FROM customers GROUP BY 1)
SELECT p.id, p.invoice_id,
  CASE WHEN i.iid IS NULL THEN 'no invoice'
       WHEN c.cid IS NULL OR i.customer_id IS NULL OR CAST(c.cid AS VARCHAR) <> i.customer_id THEN 'customer mismatch'
       WHEN i.total_amount IS NULL OR p.amount_due <> i.total_amount THEN 'amount mismatch'
       ELSE 'ok' END AS result
FROM payments p LEFT JOIN i ON i.invoice_number = p.invoice_id LEFT JOIN c ON c.code = p.customer_id
WHERE p.invoice_id IS NOT NULL AND p.invoice_id <> ''
"""


def lead_source_funnel(leads: DataFrame, lead_notes: DataFrame) -> DataFrame:
    """Weekly (Monday) funnel per stored source: created, assigned, answered in time, dead."""
    timely = lead_response_times(leads, lead_notes).filter(F.col("within_sla")).select(
        F.col("id").alias("_tid"), F.lit(True).alias("_timely"))
    j = leads.join(timely, leads["id"] == timely["_tid"], "left")
    week = F.date_trunc("week", F.col("created_at")).cast("date")
    return (j.groupBy("source", week.alias("week"))
            .agg(F.count(F.lit(1)).alias("leads"), F.count("assigned_to").alias("assigned"),
                 F.count("_timely").alias("within_sla"), F.count_if(F.col("status") == "Dead").alias("dead")))


LEAD_SOURCE_FUNNEL_SQL = """
WITH t AS (SELECT DISTINCT l.id FROM leads l
           JOIN lead_notes n ON n.lead_id = l.id AND n.commented_by = l.assigned_to AND n.created_at > l.assigned_at
            AND n.created_at <= l.assigned_at + INTERVAL 30 MINUTE)
SELECT l.source, date_trunc('week', l.created_at)::DATE AS week, COUNT(*) AS leads, COUNT(l.assigned_to) AS assigned,
  COUNT(t.id) AS within_sla, COUNT(*) FILTER (WHERE l.status = 'Dead') AS dead
FROM leads l LEFT JOIN t ON t.id = l.id GROUP BY 1, 2
"""


def contact_key(c):
    """Digits of a phone number, last ten kept; NULL when there are none."""
    digits = F.regexp_replace(c, r"\D", "")
    return F.when(digits != "", F.substring(digits, -10, 10))


def approx_distinct_contacts(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Leads and estimated distinct phone contacts per source and day (HyperLogLog++ sketches)."""
    return (leads.groupBy("source", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.approx_count_distinct(contact_key(F.col("contact_number")), rsd).cast("double")
                 .alias("distinct_contacts")))


def approx_invoice_quantiles(invoices: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated median and 90th percentile of Approved grand totals per trimmed service type."""
    item = F.coalesce(F.nullif(F.trim("service_type"), F.lit("")), F.lit("Other"))
    rows = invoices.filter((F.col("status") == "Approved") & F.col("grand_total").isNotNull())
    q = F.percentile_approx(F.col("grand_total").cast("double"), [0.5, 0.9], accuracy)
    return (rows.groupBy(item.alias("item")).agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("item", "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def customer_activity(customers: DataFrame, invoices: DataFrame, payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per customer: invoices and approved amount, payments and money received, quotes, last activity."""
    inv = (invoices.groupBy(F.col("customer_id").alias("_ik"))
           .agg(F.count(F.lit(1)).alias("invoices"),
                F.sum(F.when(F.col("status") == "Approved", F.col("total_amount"))).alias("_approved"),
                F.max("invoice_date").alias("_inv_last")))
    pay = (payments.groupBy(F.col("customer_id").alias("_pk"))
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_received").alias("_received"),
                F.max("request_date").alias("_pay_last")))
    quo = (quotes.groupBy(F.col("customer_id").alias("_qk"))
           .agg(F.count(F.lit(1)).alias("_qn"), F.max("quote_date").alias("_q_last")))
    by_code = quo.select(F.col("_qk").alias("_qc"), F.col("_qn").alias("_qn_code"), F.col("_q_last").alias("_ql_code"))
    by_id = quo.select(F.col("_qk").alias("_qi"), F.col("_qn").alias("_qn_id"), F.col("_q_last").alias("_ql_id"))
    c = customers.select("id", "customer_id", F.col("id").cast("string").alias("_idtext"))
    j = (c.join(inv, c["_idtext"] == inv["_ik"], "left")
         .join(pay, c["customer_id"] == pay["_pk"], "left")
         .join(by_code, c["customer_id"] == by_code["_qc"], "left")
         .join(by_id, c["_idtext"] == by_id["_qi"], "left"))
    return j.select(
        "id", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("_approved", zero()).alias("approved_amount"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("_received", zero()).alias("received"),
        (F.coalesce("_qn_code", F.lit(0)) + F.coalesce("_qn_id", F.lit(0))).cast("bigint").alias("quotes"),
        F.greatest("_inv_last", "_pay_last", "_ql_code", "_ql_id").alias("last_activity"))


CUSTOMER_ACTIVITY_SQL = """
WITH i AS (SELECT customer_id AS k, COUNT(*) AS n, SUM(total_amount) FILTER (WHERE status = 'Approved') AS a,
                  MAX(invoice_date) AS d FROM invoices GROUP BY 1),
p AS (SELECT customer_id AS k, COUNT(*) AS n, SUM(amount_received) AS r, MAX(request_date) AS d FROM payments GROUP BY 1),
q AS (SELECT customer_id AS k, COUNT(*) AS n, MAX(quote_date) AS d FROM quotes GROUP BY 1)
SELECT c.id, COALESCE(i.n, 0)::BIGINT AS invoices, COALESCE(i.a, 0)::DECIMAL(22,2) AS approved_amount,
  COALESCE(p.n, 0)::BIGINT AS payments, COALESCE(p.r, 0)::DECIMAL(22,2) AS received,
  (COALESCE(qc.n, 0) + COALESCE(qi.n, 0))::BIGINT AS quotes,
  greatest(i.d, p.d, qc.d, qi.d) AS last_activity
FROM customers c LEFT JOIN i ON i.k = CAST(c.id AS VARCHAR) LEFT JOIN p ON p.k = c.customer_id
LEFT JOIN q qc ON qc.k = c.customer_id LEFT JOIN q qi ON qi.k = CAST(c.id AS VARCHAR)
"""
