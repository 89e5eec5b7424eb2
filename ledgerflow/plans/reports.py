"""Receivables and sales reports over the invoice, sales-ledger, quote and payment tables.

Each report aggregates the fact table first (partial aggregation runs before the shuffle, so a
customer holding a large share of the invoices costs one partial row per task) and only then joins
the small per-key result to its dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    BILLING_AS_OF, MONEY, blank_to, day, iso_date, round_half_up_whole, sum0, zero)
from ledgerflow.functions.scope import CHAIRMAN, Viewer, scoped

# Sales-ledger statuses that are not open receivables; any other text (Sent, Overdue, ...) is open.
CLOSED_SALES_STATUSES = ("Paid", "Cancelled", "Draft")


def ar_aging(sales_invoices: DataFrame, as_of: str = BILLING_AS_OF) -> DataFrame:
    """Open sales-ledger totals per customer name, split by days past due.

    The whole ``total_amount`` ages whatever was paid; a NULL due date counts only in ``total``.
    """
    overdue = F.datediff(day(as_of), F.col("due_date"))
    amount = F.col("total_amount")
    open_rows = sales_invoices.filter(
        F.col("status").isNotNull() & ~F.col("status").isin(*CLOSED_SALES_STATUSES))
    return (open_rows
            .groupBy(F.col("customer_name").alias("customer"))
            .agg(sum0(F.when(overdue <= 0, amount)).alias("current"),
                 sum0(F.when(overdue.between(1, 30), amount)).alias("days30"),
                 sum0(F.when(overdue.between(31, 60), amount)).alias("days60"),
                 sum0(F.when(overdue > 60, amount)).alias("days90"),
                 sum0(amount).alias("total"))
            .orderBy(F.desc("total"), F.asc_nulls_first("customer")))


AR_AGING_SQL = """
SELECT customer_name AS customer,
  COALESCE(SUM(CASE WHEN DATE '2026-07-01' - due_date <= 0 THEN total_amount END), 0)::DECIMAL(22,2) AS "current",
  COALESCE(SUM(CASE WHEN DATE '2026-07-01' - due_date BETWEEN 1 AND 30 THEN total_amount END), 0)::DECIMAL(22,2) AS days30,
  COALESCE(SUM(CASE WHEN DATE '2026-07-01' - due_date BETWEEN 31 AND 60 THEN total_amount END), 0)::DECIMAL(22,2) AS days60,
  COALESCE(SUM(CASE WHEN DATE '2026-07-01' - due_date > 60 THEN total_amount END), 0)::DECIMAL(22,2) AS days90,
  COALESCE(SUM(total_amount), 0)::DECIMAL(22,2) AS total
FROM sales_invoices
WHERE status IS NOT NULL AND status NOT IN ('Paid', 'Cancelled', 'Draft')
GROUP BY customer_name
ORDER BY total DESC, customer NULLS FIRST
"""


def sales_by_item(invoices: DataFrame, viewer: Viewer = CHAIRMAN) -> DataFrame:
    """Invoice count and money per trimmed service type ('Other' when blank), every status."""
    item = F.coalesce(F.nullif(F.trim("service_type"), F.lit("")), F.lit("Other"))
    agg = (scoped(invoices, viewer)
           .groupBy(item.alias("item"))
           .agg(F.count(F.lit(1)).alias("qty"),
                sum0("total_amount").alias("amount"),
                sum0("paid_amount").alias("paid"),
                sum0("balance_amount").alias("pending")))
    return (agg.withColumn("avg_price", round_half_up_whole(F.col("amount") / F.col("qty")).cast("bigint"))
            .orderBy(F.desc("amount"), F.asc("item")))


SALES_BY_ITEM_SQL = """
SELECT item, qty, amount, paid, pending,
  CAST(floor(amount::DECIMAL(38,6) / qty + 0.5) AS BIGINT) AS avg_price
FROM (
  SELECT COALESCE(NULLIF(trim(service_type, ' '), ''), 'Other') AS item, COUNT(*) AS qty,
    COALESCE(SUM(total_amount), 0)::DECIMAL(22,2) AS amount,
    COALESCE(SUM(paid_amount), 0)::DECIMAL(22,2) AS paid,
    COALESCE(SUM(balance_amount), 0)::DECIMAL(22,2) AS pending
  FROM invoices GROUP BY 1)
ORDER BY amount DESC, item
"""


def sales_by_item_lines(invoices: DataFrame, viewer: Viewer = CHAIRMAN) -> DataFrame:
    """Lines, invoices, quantity and amount per trimmed line service ('Other' when blank), every status.

    Lines are summed per invoice and service first, so that counting invoices needs no distinct pass over
    all lines.
    """
    item = F.coalesce(F.nullif(F.trim("service"), F.lit("")), F.lit("Other"))
    per_invoice = (scoped(invoices, viewer).select("id", F.inline("items"))
                   .groupBy("id", item.alias("item"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q"), F.sum("amount").alias("a")))
    agg = per_invoice.groupBy("item").agg(
        F.sum("n").alias("lines"), F.count_distinct("id").alias("invoices"), sum0("q").alias("quantity"), sum0("a").alias("amount"))
    price = F.when(F.col("quantity") > 0, round_half_up_whole(F.col("amount") / F.nullif("quantity", F.lit(0)))).otherwise(0)
    return agg.withColumn("avg_price", price.cast("bigint")).orderBy(F.desc("amount"), F.asc("item"))


SALES_BY_ITEM_LINES_SQL = """
SELECT item, lines, invoices, quantity, amount,
  CASE WHEN quantity > 0 THEN CAST(floor(amount::DECIMAL(38,6) / quantity + 0.5) AS BIGINT) ELSE 0 END AS avg_price
FROM (
  SELECT COALESCE(NULLIF(trim(l.service, ' '), ''), 'Other') AS item, COUNT(*) AS lines, COUNT(DISTINCT id) AS invoices,
    COALESCE(SUM(l.qty), 0)::DECIMAL(22,2) AS quantity, COALESCE(SUM(l.amount), 0)::DECIMAL(22,2) AS amount
  FROM (SELECT id, unnest(items) AS l FROM invoices) GROUP BY 1)
ORDER BY amount DESC, item
"""


def sales_by_salesperson(invoices: DataFrame, users: DataFrame, viewer: Viewer = CHAIRMAN,
                         year: int | None = None, month: int | None = None,
                         day_of_month: int | None = None) -> DataFrame:
    """Approved sales per staff member other than the chairman; users without sales get zeros.

    A year alone (or with a month) becomes a date range on ``invoice_date`` so that it reaches the
    scan; month or day on their own filter the date's parts.
    """
    inv = invoices.filter(F.col("status") == "Approved")
    d = F.col("invoice_date")
    if year is not None and month is None and day_of_month is None:
        inv = inv.filter(d.between(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                   F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    elif year is not None and month is not None and day_of_month is None:
        start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
        inv = inv.filter((d >= start) & (d < F.add_months(start, 1)))
    else:
        if year is not None:
            inv = inv.filter(F.year(d) == year)
        if month is not None:
            inv = inv.filter(F.month(d) == month)
        if day_of_month is not None:
            inv = inv.filter(F.dayofmonth(d) == day_of_month)
    per_user = (inv.groupBy("created_by")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("a"),
                     F.sum("paid_amount").alias("p"), F.sum("balance_amount").alias("b")))
    staff = users.filter(F.col("role").isNotNull() & (F.col("role") != "chairman"))
    if not viewer.privileged:
        staff = staff.filter(F.col("id") == viewer.require_id())
    joined = staff.join(per_user, staff["id"] == per_user["created_by"], "left")
    return (joined.select(
        F.col("id").alias("user_id"), F.col("name").alias("person"), "email",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("invoices"),
        F.coalesce("a", zero()).alias("amount"),
        F.coalesce("p", zero()).alias("paid"),
        F.coalesce("b", zero()).alias("pending"))
        .orderBy(F.desc("amount"), F.asc("user_id")))


SALES_BY_SALESPERSON_SQL = """
SELECT u.id AS user_id, u.name AS person, u.email,
  COALESCE(s.n, 0)::BIGINT AS invoices,
  COALESCE(s.a, 0)::DECIMAL(22,2) AS amount,
  COALESCE(s.p, 0)::DECIMAL(22,2) AS paid,
  COALESCE(s.b, 0)::DECIMAL(22,2) AS pending
FROM users u
LEFT JOIN (SELECT created_by, COUNT(*) AS n, SUM(total_amount) AS a, SUM(paid_amount) AS p,
                  SUM(balance_amount) AS b
           FROM invoices WHERE status = 'Approved' GROUP BY created_by) s ON s.created_by = u.id
WHERE u.role IS NOT NULL AND u.role <> 'chairman'
ORDER BY amount DESC, user_id
"""


def sales_by_customer(invoices: DataFrame) -> DataFrame:
    """Invoice count, amount, paid and outstanding per customer name as stored, all statuses."""
    return (invoices.groupBy(F.col("customer_name").alias("customer"))
            .agg(F.count(F.lit(1)).alias("invoices"), sum0("total_amount").alias("amount"),
                 sum0("paid_amount").alias("paid"))
            .withColumn("outstanding", F.col("amount") - F.col("paid"))
            .orderBy(F.desc("amount"), F.asc_nulls_first("customer")))


SALES_BY_CUSTOMER_SQL = """
SELECT customer, invoices, amount, paid, (amount - paid)::DECIMAL(23,2) AS outstanding FROM (
  SELECT customer_name AS customer, COUNT(*) AS invoices,
    COALESCE(SUM(total_amount), 0)::DECIMAL(22,2) AS amount,
    COALESCE(SUM(paid_amount), 0)::DECIMAL(22,2) AS paid
  FROM invoices GROUP BY customer_name)
ORDER BY amount DESC
"""


def invoice_details(invoices: DataFrame, viewer: Viewer = CHAIRMAN) -> DataFrame:
    """Every visible invoice with ISO dates and zero-filled paid and balance, newest first."""
    return (scoped(invoices, viewer)
            .select("id", "invoice_number", "customer_name",
                    iso_date("invoice_date").alias("invoice_date"),
                    iso_date("due_date").alias("due_date"),
                    "total_amount",
                    F.coalesce("paid_amount", zero(MONEY)).alias("paid"),
                    F.coalesce("balance_amount", zero(MONEY)).alias("balance"),
                    F.coalesce("status", F.lit("")).alias("status"),
                    "created_at")
            .orderBy(F.desc("created_at"), F.desc("id"))
            .drop("created_at"))


INVOICE_DETAILS_SQL = """
SELECT id, invoice_number, customer_name,
  COALESCE(strftime(invoice_date, '%Y-%m-%d'), '') AS invoice_date,
  COALESCE(strftime(due_date, '%Y-%m-%d'), '') AS due_date,
  total_amount, COALESCE(paid_amount, 0)::DECIMAL(12,2) AS paid,
  COALESCE(balance_amount, 0)::DECIMAL(12,2) AS balance, COALESCE(status, '') AS status
FROM invoices ORDER BY created_at DESC, id DESC
"""


def quote_details(quotes: DataFrame) -> DataFrame:
    """Every quote with ISO dates, newest quote date first (undated quotes lead)."""
    return (quotes.select("id", "quote_id", "customer_name",
                          iso_date("quote_date").alias("quote_date_text"),
                          iso_date("expiry_date").alias("expiry_date"),
                          F.coalesce("total_amount", zero(MONEY)).alias("amount"), "status",
                          "quote_date")
            .orderBy(F.desc_nulls_first("quote_date"), F.desc("id"))
            .select("id", "quote_id", "customer_name", F.col("quote_date_text").alias("quote_date"),
                    "expiry_date", "amount", "status"))


QUOTE_DETAILS_SQL = """
SELECT id, quote_id, customer_name,
  COALESCE(strftime(quote_date, '%Y-%m-%d'), '') AS quote_date,
  COALESCE(strftime(expiry_date, '%Y-%m-%d'), '') AS expiry_date,
  COALESCE(total_amount, 0)::DECIMAL(12,2) AS amount, status
FROM quotes ORDER BY quotes.quote_date DESC NULLS FIRST, id DESC
"""


def customer_balances(customers: DataFrame) -> DataFrame:
    """Stored running totals per customer, largest outstanding first; never recomputed."""
    return (customers.select("id", F.col("customer_id").alias("customer_code"), "name",
                             F.coalesce("outstanding", zero(MONEY)).alias("outstanding_0"),
                             F.coalesce("total_payments", zero(MONEY)).alias("total_payments"),
                             "outstanding")
            .orderBy(F.desc_nulls_first("outstanding"), F.asc("id"))
            .select("id", "customer_code", "name", F.col("outstanding_0").alias("outstanding"),
                    "total_payments"))


CUSTOMER_BALANCES_SQL = """
SELECT id, customer_id AS customer_code, name,
  COALESCE(outstanding, 0)::DECIMAL(12,2) AS outstanding,
  COALESCE(total_payments, 0)::DECIMAL(12,2) AS total_payments
FROM customers ORDER BY customers.outstanding DESC NULLS FIRST, id
"""


def with_parent_number(rows: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``parent_number``: the number of the invoice named by ``original_invoice_id``.

    The parent side is pruned to (id, number) and is not scoped: a parent is shown whoever made it.
    The second key changes no match; it spreads the many rows without a parent over all partitions.
    """
    parents = invoices.select(F.col("id").alias("_parent_id"),
                              F.col("invoice_number").alias("parent_number"))
    parent = rows["original_invoice_id"]
    match = (parent == parents["_parent_id"]) & (F.coalesce(parent, rows["id"]) == parents["_parent_id"])
    return rows.join(parents, match, "left").drop("_parent_id")


def recent_invoices(invoices: DataFrame, viewer: Viewer = CHAIRMAN) -> DataFrame:
    """A viewer's invoices of every status with the parent's number, newest first, no row limit."""
    mine = scoped(invoices, viewer).select(
        "id", "invoice_number", "customer_name", "original_invoice_id", "created_at",
        F.coalesce("grand_total", zero(MONEY)).alias("grand_total"),
        F.coalesce("paid_amount", zero(MONEY)).alias("paid"), "status")
    return (with_parent_number(mine, invoices)
            .orderBy(F.desc("created_at"), F.desc("id"))
            .select("id", "invoice_number", "parent_number", "customer_name", "grand_total", "paid",
                    "status"))


RECENT_INVOICES_SQL = """
SELECT i.id, i.invoice_number, p.invoice_number AS parent_number, i.customer_name,
  COALESCE(i.grand_total, 0)::DECIMAL(12,2) AS grand_total,
  COALESCE(i.paid_amount, 0)::DECIMAL(12,2) AS paid, i.status
FROM invoices i LEFT JOIN invoices p ON p.id = i.original_invoice_id
ORDER BY i.created_at DESC, i.id DESC
"""


def payments_received(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments with money received, named by customer code, latest payment date first."""
    paid = payments.filter(F.col("amount_received") > 0)
    names = customers.select(F.col("customer_id").alias("_code"), F.col("name").alias("_name"))
    joined = paid.join(names, paid["customer_id"] == names["_code"], "left")
    return (joined.select(
        "id", iso_date("paid_date").alias("paid_date_text"),
        blank_to("_name", "—").alias("customer"),
        blank_to("invoice_id", "—").alias("invoice_no"),
        blank_to("payment_method", "—").alias("mode"),
        F.col("amount_received").alias("amount"), "paid_date")
        .orderBy(F.desc_nulls_first("paid_date"), F.desc("id"))
        .select("id", F.col("paid_date_text").alias("paid_date"), "customer", "invoice_no", "mode",
                "amount"))


PAYMENTS_RECEIVED_SQL = """
SELECT p.id, COALESCE(strftime(p.paid_date, '%Y-%m-%d'), '') AS paid_date,
  CASE WHEN c.name IS NULL OR c.name = '' THEN '—' ELSE c.name END AS customer,
  CASE WHEN p.invoice_id IS NULL OR p.invoice_id = '' THEN '—' ELSE p.invoice_id END AS invoice_no,
  CASE WHEN p.payment_method IS NULL OR p.payment_method = '' THEN '—' ELSE p.payment_method END AS mode,
  p.amount_received AS amount
FROM payments p LEFT JOIN customers c ON c.customer_id = p.customer_id
WHERE p.amount_received > 0
ORDER BY p.paid_date DESC NULLS FIRST, p.id DESC
"""



def quote_pipeline(quotes: DataFrame) -> DataFrame:
    """Per salesperson as stored: quotes, how many are Draft, Sent, Accepted and Expired (exact
    case), the quoted and accepted amounts, and the share of quotes accepted (NULL with none)."""
    s = F.col("status")
    agg = (quotes.groupBy("salesperson")
           .agg(F.count(F.lit(1)).alias("quotes"), F.count_if(s == "Draft").alias("draft"),
                F.count_if(s == "Sent").alias("sent"), F.count_if(s == "Accepted").alias("accepted"),
                F.count_if(s == "Expired").alias("expired"), sum0("total_amount").alias("quoted_amount"),
                sum0(F.when(s == "Accepted", F.col("total_amount"))).alias("accepted_amount")))
    rate = F.round(F.col("accepted").cast("decimal(20,0)") / F.col("quotes"), 4).cast("decimal(5,4)")
    return agg.withColumn("acceptance_rate", rate).orderBy(F.desc("quoted_amount"), F.asc_nulls_first("salesperson"))


QUOTE_PIPELINE_SQL = """
SELECT salesperson, COUNT(*) AS quotes, COUNT(*) FILTER (WHERE status = 'Draft') AS draft,
  COUNT(*) FILTER (WHERE status = 'Sent') AS sent, COUNT(*) FILTER (WHERE status = 'Accepted') AS accepted,
  COUNT(*) FILTER (WHERE status = 'Expired') AS expired,
  COALESCE(SUM(total_amount), 0)::DECIMAL(22,2) AS quoted_amount,
  COALESCE(SUM(total_amount) FILTER (WHERE status = 'Accepted'), 0)::DECIMAL(22,2) AS accepted_amount,
  round(COUNT(*) FILTER (WHERE status = 'Accepted')::DECIMAL(20,0) / COUNT(*), 4)::DECIMAL(5,4) AS acceptance_rate
FROM quotes GROUP BY salesperson
"""


def consultant_aging(invoices: DataFrame, users: DataFrame, as_of: str = BILLING_AS_OF) -> DataFrame:
    """Receivables of the approval ledger per sales consultant: the balance of Approved invoices
    with a positive balance, by days past due (not yet due, 1-30, 31-60, over 60; no due date
    counts only in the total). Consultants are the invoices' creators, named from the staff table."""
    overdue = F.datediff(day(as_of), F.col("due_date"))
    bal = F.col("balance_amount")
    open_rows = invoices.filter((F.col("status") == "Approved") & (bal > 0))
    per = (open_rows.groupBy("created_by")
           .agg(F.count(F.lit(1)).alias("invoices"),
                sum0(F.when(overdue <= 0, bal)).alias("current"),
                sum0(F.when(overdue.between(1, 30), bal)).alias("days30"),
                sum0(F.when(overdue.between(31, 60), bal)).alias("days60"),
                sum0(F.when(overdue > 60, bal)).alias("days90"),
                sum0(bal).alias("total")))
    names = users.select(F.col("id").alias("_uid"), F.col("name").alias("consultant"))
    return (per.join(names, per["created_by"] == names["_uid"], "left")
            .select(F.col("created_by").alias("user_id"), "consultant", "invoices", "current", "days30", "days60",
                    "days90", "total")
            .orderBy(F.desc("total"), F.asc_nulls_first("user_id")))


CONSULTANT_AGING_SQL = """
SELECT i.created_by AS user_id, u.name AS consultant, COUNT(*) AS invoices,
  COALESCE(SUM(balance_amount) FILTER (WHERE DATE '2026-07-01' - due_date <= 0), 0)::DECIMAL(22,2) AS "current",
  COALESCE(SUM(balance_amount) FILTER (WHERE DATE '2026-07-01' - due_date BETWEEN 1 AND 30), 0)::DECIMAL(22,2) AS days30,
  COALESCE(SUM(balance_amount) FILTER (WHERE DATE '2026-07-01' - due_date BETWEEN 31 AND 60), 0)::DECIMAL(22,2) AS days60,
  COALESCE(SUM(balance_amount) FILTER (WHERE DATE '2026-07-01' - due_date > 60), 0)::DECIMAL(22,2) AS days90,
  COALESCE(SUM(balance_amount), 0)::DECIMAL(22,2) AS total
FROM invoices i LEFT JOIN users u ON u.id = i.created_by
WHERE i.status = 'Approved' AND i.balance_amount > 0
GROUP BY i.created_by, u.id, u.name
"""
