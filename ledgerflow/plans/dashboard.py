"""Dashboard figures and invoice statistics.

"Latest invoice" always means the highest id, never the latest date. It is found with a grouped
``max_by`` rather than a window ranking, so the work is combined map-side: a customer with a third
of all invoices still sends one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import BILLING_AS_OF, MONEY, sum0, zero
from ledgerflow.functions.scope import CHAIRMAN, Viewer, scoped

MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def latest_invoice(invoices: DataFrame, statuses: tuple[str, ...] = ("Approved",)) -> DataFrame:
    """Per ``customer_id`` text (NULL is one group), the invoice with the highest id."""
    rows = invoices.filter(F.col("status").isin(*statuses))
    return (rows.groupBy("customer_id")
            .agg(F.max("id").alias("id"),
                 F.max_by("invoice_number", "id").alias("invoice_number"),
                 F.max_by("invoice_date", "id").alias("invoice_date"),
                 F.max_by("paid_amount", "id").alias("paid_amount"),
                 F.max_by("balance_amount", "id").alias("balance_amount")))


LATEST_INVOICE_SQL = """
SELECT customer_id, id, invoice_number, invoice_date, paid_amount, balance_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn
  FROM invoices WHERE status = 'Approved') WHERE rn = 1
"""


def most_sold_service(invoices: DataFrame) -> DataFrame:
    """The most frequent stored ``service_type`` among Approved invoices; '-' when none or blank.

    Ties go to the smallest value, NULL last. Counting is a grouped aggregate; picking the winner
    is a global minimum over the (small) per-service counts, which yields one row even when empty.
    """
    counts = (invoices.filter(F.col("status") == "Approved")
              .groupBy("service_type").agg(F.count(F.lit(1)).alias("n")))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"),
                                     F.col("service_type").isNull().alias("is_null"),
                                     F.col("service_type").alias("value"))).alias("w"))
    winner = F.col("w.value")
    return best.select(
        F.when(winner.isNull() | (winner == ""), F.lit("-")).otherwise(winner).alias("most_sold"),
        F.coalesce(-F.col("w.neg"), F.lit(0).cast("bigint")).alias("count"))


MOST_SOLD_SERVICE_SQL = """
WITH c AS (SELECT service_type, COUNT(*) AS n FROM invoices WHERE status = 'Approved' GROUP BY 1),
w AS (SELECT service_type, n FROM c ORDER BY n DESC, service_type NULLS LAST LIMIT 1)
SELECT CASE WHEN (SELECT service_type FROM w) IS NULL OR (SELECT service_type FROM w) = '' THEN '-'
            ELSE (SELECT service_type FROM w) END AS most_sold,
       COALESCE((SELECT n FROM w), 0)::BIGINT AS count
"""


def dashboard_kpis(customers: DataFrame, invoices: DataFrame, viewer: Viewer = CHAIRMAN) -> DataFrame:
    """One row: visible customers and invoices, received on Approved invoices, pending balances.

    Pending is the sum of positive balances of each customer's latest visible Approved invoice.
    Each figure is its own global aggregate, attached as a scalar subquery.
    """
    inv = scoped(invoices, viewer)
    approved = F.col("status") == "Approved"
    latest = (inv.filter(approved).groupBy("customer_id")
              .agg(F.max_by("balance_amount", "id").alias("b")))
    return scoped(customers, viewer).agg(F.count(F.lit(1)).alias("total_customers")).select(
        "total_customers",
        inv.agg(F.count(F.lit(1))).scalar().alias("total_invoices"),
        inv.agg(sum0(F.when(approved, F.col("paid_amount")))).scalar().alias("payments_received"),
        latest.agg(sum0(F.when(F.col("b") > 0, F.col("b")))).scalar().alias("pending_amount"))


DASHBOARD_KPIS_SQL = """
SELECT (SELECT COUNT(*) FROM customers) AS total_customers,
       (SELECT COUNT(*) FROM invoices) AS total_invoices,
       (SELECT COALESCE(SUM(paid_amount), 0) FROM invoices WHERE status = 'Approved')::DECIMAL(22,2) AS payments_received,
       (SELECT COALESCE(SUM(balance_amount) FILTER (WHERE balance_amount > 0), 0) FROM (
          SELECT balance_amount, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn
          FROM invoices WHERE status = 'Approved') WHERE rn = 1)::DECIMAL(22,2) AS pending_amount
"""


def monthly_overview(invoices: DataFrame, viewer: Viewer = CHAIRMAN, year: int | None = None) -> DataFrame:
    """Twelve zero-filled months of sales (parentless, not Rejected) and Approved receipts.

    Both series come from one scan of the year's invoices, grouped by month, and are right-joined to
    a twelve-row month spine.
    """
    year = int(BILLING_AS_OF[:4]) if year is None else year
    d = F.col("invoice_date")
    rows = scoped(invoices, viewer).filter(
        d.between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    is_sale = (F.col("original_invoice_id").isNull() & F.col("status").isNotNull()
               & (F.col("status") != "Rejected"))
    per_month = (rows.groupBy(F.month(d).alias("m"))
                 .agg(F.sum(F.when(is_sale, F.col("grand_total"))).alias("s"),
                      F.sum(F.when(F.col("status") == "Approved", F.col("paid_amount"))).alias("r")))
    spark = invoices.sparkSession
    spine = spark.createDataFrame([(i + 1, name) for i, name in enumerate(MONTH_NAMES)],
                                  "month_num int, month string")
    return (F.broadcast(spine).join(per_month, spine["month_num"] == per_month["m"], "left")
            .select("month_num", "month", F.coalesce("s", zero()).alias("sales"),
                    F.coalesce("r", zero()).alias("receipts"))
            .orderBy("month_num"))


MONTHLY_OVERVIEW_SQL = """
SELECT m.month_num::INT AS month_num, strftime(make_date(2026, m.month_num::INT, 1), '%b') AS month,
  COALESCE(SUM(i.grand_total) FILTER (WHERE i.original_invoice_id IS NULL AND i.status IS NOT NULL
                                       AND i.status <> 'Rejected'), 0)::DECIMAL(22,2) AS sales,
  COALESCE(SUM(i.paid_amount) FILTER (WHERE i.status = 'Approved'), 0)::DECIMAL(22,2) AS receipts
FROM range(1, 13) m(month_num)
LEFT JOIN invoices i ON year(i.invoice_date) = 2026 AND month(i.invoice_date) = m.month_num
GROUP BY m.month_num ORDER BY m.month_num
"""


def monthly_expenses(expenses: DataFrame, year: int | None = None) -> DataFrame:
    """Twelve zero-filled months of expenses; rows without a number are requests, not expenses yet."""
    year = int(BILLING_AS_OF[:4]) if year is None else year
    d = F.col("date")
    per_month = (expenses.filter(F.col("expense_no").isNotNull() & d.between(
        F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))
        .groupBy(F.month(d).alias("m")).agg(F.sum("amount").alias("e")))
    spine = expenses.sparkSession.createDataFrame(
        [(i + 1, name) for i, name in enumerate(MONTH_NAMES)], "month_num int, month string")
    return (F.broadcast(spine).join(per_month, F.col("month_num") == F.col("m"), "left")
            .select("month_num", "month", F.coalesce("e", zero()).cast("decimal(22,2)").alias("expenses"))
            .orderBy("month_num"))


MONTHLY_EXPENSES_SQL = """
SELECT m.month_num::INT AS month_num, strftime(make_date(2026, m.month_num::INT, 1), '%b') AS month,
  COALESCE(SUM(e.amount), 0)::DECIMAL(22,2) AS expenses
FROM range(1, 13) m(month_num)
LEFT JOIN expenses e ON e.expense_no IS NOT NULL AND year(e.date) = 2026 AND month(e.date) = m.month_num
GROUP BY m.month_num ORDER BY m.month_num
"""


def yearly_totals(invoices: DataFrame, viewer: Viewer = CHAIRMAN, year: int | None = None) -> DataFrame:
    """The year's totals of the monthly overview's two series."""
    months = monthly_overview(invoices, viewer, year)
    return months.agg(sum0("sales").alias("total_sales"), sum0("receipts").alias("total_receipts"))


YEARLY_TOTALS_SQL = """
SELECT COALESCE(SUM(grand_total) FILTER (WHERE original_invoice_id IS NULL AND status IS NOT NULL
                                          AND status <> 'Rejected'), 0)::DECIMAL(22,2) AS total_sales,
       COALESCE(SUM(paid_amount) FILTER (WHERE status = 'Approved'), 0)::DECIMAL(22,2) AS total_receipts
FROM invoices WHERE year(invoice_date) = 2026
"""


def approved_per_customer(invoices: DataFrame) -> DataFrame:
    """Per ``customer_id`` text: latest Approved balance and payment, and Approved sums and count."""
    return (invoices.filter(F.col("status") == "Approved").groupBy("customer_id")
            .agg(F.max("id").alias("latest_id"),
                 F.max_by("balance_amount", "id").alias("latest_balance"),
                 F.max_by("paid_amount", "id").alias("latest_paid"),
                 F.max_by("created_at", "id").alias("latest_created_at"),
                 F.sum("balance_amount").alias("balance_sum"),
                 F.sum("paid_amount").alias("paid_sum"),
                 F.count(F.lit(1)).alias("approved_count")))


def customer_stats(customers: DataFrame, invoices: DataFrame, viewer: Viewer = CHAIRMAN) -> DataFrame:
    """Visible customers (by their creator), Active ones, latest Approved balances and all payments."""
    cust = scoped(customers, viewer).select("id", "status")
    per = approved_per_customer(invoices)
    joined = cust.join(per, cust["id"].cast("string") == per["customer_id"], "left")
    return joined.agg(
        F.count_distinct("id").alias("total_customers"),
        F.count_distinct(F.when(F.col("status") == "Active", F.col("id"))).alias("active_customers"),
        sum0("latest_balance").alias("total_outstanding"),
        sum0("paid_sum").alias("total_payments"))


CUSTOMER_STATS_SQL = """
WITH a AS (SELECT customer_id, SUM(paid_amount) AS paid_sum FROM invoices WHERE status = 'Approved' GROUP BY 1),
l AS (SELECT customer_id, balance_amount FROM (
        SELECT customer_id, balance_amount, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn
        FROM invoices WHERE status = 'Approved') WHERE rn = 1)
SELECT COUNT(DISTINCT c.id) AS total_customers,
       COUNT(DISTINCT c.id) FILTER (WHERE c.status = 'Active') AS active_customers,
       COALESCE(SUM(l.balance_amount), 0)::DECIMAL(22,2) AS total_outstanding,
       COALESCE(SUM(a.paid_sum), 0)::DECIMAL(22,2) AS total_payments
FROM customers c LEFT JOIN l ON l.customer_id = CAST(c.id AS VARCHAR)
LEFT JOIN a ON a.customer_id = CAST(c.id AS VARCHAR)
"""


def invoice_stats(invoices: DataFrame) -> DataFrame:
    """Counts by approval status and the total amount (NULL when no invoice has one)."""
    s = F.col("status")
    return invoices.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(s == "Pending").alias("pending"),
        F.count_if(s == "Approved").alias("approved"),
        F.count_if(s == "Rejected").alias("rejected"),
        F.sum("total_amount").alias("total_amount"))


INVOICE_STATS_SQL = """
SELECT COUNT(*) AS total_invoices, COUNT(*) FILTER (WHERE status = 'Pending') AS pending,
  COUNT(*) FILTER (WHERE status = 'Approved') AS approved,
  COUNT(*) FILTER (WHERE status = 'Rejected') AS rejected,
  SUM(total_amount)::DECIMAL(22,2) AS total_amount
FROM invoices
"""


def customer_ledger(customers: DataFrame, invoices: DataFrame, viewer: Viewer = CHAIRMAN) -> DataFrame:
    """Visible customers with figures from their latest Approved invoice and latest invoice id.

    One pass over the invoices computes both the latest Approved row (``max_by`` keyed on the id
    of Approved rows only) and the latest id of any status.
    """
    approved_id = F.when(F.col("status") == "Approved", F.col("id"))
    per = (invoices.groupBy("customer_id")
           .agg(F.max("id").alias("last_invoice_id"),
                F.max(approved_id).alias("_aid"),
                F.max_by("balance_amount", approved_id).alias("_bal"),
                F.max_by("paid_amount", approved_id).alias("_paid"),
                F.max_by("created_at", approved_id).alias("_at")))
    cust = scoped(customers, viewer).select("id", F.col("customer_id").alias("customer_code"), "name",
                                            "created_at")
    j = cust.join(per, cust["id"].cast("string") == per["customer_id"], "left")
    has = F.col("_aid").isNotNull()
    return (j.select(
        "id", "customer_code", "name",
        F.when(has, F.lit("Approved")).otherwise(F.lit("Pending")).alias("invoice_status"),
        F.coalesce(F.when(has, F.col("_bal")), zero(MONEY)).alias("outstanding"),
        F.coalesce(F.when(has, F.col("_paid")), zero(MONEY)).alias("total_payments"),
        F.when(has, F.col("_at")).alias("last_transaction"),
        "last_invoice_id", cust["created_at"])
        .orderBy(F.desc("created_at"), F.desc("id"))
        .drop("created_at"))


CUSTOMER_LEDGER_SQL = """
WITH l AS (SELECT customer_id, balance_amount, paid_amount, created_at FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn
        FROM invoices WHERE status = 'Approved') WHERE rn = 1),
m AS (SELECT customer_id, MAX(id) AS last_invoice_id FROM invoices GROUP BY 1)
SELECT c.id, c.customer_id AS customer_code, c.name,
  CASE WHEN l.customer_id IS NULL THEN 'Pending' ELSE 'Approved' END AS invoice_status,
  COALESCE(l.balance_amount, 0)::DECIMAL(12,2) AS outstanding,
  COALESCE(l.paid_amount, 0)::DECIMAL(12,2) AS total_payments,
  l.created_at AS last_transaction, m.last_invoice_id
FROM customers c LEFT JOIN l ON l.customer_id = CAST(c.id AS VARCHAR)
LEFT JOIN m ON m.customer_id = CAST(c.id AS VARCHAR)
ORDER BY c.created_at DESC, c.id DESC
"""
