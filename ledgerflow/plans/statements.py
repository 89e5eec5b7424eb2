"""Accounts over many documents: customer statements, families of follow-up invoices and the GST summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY, MONEY_SUM, day, sum0
from ledgerflow.operators.roots import chain_roots
from ledgerflow.operators.running import running_sum
from ledgerflow.plans.billing import tax_split_columns


def customer_statement(customers: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each customer's approved charges and received payments in date order with the balance after each.

    Entries without a date come first; on one day invoices come before payments. Balances are summed day by
    day first, so a customer with a large share of all documents is spread over many tasks.
    """
    charges = invoices.where(F.col("status").isin("Approved", "Paid")).select(
        F.col("customer_id").alias("_key"), F.lit("invoice").alias("kind"), F.col("id").alias("doc_id"),
        F.col("invoice_date").alias("entry_date"), F.coalesce("balance_amount", F.lit(0).cast(MONEY)).alias("amount"))
    credits = payments.where((F.col("amount_received") > 0) & (F.col("status") != "Void")).select(
        F.col("customer_id").alias("_key"), F.lit("payment").alias("kind"), F.col("id").alias("doc_id"),
        F.col("paid_date").alias("entry_date"), (-F.col("amount_received")).cast(MONEY).alias("amount"))
    by_id = customers.select(F.col("id").cast("string").alias("_key"), F.col("id").alias("customer_id"))
    by_code = customers.groupBy(F.col("customer_id").alias("_key")).agg(F.min("id").alias("customer_id"))
    entries = charges.join(by_id, "_key").unionByName(credits.join(by_code, "_key")).drop("_key")
    order = [F.col("entry_date").asc_nulls_first(), F.col("kind"), F.col("doc_id")]
    return running_sum(entries, ["customer_id"], order, F.datediff("entry_date", day("1970-01-01")), "amount", "balance", MONEY_SUM).select(
        "customer_id", "kind", "doc_id", "entry_date", "amount", "balance")


CUSTOMER_STATEMENT_SQL = """
WITH e AS (
  SELECT c.id AS customer_id, 'invoice' AS kind, i.id AS doc_id, i.invoice_date AS entry_date, COALESCE(i.balance_amount, 0) AS amount
  FROM invoices i JOIN customers c ON c.id::VARCHAR = i.customer_id WHERE i.status IN ('Approved', 'Paid')
  UNION ALL
  SELECT c.id, 'payment', p.id, p.paid_date, -p.amount_received
  FROM payments p JOIN (SELECT customer_id, MIN(id) AS id FROM customers GROUP BY 1) c ON c.customer_id = p.customer_id
  WHERE p.amount_received > 0 AND p.status <> 'Void')
SELECT customer_id, kind, doc_id, entry_date, amount::DECIMAL(12,2) AS amount,
  SUM(amount) OVER (PARTITION BY customer_id ORDER BY entry_date NULLS FIRST, kind, doc_id)::DECIMAL(22,2) AS balance
FROM e
"""


def invoice_families(invoices: DataFrame) -> DataFrame:
    """Per first invoice, how many invoices followed from it, how far, and what was billed and received.

    Follow-ups name the invoice before them, which may be a follow-up itself. Invoices that name each other
    in a circle belong to the one with the lowest id.
    """
    known = invoices.select(F.col("id").alias("parent"))
    links = invoices.where("original_invoice_id is not null").select(F.col("id").alias("node"), F.col("original_invoice_id").alias("parent"))
    roots = chain_roots(links.join(known, "parent", "left_semi"))
    member = invoices.select("id", "status", "grand_total", "paid_amount").join(roots, F.col("id") == F.col("node"), "left")
    first = F.col("node").isNull()
    return member.groupBy(F.coalesce("root", "id").alias("root_id")).agg(
        F.count("*").alias("invoices"), F.max(F.coalesce("links", F.lit(0))).cast("int").alias("depth"),
        F.coalesce(F.max(F.when(first, F.col("grand_total"))), F.lit(0)).cast(MONEY).alias("billed"),
        sum0(F.when(F.col("status") == "Approved", F.col("paid_amount"))).alias("received"))


INVOICE_FAMILIES_SQL = """
WITH RECURSIVE up AS (
  SELECT id, id AS at, 0 AS links, [id] AS path FROM invoices
  UNION ALL
  SELECT u.id, i.original_invoice_id, u.links + 1, list_append(u.path, i.original_invoice_id)
  FROM up u JOIN invoices i ON i.id = u.at JOIN invoices o ON o.id = i.original_invoice_id
  WHERE NOT list_contains(u.path, i.original_invoice_id)),
e AS (SELECT * FROM up QUALIFY row_number() OVER (PARTITION BY id ORDER BY links DESC) = 1),
c AS (SELECT e.id, e.path, i.original_invoice_id AS back FROM e JOIN invoices i ON i.id = e.at),
r AS (SELECT id, path, CASE WHEN list_contains(path, back) THEN list_min(path[list_position(path, back):]) ELSE path[-1] END AS root FROM c),
f AS (SELECT id, root, list_position(path, root) - 1 AS links FROM r)
SELECT f.root AS root_id, COUNT(*) AS invoices, MAX(f.links)::INT AS depth,
  COALESCE(MAX(i.grand_total) FILTER (WHERE f.id = f.root), 0)::DECIMAL(12,2) AS billed,
  COALESCE(SUM(i.paid_amount) FILTER (WHERE i.status = 'Approved'), 0)::DECIMAL(22,2) AS received
FROM f JOIN invoices i ON i.id = f.id GROUP BY f.root
"""


def gst_return(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Taxable value and tax per month, buyer's GSTIN, tax rate and currency, as filed each month.

    Follow-up invoices are not new sales and don't count. Buyers without a GSTIN are filed together under ''.
    Invoices are added up per customer before the customers are looked up, so a large one isn't one task.
    """
    split = tax_split_columns()
    sums = {"taxable": MONEY_SUM, "igst": "decimal(23,3)", "cgst": "decimal(23,3)", "sgst": "decimal(23,3)"}
    sold = invoices.where(F.col("status").isin("Approved", "Paid") & F.col("invoice_date").isNotNull() & F.col("original_invoice_id").isNull()).select(
        F.trunc("invoice_date", "month").alias("month"), F.col("customer_id").alias("_buyer"),
        F.coalesce("tax_percent", F.lit(0)).cast("decimal(5,2)").alias("tax_percent"), F.coalesce("currency", F.lit("")).alias("currency"),
        F.col("subtotal").alias("taxable"), *[split[c].alias(c) for c in ("igst", "cgst", "sgst")])
    per_buyer = sold.groupBy("month", "_buyer", "tax_percent", "currency").agg(
        F.count("*").alias("invoices"), *[sum0(c, t).alias(c) for c, t in sums.items()])
    gstin = customers.select(F.col("id").cast("string").alias("_id"), F.upper(F.trim("gstin")).alias("gstin"))
    return (per_buyer.join(gstin, F.col("_buyer") == F.col("_id"), "left")
            .groupBy("month", F.coalesce("gstin", F.lit("")).alias("gstin"), "tax_percent", "currency")
            .agg(F.sum("invoices").alias("invoices"), *[sum0(c, t).alias(c) for c, t in sums.items()]))


GST_RETURN_SQL = """
SELECT date_trunc('month', i.invoice_date)::DATE AS month, COALESCE(upper(trim(c.gstin)), '') AS gstin,
  COALESCE(i.tax_percent, 0)::DECIMAL(5,2) AS tax_percent, COALESCE(i.currency, '') AS currency, COUNT(*) AS invoices,
  SUM(COALESCE(i.subtotal, 0))::DECIMAL(22,2) AS taxable,
  SUM(CASE WHEN i.tax_type = 'IGST' THEN COALESCE(i.tax_amount, 0) ELSE 0 END)::DECIMAL(23,3) AS igst,
  SUM(CASE WHEN i.tax_type = 'IGST' THEN 0 ELSE COALESCE(i.tax_amount, 0) * 0.5 END)::DECIMAL(23,3) AS cgst,
  SUM(CASE WHEN i.tax_type = 'IGST' THEN 0 ELSE COALESCE(i.tax_amount, 0) * 0.5 END)::DECIMAL(23,3) AS sgst
FROM invoices i LEFT JOIN customers c ON c.id::VARCHAR = i.customer_id
WHERE i.status IN ('Approved', 'Paid') AND i.invoice_date IS NOT NULL AND i.original_invoice_id IS NULL
GROUP BY 1, 2, 3, 4
"""
