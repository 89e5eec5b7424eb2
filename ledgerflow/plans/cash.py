"""Money received and expected: receipts applied to open invoices, and a forecast of what is still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import BILLING_AS_OF, MONEY, MONEY_SUM, day
from ledgerflow.operators.running import running_max, running_sum
from ledgerflow.session import materialize

# Width, in money, of the stretches of an account that one task works on.
STRETCH = 10_000_000
SPAN = "struct<upto:decimal(22,2),id:bigint>"


def _days(c: str) -> Column:
    return F.datediff(c, day("1970-01-01"))


def _spans(rows: DataFrame, date: str, side: str, other: str) -> DataFrame:
    """Lays an account's amounts end to end, by date and id: where each begins, and in ``side`` where it ends."""
    summed = running_sum(rows, ["account"], [F.col(date).asc_nulls_first(), F.col("id")], _days(date), "amount", "upto", MONEY_SUM)
    return summed.select("account", (F.col("upto") - F.col("amount")).cast(MONEY_SUM).alias("start"),
                         F.struct("upto", "id").cast(SPAN).alias(side), F.lit(None).cast(SPAN).alias(other))


def cash_application_run(payments: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Money of each receipt applied to each open invoice: ``payment_id, invoice_id, amount``.

    Receipts are taken by date of payment. Each first pays the open invoice that it names. What is left then
    pays its customer's oldest open invoices. Receipts that name a Paid invoice were used up by it.

    The result equals paying one invoice after the other, but nothing is done in sequence: laid end to end, a
    customer's receipts and their open invoices cover the same stretch of money, and a receipt pays an invoice
    what they have in common.
    """
    unpaid = invoices.where((F.col("status") == "Approved") & (F.col("balance_amount") > 0)).select(
        "id", "invoice_number", "customer_id", "invoice_date", "balance_amount")
    used_up = invoices.where(F.col("status") == "Paid").select(F.col("invoice_number").alias("invoice_id"))
    receipts = (payments.where((F.col("amount_received") > 0) & (F.col("status") != "Void"))
                .select(F.col("id").alias("payment_id"), "invoice_id", "customer_id", "paid_date", "amount_received")
                .join(used_up, "invoice_id", "left_anti"))

    named = unpaid.groupBy("invoice_number").agg(F.min("id").alias("target"), F.min_by("balance_amount", "id").alias("owed"))
    order = [F.col("paid_date").asc_nulls_first(), F.col("payment_id")]
    direct = running_sum(receipts.join(named, F.col("invoice_id") == F.col("invoice_number")), ["target"], order, _days("paid_date"),
                         "amount_received", "upto", MONEY_SUM)
    direct = materialize(direct.select(
        "payment_id", F.col("target").alias("invoice_id"),
        (F.least("owed", "upto") - F.least(F.col("owed"), F.col("upto") - F.col("amount_received"))).cast(MONEY).alias("amount"))
        .where("amount > 0"))

    spent = direct.select("payment_id", F.col("amount").alias("_gone"))
    settled = direct.groupBy(F.col("invoice_id").alias("id")).agg(F.sum("amount").alias("_gone"))
    rest = lambda c: (F.col(c) - F.coalesce("_gone", F.lit(0))).cast(MONEY).alias("amount")
    account = customers.groupBy("customer_id").agg(F.min("id").cast("string").alias("account"))
    money = receipts.join(spent, "payment_id", "left").join(account, "customer_id").select(
        "account", F.col("payment_id").alias("id"), "paid_date", rest("amount_received")).where("amount > 0")
    debts = unpaid.join(settled, "id", "left").select(
        F.col("customer_id").alias("account"), "id", "invoice_date", rest("balance_amount")).where("amount > 0 and account is not null")
    met = running_max(_spans(money, "paid_date", "receipt", "invoice").unionByName(_spans(debts, "invoice_date", "invoice", "receipt")),
                      ["account"], [F.col("start")], F.floor(F.col("start") / STRETCH), ["receipt", "invoice"])
    # Where nothing is in common, the two may lie further apart than an amount can hold.
    later = met.where("receipt is not null and invoice is not null").select(
        F.col("receipt.id").alias("payment_id"), F.col("invoice.id").alias("invoice_id"),
        F.greatest(F.least("receipt.upto", "invoice.upto") - F.col("start"), F.lit(0)).cast(MONEY).alias("amount")).where("amount > 0")
    return direct.unionByName(later)


CASH_APPLICATION_RUN_SQL = """
WITH o AS (SELECT * FROM invoices WHERE status = 'Approved' AND balance_amount > 0),
r AS (SELECT * FROM payments p WHERE amount_received > 0 AND status <> 'Void'
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.status = 'Paid' AND i.invoice_number = p.invoice_id)),
n AS (SELECT r.id AS payment_id, o.id AS invoice_id, o.balance_amount AS owed, r.amount_received AS got,
    SUM(r.amount_received) OVER (PARTITION BY o.id ORDER BY r.paid_date NULLS FIRST, r.id) AS upto
  FROM r JOIN o ON o.invoice_number = r.invoice_id
  WHERE o.id = (SELECT MIN(id) FROM o x WHERE x.invoice_number = o.invoice_number)),
d AS (SELECT payment_id, invoice_id, LEAST(got, owed - (upto - got)) AS amount FROM n WHERE owed > upto - got),
m AS (SELECT c.id::VARCHAR AS account, r.id, r.amount_received - COALESCE(d.amount, 0) AS amount,
    SUM(r.amount_received - COALESCE(d.amount, 0)) OVER (PARTITION BY c.id ORDER BY r.paid_date NULLS FIRST, r.id) AS upto
  FROM r LEFT JOIN d ON d.payment_id = r.id JOIN (SELECT customer_id, MIN(id) AS id FROM customers GROUP BY 1) c USING (customer_id)),
s AS (SELECT invoice_id, SUM(amount) AS amount FROM d GROUP BY 1),
b AS (SELECT o.customer_id AS account, o.id, o.balance_amount - COALESCE(s.amount, 0) AS amount,
    SUM(o.balance_amount - COALESCE(s.amount, 0)) OVER (PARTITION BY o.customer_id ORDER BY o.invoice_date NULLS FIRST, o.id) AS upto
  FROM o LEFT JOIN s ON s.invoice_id = o.id)
SELECT payment_id, invoice_id, amount::DECIMAL(12,2) AS amount FROM d
UNION ALL
SELECT m.id, b.id, (LEAST(m.upto, b.upto) - GREATEST(m.upto - m.amount, b.upto - b.amount))::DECIMAL(12,2)
FROM m JOIN b USING (account) WHERE LEAST(m.upto, b.upto) > GREATEST(m.upto - m.amount, b.upto - b.amount)
"""


def cash_forecast(payments: DataFrame, as_of: str = BILLING_AS_OF, weeks: int = 13) -> DataFrame:
    """Money that open payment requests are expected to bring in each week from ``as_of`` on.

    From past payments follows, for each age in weeks, the share of requests still open at that age that are
    paid then. Open requests are carried on through the coming weeks by these shares. Payments are first
    reduced to one row per age, so all later steps work on as many rows as there are weeks in the records.
    """
    known = payments.where(~F.col("status").eqNullSafe("Void") & (F.col("request_date") < day(as_of)) &
                           ~(F.col("status").eqNullSafe("Paid") & F.col("paid_date").isNull()))
    paid = F.col("status").eqNullSafe("Paid") & (F.col("paid_date") < day(as_of))
    age = F.floor(F.greatest(F.datediff(F.when(paid, F.col("paid_date")).otherwise(day(as_of)), "request_date"), F.lit(0)) / 7)
    owed = F.greatest(F.col("amount_due") - F.coalesce("amount_received", F.lit(0)), F.lit(0))
    ages = materialize(known.withColumn("_paid", F.coalesce(paid, F.lit(False))).groupBy(age.cast("int").alias("age")).agg(
        F.count_if("_paid").alias("ended"), F.count_if(~F.col("_paid")).alias("waiting"),
        F.coalesce(F.sum(F.when(~F.col("_paid"), owed)), F.lit(0)).cast("double").alias("owed")))
    # One row per week of the records, so a single window over all of them stays small.
    older = F.sum(F.col("ended") + F.col("waiting")).over(Window.orderBy(F.col("age").desc()))
    rates = ages.select(F.col("age").alias("_at"), "ended", (older - F.col("waiting")).alias("_exposed")).where("ended > 0").select(
        "_at", (F.col("ended") / F.col("_exposed")).alias("rate"))
    ahead = ages.where("waiting > 0").select("age", "owed", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    shares = (ahead.join(rates, F.col("age") + F.col("week") == F.col("_at"), "left").groupBy("age", "owed")
              .agg(F.sort_array(F.collect_list(F.struct("week", F.coalesce("rate", F.lit(0.0)).alias("rate")))).alias("r")))
    still = F.aggregate("r", F.struct(F.lit(1.0).alias("open"), F.array().cast("array<double>").alias("paid")), lambda s, x: F.struct(
        (s["open"] * (1 - x["rate"])).alias("open"), F.concat(s["paid"], F.array(s["open"] * x["rate"])).alias("paid")))
    expected = shares.select("owed", F.posexplode(still["paid"]).alias("week", "share")).groupBy("week").agg(
        F.sum(F.col("owed") * F.col("share")).alias("expected"))
    calendar = payments.sparkSession.range(weeks).select(F.col("id").cast("int").alias("week"))
    return calendar.join(expected, "week", "left").select(
        F.date_add(day(as_of), F.col("week") * 7).alias("week_start"), F.coalesce("expected", F.lit(0.0)).alias("expected"))


CASH_FORECAST_SQL = """
WITH k AS (SELECT *, COALESCE(status = 'Paid' AND paid_date < DATE '2026-07-01', false) AS paid FROM payments
  WHERE status IS DISTINCT FROM 'Void' AND request_date < DATE '2026-07-01' AND NOT (status IS NOT DISTINCT FROM 'Paid' AND paid_date IS NULL)),
p AS (SELECT paid, GREATEST((CASE WHEN paid THEN paid_date ELSE DATE '2026-07-01' END) - request_date, 0) // 7 AS age,
  GREATEST(amount_due - COALESCE(amount_received, 0), 0)::DOUBLE AS owed FROM k),
h AS (SELECT a.age, (SELECT COUNT(*) FROM p WHERE paid AND p.age = a.age)
    / (SELECT COUNT(*) FROM p WHERE p.age > a.age OR (paid AND p.age = a.age)) AS rate
  FROM (SELECT DISTINCT age FROM p WHERE paid) a),
w AS (SELECT range::INT AS j FROM range(13))
SELECT DATE '2026-07-01' + 7 * w.j AS week_start, COALESCE((
  SELECT SUM(o.owed * h.rate * COALESCE((SELECT PRODUCT(1 - g.rate) FROM h g WHERE g.age >= o.age AND g.age < o.age + w.j), 1))
  FROM (SELECT age, SUM(owed) AS owed FROM p WHERE NOT paid GROUP BY age) o JOIN h ON h.age = o.age + w.j), 0)::DOUBLE AS expected
FROM w
"""
