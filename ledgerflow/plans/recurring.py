"""Recurring billing profiles: the requests that change them, and the invoices they owe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import BILLING_AS_OF, MONEY_SUM, day, numbered, ts
from ledgerflow.operators.numbering import seed_numbers
from ledgerflow.operators.ranking import rank_within
from ledgerflow.plans.billing import line_totals
from ledgerflow.plans.ledger import Run


def _replaced(table: DataFrame, changes: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``table`` with the given columns taken from ``changes`` (keyed by ``profile_id``) where it has a row."""
    new = changes.select(F.col("profile_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in columns])
    joined = table.join(new, F.col("id") == F.col("_id"), "left")
    return joined.select(*[F.when(F.col("_id").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in table.columns])


def recurring_lifecycle(recurring_invoices: DataFrame) -> Run:
    """Profiles changed by their waiting stop, resume and generate requests, in order of issue.

    The last stop or resume request decides status and next date; every generated number is kept. Requests
    without an effect (a generate request without a number, an unknown action) are listed in the extra
    table ``ignored_requests``.
    """
    by_issue = lambda a, b: F.when(a["request_id"] < b["request_id"], -1).when(a["request_id"] > b["request_id"], 1).otherwise(0)
    moves = lambda r: r["action"].isin("stop", "resume")
    generates = lambda r: (r["action"] == "generate") & r["invoice_id"].isNotNull()
    last = lambda requests: F.try_element_at(requests, F.lit(-1))
    rows = (recurring_invoices.where(F.size("requests") > 0).withColumn("requests", F.array_sort("requests", by_issue))
            .withColumn("_moves", F.filter("requests", moves)).withColumn("_made", F.filter("requests", generates)))
    move, made = last(F.col("_moves")), last(F.col("_made"))
    stopped = move["action"] == "stop"
    result = rows.where((F.size("_moves") > 0) | (F.size("_made") > 0)).select(
        F.col("id").alias("profile_id"),
        F.when(stopped, "Stopped").when(~stopped, "Active").otherwise(F.col("status")).alias("status"),
        F.when(stopped, F.lit(None)).when(~stopped, move["next_invoice_date"]).otherwise(F.col("next_invoice_date")).alias("next_invoice_date"),
        F.coalesce(F.to_date(made["received_at"]), "last_invoice_date").alias("last_invoice_date"),
        F.concat("generated_invoices", F.transform("_made", lambda r: r["invoice_id"])).alias("generated_invoices"))
    ignored = rows.select(F.col("id").alias("profile_id"), F.inline(F.filter("requests", lambda r: ~F.coalesce(moves(r) | generates(r), F.lit(False)))))
    changed = _replaced(recurring_invoices, result, ("status", "next_invoice_date", "last_invoice_date", "generated_invoices"))
    cleared = changed.withColumn("requests", F.array().cast(recurring_invoices.schema["requests"].dataType))
    return Run(result=result, snapshots={"recurring_invoices": cleared},
               extras={"ignored_requests": ignored.select("profile_id", "request_id", "action")})


RECURRING_LIFECYCLE_SQL = """
WITH r AS (SELECT id, q.* FROM (SELECT id, unnest(requests) AS q FROM recurring_invoices)),
m AS (SELECT * FROM r WHERE action IN ('stop', 'resume') QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC) = 1),
g AS (SELECT id, list(invoice_id ORDER BY request_id) AS made, max_by(received_at, request_id)::DATE AS last_date
      FROM r WHERE action = 'generate' AND invoice_id IS NOT NULL GROUP BY id)
SELECT p.id AS profile_id, CASE m.action WHEN 'stop' THEN 'Stopped' WHEN 'resume' THEN 'Active' ELSE p.status END AS status,
  CASE m.action WHEN 'stop' THEN NULL WHEN 'resume' THEN m.next_invoice_date ELSE p.next_invoice_date END AS next_invoice_date,
  COALESCE(g.last_date, p.last_invoice_date) AS last_invoice_date,
  list_concat(p.generated_invoices, COALESCE(g.made, [])) AS generated_invoices
FROM recurring_invoices p LEFT JOIN m ON m.id = p.id LEFT JOIN g ON g.id = p.id WHERE m.id IS NOT NULL OR g.id IS NOT NULL
"""


def _period(first: Column, frequency: Column, k: Column) -> Column:
    """The date ``k`` periods after ``first``. Months count from ``first``, so one short month never moves later dates."""
    months = F.when(frequency == "Quarterly", 3).when(frequency == "Yearly", 12).otherwise(1)
    return F.when(frequency == "Weekly", F.date_add(first, (k * 7).cast("int"))).otherwise(F.add_months(first, (k * months).cast("int")))


def recurring_invoice_run(recurring_invoices: DataFrame, sales_invoices: DataFrame, as_of: str = BILLING_AS_OF) -> Run:
    """Sales invoices that active profiles owe up to ``as_of``, one for each period missed.

    Profiles move on past ``as_of``, so a second run over the returned tables adds nothing.
    """
    end = day(as_of)
    first, frequency = F.col("next_invoice_date"), F.col("frequency")
    due = recurring_invoices.where((F.col("status") == "Active") & (first <= end)).select(
        "*", F.sequence(F.lit(0), F.ceil(F.datediff(end, first) / F.when(frequency == "Weekly", 7).otherwise(28)).cast("int") + 1).alias("_k"))
    due = due.withColumn("_dates", F.transform("_k", lambda k: _period(first, frequency, k)))
    open_end = F.coalesce(F.col("no_end_date"), F.lit(False)) | F.col("end_date").isNull()
    owed = F.filter("_dates", lambda d: (d <= end) & (open_end | (d <= F.col("end_date"))))
    rows = due.select("*", F.explode(owed).alias("invoice_date"))
    # Dates repeat across profiles, so a day is cut further by profile id.
    bucket = F.datediff("invoice_date", day("1970-01-01")).cast("bigint") * 10**9 + F.floor(F.col("id") / 100_000)
    ranked = rank_within(rows, [], [F.col("invoice_date"), F.col("id")], bucket, "_rank")
    seed = seed_numbers(sales_invoices, "invoice_id", "INV-").select("_seed").scalar()
    top = sales_invoices.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    net = F.regexp_extract(F.col("payment_terms"), r"^Net (\d+)$", 1).try_cast("int")
    days = F.when(F.col("payment_terms").isNull(), 30).otherwise(F.coalesce(net, F.lit(0)))
    subtotal, tax = line_totals("line_items")
    made = ranked.select(
        F.col("id").alias("profile_id"), "invoice_date", F.date_add("invoice_date", days).alias("due_date"),
        numbered("INV-", seed + F.col("_rank"), 6).alias("invoice_id"), "customer_id", (subtotal + tax).cast(MONEY_SUM).alias("total_amount"),
        (top + F.col("_rank")).alias("_id"), "customer_name", "payment_terms", "line_items")
    result = made.select("profile_id", "invoice_date", "due_date", "invoice_id", "customer_id", "total_amount")
    values = {"id": F.col("_id"), "terms": F.col("payment_terms"), "notes": F.lit(""), "status": F.lit("Draft"), "paid_amount": F.lit(0),
              "balance_amount": F.col("total_amount")}
    new = made.select(*[values.get(f.name, F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in sales_invoices.schema.fields])
    numbers = result.groupBy("profile_id").agg(
        F.max("invoice_date").alias("last_invoice_date"),
        F.transform(F.sort_array(F.collect_list(F.struct("invoice_date", "invoice_id"))), lambda x: x["invoice_id"]).alias("_numbers"))
    moved = due.select(F.col("id").alias("profile_id"), F.element_at(F.filter("_dates", lambda d: d > end), 1).alias("next_invoice_date"), "generated_invoices")
    changes = moved.join(numbers, "profile_id").withColumn("generated_invoices", F.concat("generated_invoices", "_numbers"))
    return Run(result=result, snapshots={
        "sales_invoices": sales_invoices.unionByName(new),
        "recurring_invoices": _replaced(recurring_invoices, changes, ("next_invoice_date", "last_invoice_date", "generated_invoices"))})


RECURRING_INVOICE_RUN_SQL = """
WITH p AS (
  SELECT *, CASE frequency WHEN 'Weekly' THEN INTERVAL 7 DAY WHEN 'Quarterly' THEN INTERVAL 3 MONTH
    WHEN 'Yearly' THEN INTERVAL 12 MONTH ELSE INTERVAL 1 MONTH END AS step
  FROM recurring_invoices WHERE status = 'Active' AND next_invoice_date <= DATE '2026-07-01'),
d AS (
  SELECT p.*, (p.next_invoice_date + k * p.step)::DATE AS invoice_date FROM p, range(0, 400) AS t(k)
  WHERE (p.next_invoice_date + k * p.step)::DATE <= DATE '2026-07-01'),
o AS (SELECT *, row_number() OVER (ORDER BY invoice_date, id) AS n FROM d WHERE no_end_date OR end_date IS NULL OR invoice_date <= end_date),
seed AS (SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(arg_max_null(invoice_id, id), '^INV-(\\d+)', 1), '') AS BIGINT), 0) AS s FROM sales_invoices),
l AS (SELECT id, unnest(line_items) AS x FROM recurring_invoices),
a AS (SELECT id, COALESCE(NULLIF(x.qty, 0), 1)::DECIMAL(9,2) * COALESCE(x.rate, 0)::DECIMAL(12,2)
        * (100 - COALESCE(x.discount, 0))::DECIMAL(7,2) * 0.01 AS t, COALESCE(x.gst, 0) AS g FROM l),
v AS (SELECT id, round(SUM(t::DECIMAL(27,8)), 2) + round(SUM(t::DECIMAL(27,8) * g * 0.01), 2) AS total FROM a GROUP BY id)
SELECT o.id AS profile_id, o.invoice_date,
  (o.invoice_date + CASE WHEN payment_terms IS NULL THEN 30 WHEN regexp_matches(payment_terms, '^Net \\d+$')
    THEN regexp_extract(payment_terms, '\\d+')::INT ELSE 0 END)::DATE AS due_date,
  'INV-' || printf('%06d', s + n) AS invoice_id, o.customer_id, COALESCE(v.total, 0)::DECIMAL(22,2) AS total_amount
FROM o LEFT JOIN v ON v.id = o.id, seed
"""
