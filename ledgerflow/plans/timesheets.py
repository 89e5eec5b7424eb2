"""Projects and the hours logged on them.

Each project holds its time logs as an array, so totals per project are computed on the project's own row
and only lists of single logs unnest them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import BILLING_AS_OF, MONEY_SUM, numbered, ts
from ledgerflow.operators.numbering import seed_numbers
from ledgerflow.operators.ranking import id_bucket, rank_within
from ledgerflow.plans.ledger import Run


def _sum(logs: Column, value) -> Column:
    """Exact sum over an array of logs; NULL values and a NULL array add nothing."""
    start = F.lit(0).cast("decimal(38,4)")
    add = lambda total, log: (total + F.coalesce(value(log).cast("decimal(38,4)"), start)).cast("decimal(38,4)")
    return F.coalesce(F.aggregate(logs, start, add), start)


def _hours(log: Column) -> Column:
    return log["hours"]


def _billable(value):
    return lambda log: F.when(log["billable"], value(log))


def _money(log: Column) -> Column:
    return log["hours"] * log["hourly_rate"]


def _names(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("_customer"), F.col("name").alias("customer_name"))


def project_list(projects: DataFrame, customers: DataFrame) -> DataFrame:
    """Projects with their customer's name, the hours logged and the billable amount, newest first."""
    rows = projects.select(
        "id", "name", "status", "budget", "created_at", "customer_id",
        _sum(F.col("time_logs"), _hours).cast("decimal(22,2)").alias("hours"),
        F.round(_sum(F.col("time_logs"), _billable(_money)), 2).cast("decimal(22,2)").alias("billable_amount"))
    return (rows.join(_names(customers), F.col("customer_id") == F.col("_customer"), "left")
            .orderBy(F.desc("created_at"), F.desc("id"))
            .select("id", "name", "customer_name", "status", "budget", "hours", "billable_amount"))


PROJECT_LIST_SQL = """
SELECT p.id, p.name, c.name AS customer_name, p.status, p.budget,
  COALESCE((SELECT SUM(l.hours) FROM (SELECT unnest(p.time_logs) AS l)), 0)::DECIMAL(22,2) AS hours,
  COALESCE((SELECT ROUND(SUM((l.hours * l.hourly_rate)::DECIMAL(38,4)) FILTER (WHERE l.billable), 2)
            FROM (SELECT unnest(p.time_logs) AS l)), 0)::DECIMAL(22,2) AS billable_amount
FROM projects p LEFT JOIN customers c ON c.id = p.customer_id
ORDER BY p.created_at DESC, p.id DESC
"""


def time_log_list(projects: DataFrame, customers: DataFrame) -> DataFrame:
    """Every time log with its project's name and its own customer's name, latest log date first."""
    logs = projects.select(F.col("name").alias("project_name"), F.inline("time_logs"))
    return (logs.join(_names(customers), F.col("customer_id") == F.col("_customer"), "left")
            .orderBy(F.desc_nulls_first("log_date"), F.desc("id"))
            .select("id", "log_no", "log_date", "project_name", "customer_name", "task", "hours", "billable",
                    "hourly_rate", "invoiced"))


TIME_LOG_LIST_SQL = """
SELECT l.id, l.log_no, l.log_date, l.project_name, c.name AS customer_name, l.task, l.hours, l.billable,
  l.hourly_rate, l.invoiced
FROM (SELECT name AS project_name, unnest(time_logs, recursive := true) FROM projects) l
LEFT JOIN customers c ON c.id = l.customer_id
ORDER BY l.log_date DESC NULLS FIRST, l.id DESC
"""


def time_stats(projects: DataFrame) -> DataFrame:
    """One row of totals over all time logs, and the number of active projects."""
    logs = F.col("time_logs")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,4)"))
    invoiced = F.size(F.filter(F.coalesce(logs, F.array()), lambda log: F.coalesce(log["invoiced"], F.lit(False))))
    return projects.agg(
        total(_sum(logs, _hours)).cast("decimal(22,2)").alias("total_hours"),
        total(_sum(logs, _billable(_hours))).cast("decimal(22,2)").alias("billable_hours"),
        F.round(total(_sum(logs, _billable(_money))), 2).cast("decimal(22,2)").alias("billable_amount"),
        F.coalesce(F.sum(invoiced), F.lit(0)).cast("bigint").alias("invoiced_count"),
        F.count_if(F.col("status") == "Active").alias("active_projects"))


TIME_STATS_SQL = """
WITH l AS (SELECT unnest(time_logs, recursive := true) FROM projects)
SELECT COALESCE(SUM(hours), 0)::DECIMAL(22,2) AS total_hours,
  COALESCE(SUM(hours) FILTER (WHERE billable), 0)::DECIMAL(22,2) AS billable_hours,
  COALESCE(ROUND(SUM((hours * hourly_rate)::DECIMAL(38,4)) FILTER (WHERE billable), 2), 0)::DECIMAL(22,2) AS billable_amount,
  COUNT(*) FILTER (WHERE invoiced) AS invoiced_count,
  (SELECT COUNT(*) FROM projects WHERE status = 'Active') AS active_projects
FROM l
"""


def _bills(projects: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per time log to be billed, with the id and number of its invoice and its exact amount."""
    logs = projects.select(F.col("id").alias("project_id"), F.explode("time_logs").alias("log"))
    due = logs.where(F.col("log.billable") & ~F.coalesce("log.invoiced", F.lit(False))).select(
        F.col("log.id").alias("log_id"), "project_id", F.col("log.customer_id").alias("_customer"), "log")
    known = customers.select(F.col("id").alias("_customer"), "name", "email")
    ranked = rank_within(due.join(known, "_customer"), [], [F.col("log_id")], id_bucket("log_id"), "_rank")
    seed = seed_numbers(invoices, "invoice_number", "INV").select("_seed").scalar()
    top = invoices.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    amount = F.coalesce(F.col("log.hours") * F.col("log.hourly_rate"), F.lit(0).cast("decimal(22,4)"))
    return ranked.select("*", (top + F.col("_rank")).alias("invoice_id"), numbered("INV", seed + F.col("_rank"), 3).alias("invoice_number"),
                         amount.alias("amount"))


def _percent(share: int) -> Column:
    """That many percent of the exact amount, rounded half up to cents."""
    return F.round(F.col("amount") * F.lit(Decimal(share) / 100).cast("decimal(3,2)"), 2).cast(MONEY_SUM)


def time_log_billing(projects: DataFrame, customers: DataFrame, invoices: DataFrame, as_of: str = BILLING_AS_OF) -> Run:
    """Bills every billable log that has no invoice yet and whose customer exists, each on its own.

    The invoices are Pending and dated by nobody yet; the logs are marked as invoiced with their invoice's
    id, so that the next run over the returned tables bills nothing.
    """
    bills = _bills(projects, customers, invoices)
    result = bills.select("log_id", "invoice_number", F.col("_customer").cast("string").alias("customer_id"),
                          F.col("log.task").alias("description"), _percent(100).alias("subtotal"), _percent(9).alias("cgst"),
                          _percent(9).alias("sgst"), _percent(118).alias("total_amount"))
    line = F.struct(F.lit("Time Tracking").alias("service"), F.col("log.task").alias("description"), F.lit(1).alias("qty"),
                    F.col("amount").alias("rate"), F.col("amount").alias("amount"), F.lit(None).alias("taxable"))
    values = {
        "id": F.col("invoice_id"), "invoice_number": F.col("invoice_number"), "customer_id": F.col("_customer"),
        "customer_name": F.col("name"), "customer_email": F.col("email"), "items": F.array(line), "pax": F.array(),
        "subtotal": _percent(100), "tax_percent": F.lit(18), "tax_type": F.lit("CGST+SGST"), "tax_amount": _percent(9) * 2,
        "total_amount": _percent(118), "notes": F.concat_ws(" ", F.lit("Time log:"), "log.log_no"), "status": F.lit("Pending"),
        "created_at": ts(as_of), "updated_at": ts(as_of)}
    new = bills.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in invoices.schema.fields])
    # The numbers of one project's invoices fit on its row, as its logs do.
    billed = bills.groupBy(F.col("project_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("log_id", "invoice_id"))).alias("_billed"))
    mark = lambda log: F.when(F.col("_billed")[log["id"]].isNull(), log).otherwise(
        log.withField("invoiced", F.lit(True)).withField("invoice_id", F.col("_billed")[log["id"]]))
    logs = F.when(F.col("_billed").isNull(), F.col("time_logs")).otherwise(F.transform("time_logs", mark))
    return Run(result=result, snapshots={
        "invoices": invoices.unionByName(new),
        "projects": projects.join(billed, "id", "left").withColumn("time_logs", logs).select(*projects.columns)})


TIME_LOG_BILLING_SQL = """
WITH l AS (SELECT unnest(time_logs) AS l FROM projects),
seed AS (SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(arg_max_null(invoice_number, id), '^INV(\\d+)', 1), '') AS BIGINT), 0) AS n FROM invoices),
b AS (SELECT l.id, l.task, l.customer_id, COALESCE(l.hours * l.hourly_rate, 0) AS amount, row_number() OVER (ORDER BY l.id) AS k
      FROM l WHERE l.billable AND l.invoiced IS DISTINCT FROM true AND l.customer_id IN (SELECT id FROM customers))
SELECT id AS log_id, 'INV' || printf('%03d', n + k) AS invoice_number, customer_id::VARCHAR AS customer_id, task AS description,
  round(amount, 2)::DECIMAL(22,2) AS subtotal, round(amount * 0.09, 2)::DECIMAL(22,2) AS cgst,
  round(amount * 0.09, 2)::DECIMAL(22,2) AS sgst, round(amount * 1.18, 2)::DECIMAL(22,2) AS total_amount
FROM b, seed
"""
