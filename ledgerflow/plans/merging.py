"""Customer records that describe the same customer, merged into the oldest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import sum0
from ledgerflow.operators.groups import linked_groups
from ledgerflow.plans.ledger import Run
from ledgerflow.session import materialize


def same_customer(customers: DataFrame) -> DataFrame:
    """``node, root`` for each record that shares an email, phone or GSTIN with an older one, directly or not."""
    bare = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    phone = F.right(F.regexp_replace("phone", "[^0-9]", ""), F.lit(10))
    contact = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    contacts = customers.select("id", F.inline(F.array(
        contact("email", F.lower(bare("email"))), contact("phone", phone), contact("gstin", F.upper(bare("gstin")))))).where("value != ''")
    oldest = contacts.groupBy("kind", "value").agg(F.min("id").alias("b"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return linked_groups(contacts.join(oldest, ["kind", "value"]).select(F.col("id").alias("a"), "b"))


def _renamed(documents: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Documents whose ``column`` holds an ``old`` name get the ``new`` one; a name is ``old`` once at most."""
    named = documents.join(names.select(F.col("old").alias("_old"), F.col("new").alias("_new")), F.col(column) == F.col("_old"), "left")
    return named.select(*[F.coalesce("_new", c).alias(c) if c == column else F.col(c) for c in documents.columns])


def _renamed_projects(projects: DataFrame, ids: DataFrame) -> DataFrame:
    """Projects, and the time logs in them, that name the kept customers."""
    logged = (projects.select("id", F.explode("time_logs.customer_id").alias("old")).distinct().join(ids, "old").groupBy(F.col("id").alias("_project"))
              .agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("_names")))
    renamed = _renamed(projects, "customer_id", ids).join(logged, F.col("id") == F.col("_project"), "left")
    logs = F.transform("time_logs", lambda x: x.withField("customer_id", F.coalesce(F.try_element_at("_names", x["customer_id"]), x["customer_id"])))
    return renamed.select(*[F.when(F.col("_names").isNull(), F.col(c)).otherwise(logs).alias(c) if c == "time_logs" else F.col(c)
                            for c in projects.columns])


def customer_merge_run(customers: DataFrame, invoices: DataFrame, payments: DataFrame, quotes: DataFrame, projects: DataFrame) -> Run:
    """One row per customer that stays, with the records merged into it, their totals and their documents.

    The next ``customers`` are those that stay, with the stored totals of all their records and the latest
    transaction. Invoices, payments, quotes and projects then name the customer that stays, in the form in which
    they named the merged one; names printed on documents are left as they are.
    """
    groups = materialize(same_customer(customers))
    billed = invoices.groupBy(F.col("customer_id").alias("_text")).agg(F.count("*").alias("_invoices"))
    paid = payments.groupBy("customer_id").agg(F.count("*").alias("_payments"))
    codes = customers.groupBy("customer_id").agg(F.min("id").alias("_holder"))
    paid = codes.join(paid, "customer_id").groupBy("_holder").agg(F.sum("_payments").alias("_payments"))
    member = customers.join(groups, F.col("id") == F.col("node"), "left").withColumn("_kept", F.coalesce("root", "id"))
    counted = (member.join(billed, F.col("id").cast("string") == F.col("_text"), "left").join(paid, F.col("id") == F.col("_holder"), "left"))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    result = counted.groupBy(F.col("_kept").alias("id")).agg(
        F.sort_array(F.collect_list("node")).alias("merged_ids"), sum0("outstanding").alias("outstanding"),
        sum0("total_payments").alias("total_payments"), count("_invoices").alias("invoices"), count("_payments").alias("payments"))

    totals = member.groupBy("_kept").agg(F.count("node").alias("_merged"), sum0("outstanding").alias("_outstanding"),
                                         sum0("total_payments").alias("_total_payments"), F.max("last_transaction").alias("_last_transaction"))
    totals = totals.where("_merged > 0")
    taken = lambda c: F.when(F.col("_merged").isNull(), F.col(c)).otherwise(F.col(f"_{c}")).cast(customers.schema[c].dataType).alias(c)
    kept = customers.join(groups, F.col("id") == F.col("node"), "left_anti").join(totals, F.col("id") == F.col("_kept"), "left").select(
        *[taken(c) if c in ("outstanding", "total_payments", "last_transaction") else F.col(c) for c in customers.columns])

    ids = groups.select(F.col("node").alias("old"), F.col("root").alias("new"))
    texts = ids.select(F.col("old").cast("string"), F.col("new").cast("string"))
    code = customers.select(F.col("id").alias("_id"), F.col("customer_id").alias("new"))
    renamed_codes = codes.join(groups, F.col("_holder") == F.col("node")).join(code, F.col("root") == F.col("_id")).select(
        F.col("customer_id").alias("old"), "new")
    # Quotes name a customer by code or, if there is no such code, by id.
    either = renamed_codes.unionByName(texts.join(codes, F.col("old") == F.col("customer_id"), "left_anti"))
    return Run(result=result, snapshots={
        "customers": kept, "invoices": _renamed(invoices, "customer_id", texts), "payments": _renamed(payments, "customer_id", renamed_codes),
        "quotes": _renamed(quotes, "customer_id", either), "projects": _renamed_projects(projects, ids)})


CUSTOMER_MERGE_RUN_SQL = r"""
WITH RECURSIVE k AS (
  SELECT id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS v FROM customers
  UNION ALL SELECT id, 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM customers
  UNION ALL SELECT id, 'g' || upper(regexp_replace(gstin, '^\s+|\s+$', '', 'g')) FROM customers),
l AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.v = b.v AND length(a.v) > 1 AND a.id <> b.id),
reach AS (SELECT id, id AS root FROM customers UNION SELECT l.b, reach.root FROM reach JOIN l ON l.a = reach.id WHERE reach.root < l.b),
g AS (SELECT id, MIN(root) AS root FROM reach GROUP BY id),
p AS (SELECT h.id, COUNT(*) AS n FROM payments p JOIN (SELECT customer_id, MIN(id) AS id FROM customers GROUP BY 1) h USING (customer_id) GROUP BY 1),
i AS (SELECT customer_id, COUNT(*) AS n FROM invoices GROUP BY 1)
SELECT g.root AS id, COALESCE(list(c.id ORDER BY c.id) FILTER (WHERE c.id <> g.root), []) AS merged_ids,
  SUM(COALESCE(c.outstanding, 0))::DECIMAL(22,2) AS outstanding, SUM(COALESCE(c.total_payments, 0))::DECIMAL(22,2) AS total_payments,
  COALESCE(SUM(i.n), 0)::BIGINT AS invoices, COALESCE(SUM(p.n), 0)::BIGINT AS payments
FROM customers c JOIN g ON g.id = c.id LEFT JOIN i ON i.customer_id = c.id::VARCHAR LEFT JOIN p ON p.id = c.id GROUP BY 1
"""
