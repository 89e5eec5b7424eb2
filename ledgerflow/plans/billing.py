"""Billing runs: quote line pricing, GST split, bill-to blocks, print records and outboxes.

Line-level work runs on the nested arrays inside each row (``transform`` and ``aggregate``), so
pricing a quote or numbering its travellers never shuffles. Money stays decimal: percentages are
applied as multiplications by 0.01 and the scale of each step is fixed so that every intermediate
is exact; results are rounded half up to two places only at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY, blank_to
from ledgerflow.functions.formats import indian_grouping, rupees_in_words
from ledgerflow.plans.registers import EM_DASH, with_staff_name

CENT = Decimal("0.01")
HALF = Decimal("0.5")
EXACT_LINE = "decimal(27,8)"
EXACT_SUM = "decimal(38,12)"
PRICE = "decimal(22,2)"


def priced_line(x: Column) -> dict[str, Column]:
    """Exact figures of one quote line: qty 1 when NULL or 0, other missing values 0."""
    qty = F.coalesce(F.nullif(x["qty"], F.lit(0)), F.lit(1)).cast("decimal(9,2)")
    rate = F.coalesce(x["rate"], F.lit(0)).cast(MONEY)
    discount = F.coalesce(x["discount"], F.lit(0)).cast("decimal(5,2)")
    gst = F.coalesce(x["gst"], F.lit(0)).cast("decimal(5,2)")
    keep = (F.lit(100) - discount).cast("decimal(7,2)")
    taxable = (qty * rate * keep * F.lit(CENT)).cast(EXACT_LINE)
    tax = taxable * gst * F.lit(CENT)
    return {"qty": qty, "rate": rate, "taxable": taxable, "tax": tax, "line_total": taxable + tax}


def to_price(c: Column) -> Column:
    return F.round(c, 2).cast(PRICE)


def quote_lines(quotes: DataFrame) -> DataFrame:
    """One priced row per quote line, keyed by quote id and 0-based position."""
    lines = quotes.select(F.col("id").alias("quote_id"),
                          F.posexplode("line_items").alias("pos", "x"))
    p = priced_line(F.col("x"))
    return lines.select("quote_id", F.col("pos").cast("int").alias("pos"),
                        F.col("x.description").alias("description"), p["qty"].alias("qty"),
                        p["rate"].alias("rate"), to_price(p["taxable"]).alias("taxable"),
                        to_price(p["tax"]).alias("tax"), to_price(p["line_total"]).alias("line_total"))


QUOTE_LINES_SQL = """
WITH l AS (
  SELECT q.id AS quote_id, (u.pos - 1)::INT AS pos, u.x
  FROM quotes q, LATERAL (SELECT unnest(q.line_items) AS x, generate_subscripts(q.line_items, 1) AS pos) u),
p AS (
  SELECT quote_id, pos, x.description AS description,
    COALESCE(NULLIF(x.qty, 0), 1)::DECIMAL(9,2) AS qty, COALESCE(x.rate, 0)::DECIMAL(12,2) AS rate,
    (COALESCE(NULLIF(x.qty, 0), 1)::DECIMAL(9,2) * COALESCE(x.rate, 0)::DECIMAL(12,2)
      * (100 - COALESCE(x.discount, 0))::DECIMAL(7,2) * 0.01)::DECIMAL(27,8) AS taxable_x,
    COALESCE(x.gst, 0)::DECIMAL(5,2) AS gst
  FROM l)
SELECT quote_id, pos, description, qty, rate, round(taxable_x, 2)::DECIMAL(22,2) AS taxable,
  round(taxable_x * gst * 0.01, 2)::DECIMAL(22,2) AS tax,
  round(taxable_x + taxable_x * gst * 0.01, 2)::DECIMAL(22,2) AS line_total
FROM p
"""


def _sum_lines(items: Column, field: str) -> Column:
    zero = F.lit(0).cast(EXACT_SUM)
    return F.aggregate(items, zero, lambda acc, x: (acc + priced_line(x)[field]).cast(EXACT_SUM))


def line_totals(items: str) -> tuple[Column, Column]:
    """Taxable value and tax of an array of lines, each summed exactly and then rounded."""
    return to_price(_sum_lines(F.col(items), "taxable")), to_price(_sum_lines(F.col(items), "tax"))


def quote_totals(quotes: DataFrame) -> DataFrame:
    """Per quote, the sums of its lines' exact taxable value and tax beside the stored total."""
    return quotes.select(
        "id", F.col("quote_id").alias("quote_number"), F.size("line_items").cast("int").alias("lines"),
        to_price(_sum_lines(F.col("line_items"), "taxable")).alias("subtotal"),
        to_price(_sum_lines(F.col("line_items"), "tax")).alias("tax"), "total_amount")


QUOTE_TOTALS_SQL = """
WITH l AS (
  SELECT q.id, (COALESCE(NULLIF(x.qty, 0), 1)::DECIMAL(9,2) * COALESCE(x.rate, 0)::DECIMAL(12,2)
      * (100 - COALESCE(x.discount, 0))::DECIMAL(7,2) * 0.01)::DECIMAL(27,8) AS t,
    COALESCE(x.gst, 0)::DECIMAL(5,2) AS g
  FROM quotes q, LATERAL (SELECT unnest(q.line_items) AS x) u),
s AS (SELECT id, SUM(t) AS st, SUM(t * g * 0.01) AS sx FROM l GROUP BY id)
SELECT q.id, q.quote_id AS quote_number, len(q.line_items)::INT AS lines,
  round(COALESCE(s.st, 0), 2)::DECIMAL(22,2) AS subtotal, round(COALESCE(s.sx, 0), 2)::DECIMAL(22,2) AS tax,
  q.total_amount
FROM quotes q LEFT JOIN s ON s.id = q.id
"""


def _plain_decimal_text(c: Column) -> Column:
    """Decimal as text without trailing zeros: 18.00 -> '18', 12.50 -> '12.5'."""
    return F.regexp_replace(F.regexp_replace(c.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")


def tax_split_columns() -> dict[str, Column]:
    tax = F.coalesce(F.col("tax_amount"), F.lit(0).cast(MONEY))
    igst = F.col("tax_type").eqNullSafe(F.lit("IGST"))
    half = (tax * F.lit(HALF)).cast("decimal(13,3)")
    zero3 = F.lit(0).cast("decimal(13,3)")
    pct = F.coalesce(F.col("tax_percent"), F.lit(0).cast("decimal(5,2)"))
    half_rate = F.floor(pct * F.lit(HALF) + F.lit(HALF)).cast("bigint").cast("string")
    return {
        "igst": F.when(igst, tax.cast("decimal(13,3)")).otherwise(zero3),
        "cgst": F.when(igst, zero3).otherwise(half),
        "sgst": F.when(igst, zero3).otherwise(half),
        "rate_label": F.when(igst, F.coalesce(_plain_decimal_text(F.col("tax_percent")), F.lit("18")))
                       .otherwise(half_rate),
        "grand_total": F.coalesce("grand_total", "total_amount", F.lit(0).cast(MONEY)).cast(MONEY),
        "invoice_amount": F.when(F.size("pax") > 0, F.lit(None).cast("decimal(13,2)")).otherwise(
            (F.coalesce(F.col("subtotal"), F.lit(0).cast(MONEY)) - tax).cast("decimal(13,2)")),
    }


def invoice_tax(invoices: DataFrame) -> DataFrame:
    """IGST, or equal CGST and SGST halves, with the rate label, grand total and pre-tax amount."""
    cols = tax_split_columns()
    return invoices.select("id", *[c.alias(n) for n, c in cols.items()])


INVOICE_TAX_SQL = """
SELECT id,
  CASE WHEN tax_type = 'IGST' THEN COALESCE(tax_amount, 0) ELSE 0 END::DECIMAL(13,3) AS igst,
  CASE WHEN tax_type = 'IGST' THEN 0 ELSE COALESCE(tax_amount, 0) * 0.5 END::DECIMAL(13,3) AS cgst,
  CASE WHEN tax_type = 'IGST' THEN 0 ELSE COALESCE(tax_amount, 0) * 0.5 END::DECIMAL(13,3) AS sgst,
  CASE WHEN tax_type = 'IGST' THEN COALESCE(rtrim(rtrim(tax_percent::VARCHAR, '0'), '.'), '18')
       ELSE CAST(CAST(floor(COALESCE(tax_percent, 0) * 0.5 + 0.5) AS BIGINT) AS VARCHAR) END AS rate_label,
  COALESCE(grand_total, total_amount, 0)::DECIMAL(12,2) AS grand_total,
  CASE WHEN len(pax) > 0 THEN NULL ELSE (COALESCE(subtotal, 0) - COALESCE(tax_amount, 0)) END::DECIMAL(13,2) AS invoice_amount
FROM invoices
"""


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """Lines of multi-line invoices, each a service charge or (taxable exactly false) a pass-through."""
    rows = invoices.filter(F.size("items") >= 2).select(
        F.col("id").alias("invoice_id"), F.posexplode("items").alias("pos", "x"))
    return rows.select(
        "invoice_id", F.col("pos").cast("int").alias("pos"),
        F.when(F.col("x.taxable").eqNullSafe(F.lit(False)), F.lit("pass-through"))
         .otherwise(F.lit("service")).alias("kind"),
        blank_to(F.col("x.description"), "-").alias("description"),
        F.coalesce(F.col("x.amount"), F.lit(0).cast(MONEY)).alias("amount"))


INVOICE_LINES_SQL = """
SELECT i.id AS invoice_id, (u.pos - 1)::INT AS pos,
  CASE WHEN u.x.taxable IS NOT DISTINCT FROM false THEN 'pass-through' ELSE 'service' END AS kind,
  CASE WHEN u.x.description IS NULL OR u.x.description = '' THEN '-' ELSE u.x.description END AS description,
  COALESCE(u.x.amount, 0)::DECIMAL(12,2) AS amount
FROM invoices i, LATERAL (SELECT unnest(i.items) AS x, generate_subscripts(i.items, 1) AS pos) u
WHERE len(i.items) >= 2
"""


def bill_to_block(customers: DataFrame) -> DataFrame:
    """Customer fields for a bill-to block, keyed by the customer's id as text."""
    street = F.col("address")
    has_street = street.isNotNull() & (street != "")
    one_line = F.concat_ws(", ", street, F.nullif(F.col("city"), F.lit("")),
                           F.nullif(F.col("state"), F.lit("")))
    return customers.select(
        F.col("id").cast("string").alias("_bill_key"), F.col("customer_id").alias("customer_code"),
        "phone", F.nullif(F.col("gstin"), F.lit("")).alias("gstin"),
        F.when(has_street, one_line).alias("address"))


def invoice_bill_to(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Each invoice with its customer's code, phone, GSTIN and one-line address."""
    block = bill_to_block(customers)
    inv = invoices.select("id", "customer_id")
    return (inv.join(block, inv["customer_id"] == block["_bill_key"], "left")
            .select("id", "customer_code", "phone", "gstin", "address",
                    F.lit("India").alias("country")))


INVOICE_BILL_TO_SQL = """
SELECT i.id, c.customer_id AS customer_code, c.phone, NULLIF(c.gstin, '') AS gstin,
  CASE WHEN c.address IS NULL OR c.address = '' THEN NULL
       ELSE concat_ws(', ', c.address, NULLIF(c.city, ''), NULLIF(c.state, '')) END AS address,
  'India' AS country
FROM invoices i LEFT JOIN customers c ON CAST(c.id AS VARCHAR) = i.customer_id
"""


def _dmy(c: str) -> Column:
    return F.coalesce(F.date_format(F.col(c), "dd-MM-yyyy"), F.lit("-"))


def invoice_document_records(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Everything a client invoice prints, one record per Approved invoice.

    Bill-to, tax split, numbered travellers, formatted dates and amounts and the total in words.
    Paid, balance and due date are shown only when something was paid.
    """
    approved = invoices.filter(F.col("status") == "Approved")
    tax = tax_split_columns()
    paid = F.col("paid_amount") > 0
    base = approved.select(
        "id", "invoice_number", "customer_id",
        _dmy("invoice_date").alias("invoice_date_text"),
        F.transform("pax", lambda p, i: F.concat((i + 1).cast("string"), F.lit(". "),
                                                 F.coalesce(p["name"], F.lit("-")))).alias("travellers"),
        indian_grouping(tax["grand_total"]).alias("grand_total_text"),
        rupees_in_words(tax["grand_total"]).alias("grand_total_words"),
        F.when(paid, indian_grouping(F.col("paid_amount"))).alias("paid_text"),
        F.when(paid, indian_grouping(F.coalesce(F.col("balance_amount"), F.lit(0).cast(MONEY))))
         .alias("balance_text"),
        F.when(paid, _dmy("due_date")).alias("due_date_text"),
        *[c.alias(n) for n, c in tax.items()])
    block = bill_to_block(customers)
    return (base.join(block, base["customer_id"] == block["_bill_key"], "left")
            .drop("_bill_key").withColumn("country", F.lit("India")))


DOCUMENT_COLUMNS = ("id", "invoice_number", "invoice_date_text", "travellers", "grand_total_text",
                    "grand_total_words", "paid_text", "balance_text", "due_date_text")


def invoice_documents(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    return invoice_document_records(invoices, customers).select(*DOCUMENT_COLUMNS)


def approval_notices(invoices: DataFrame, users: DataFrame) -> DataFrame:
    """One approval-request notice per Pending invoice, ready for the outbox."""
    pending = invoices.filter(F.col("status") == "Pending").select(
        "id", "invoice_number", "customer_name", "created_by", "due_date", "pax",
        F.coalesce("grand_total", "total_amount", F.lit(0).cast(MONEY)).alias("_total"))
    named = with_staff_name(pending, users, out="consultant", missing=EM_DASH)
    return named.select(
        F.col("id").alias("invoice_id"),
        F.concat(F.lit("Approval required: invoice "), F.col("invoice_number")).alias("subject"),
        F.col("customer_name").alias("client"), "consultant",
        indian_grouping(F.col("_total")).alias("total_text"),
        F.coalesce(F.date_format("due_date", "dd MMM yyyy"), F.lit("-")).alias("due_date_text"),
        F.array_join(F.transform("pax", lambda p: p["name"]), ", ").alias("travellers"))


def matched_customer(rows: DataFrame, customers: DataFrame, key: str) -> DataFrame:
    """Add ``_cust``: the customer whose code equals ``key``, else whose id as text does.

    When several customers share a code the lowest id wins. Both lookups are equi-joins against a
    one-row-per-key table, so no row fans out and no OR-join nested loop is planned.
    """
    cust = F.struct(F.col("id").alias("id"), F.col("email").alias("email"), F.col("name").alias("name"))
    by_code = customers.groupBy(F.col("customer_id").alias("_code")).agg(F.min(cust).alias("_by_code"))
    by_id = customers.select(F.col("id").cast("string").alias("_idtext"), cust.alias("_by_id"))
    j = (rows.join(by_code, rows[key] == by_code["_code"], "left")
         .join(by_id, rows[key] == by_id["_idtext"], "left"))
    return j.withColumn("_cust", F.coalesce("_by_code", "_by_id")).drop("_code", "_by_code", "_idtext", "_by_id")


def quote_recipients(quotes: DataFrame, customers: DataFrame) -> DataFrame:
    """Sent quotes matched to a customer that has an email."""
    sent = quotes.filter(F.col("status") == "Sent").select("id", "quote_id", "customer_id", "customer_name")
    j = matched_customer(sent, customers, "customer_id")
    email = F.col("_cust.email")
    return (j.filter(F.col("_cust").isNotNull() & email.isNotNull() & (email != ""))
            .select("id", F.col("quote_id").alias("quote_number"),
                    F.col("_cust.id").alias("customer_id"), email.alias("email"),
                    F.coalesce(F.nullif(F.col("customer_name"), F.lit("")), F.col("_cust.name")).alias("name")))


QUOTE_RECIPIENTS_SQL = """
WITH bc AS (SELECT customer_id AS code, MIN(id) AS cid FROM customers GROUP BY 1),
m AS (SELECT q.id, q.quote_id, q.customer_name, COALESCE(bc.cid, ci.id) AS cid
      FROM quotes q LEFT JOIN bc ON bc.code = q.customer_id
      LEFT JOIN customers ci ON CAST(ci.id AS VARCHAR) = q.customer_id
      WHERE q.status = 'Sent')
SELECT m.id, m.quote_id AS quote_number, c.id AS customer_id, c.email,
  COALESCE(NULLIF(m.customer_name, ''), c.name) AS name
FROM m JOIN customers c ON c.id = m.cid
WHERE c.email IS NOT NULL AND c.email <> ''
"""


def quote_notices(quotes: DataFrame, customers: DataFrame) -> DataFrame:
    """One quote mail per Sent quote with a recipient: priced lines in order and the totals."""
    recipients = quote_recipients(quotes, customers).select("id", "email", "name")
    q = quotes.select(
        "id", F.col("quote_id").alias("quote_number"), _dmy("quote_date").alias("quote_date"),
        _dmy("expiry_date").alias("expiry_date"), blank_to("salesperson", "-").alias("salesperson"),
        F.transform("line_items", lambda x: F.struct(
            x["description"].alias("description"), priced_line(x)["qty"].alias("qty"),
            priced_line(x)["rate"].alias("rate"), to_price(priced_line(x)["taxable"]).alias("taxable"),
            to_price(priced_line(x)["tax"]).alias("tax"),
            to_price(priced_line(x)["line_total"]).alias("line_total"))).alias("lines"),
        to_price(_sum_lines(F.col("line_items"), "taxable")).alias("subtotal"),
        to_price(_sum_lines(F.col("line_items"), "tax")).alias("tax"), "total_amount")
    return recipients.join(q, "id", "inner").select(
        "id", "email", "name", "quote_number", "quote_date", "expiry_date", "salesperson", "lines",
        "subtotal", "tax", "total_amount")
