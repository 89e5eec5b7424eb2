"""Service catalogue: item search, catalogue statistics and the tax-inclusive price list.

Items are ``item_id, service_name, category, country, price decimal(12,2), gst decimal(5,2), status,
created_at``. Searches are literal and case-insensitive; 'All' switches a facet off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import sum0
from ledgerflow.operators.paging import paginate
from ledgerflow.plans.dashboard import most_sold_service
from ledgerflow.plans.registers import facet, keyword_match

ITEM_SCHEMA = ("id bigint, item_id string, service_name string, category string, country string, "
               "price decimal(12,2), gst decimal(5,2), status string, created_at timestamp_ntz")


def item_search(items: DataFrame, search: str | None = None, status: str | None = None,
                category: str | None = None, page: int = 1, limit: int = 25) -> DataFrame:
    """One page of catalogue items matching a keyword in name, category or country, newest first."""
    rows = items
    for cond in (keyword_match(search, ("service_name", "category", "country")), facet("status", status),
                 facet("category", category)):
        if cond is not None:
            rows = rows.filter(cond)
    rows = rows.select("id", "item_id", "service_name", "category", "country", "price", "gst", "status",
                       "created_at")
    return paginate(rows, [F.desc("created_at"), F.desc("id")], page, limit, overall_pos=True).drop("created_at")


def item_stats(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row: items, Active items, the Approved invoice total and the most sold service."""
    counts = items.agg(F.count(F.lit(1)).alias("total_items"),
                       F.count_if(F.col("status") == "Active").alias("active_items"))
    approved = invoices.agg(sum0(F.when(F.col("status") == "Approved", F.col("total_amount"))))
    best = most_sold_service(invoices).select(F.struct("most_sold", "count")).scalar()
    return counts.select("total_items", "active_items", approved.scalar().alias("total_amount"),
                         best["most_sold"].alias("most_sold"), best["count"].alias("count"))


def price_list(items: DataFrame) -> DataFrame:
    """Per item: GST rounded to a whole rupee (halves up), the price with tax and a whole-rupee label."""
    tax = F.floor(F.col("price") * F.col("gst") * F.lit(Decimal("0.01")) + F.lit(Decimal("0.5")))
    with_tax = (F.col("price") + tax).cast("decimal(13,2)")
    whole = F.floor(with_tax + F.lit(Decimal("0.5"))).cast("bigint")
    label = F.concat(F.lit("₹"), F.regexp_replace(whole.cast("string"), r"(\d)(?=(\d\d)*\d{3}$)", "$1,"))
    return items.select("id", "item_id", "service_name", "price", "gst", tax.cast("bigint").alias("tax"),
                        with_tax.alias("price_with_tax"), label.alias("label"))

