"""Declared schemas of the domain tables and typed scans over them.

Schemas are declared, never inferred: a scan reads exactly these columns and types, so an older or
newer extract cannot silently change a job's types. ``conform`` upgrades an extract that lacks some
columns by adding them with their defaults.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INVOICE_LINE = ("struct<service:string,description:string,qty:decimal(9,2),rate:decimal(12,2),"
                "amount:decimal(12,2),taxable:boolean>")
QUOTE_LINE = ("struct<description:string,qty:decimal(9,2),rate:decimal(12,2),discount:decimal(5,2),"
              "gst:decimal(5,2)>")
REMINDER = "struct<stage:string,date:date,method:string,note:string>"

SCHEMAS: dict[str, str] = {
    "departments": "id bigint, name string, created_at timestamp_ntz",
    "users": (
        "id bigint, name string, email string, role string, department string, location string, "
        "employee_id string, salary decimal(12,2), paid_leaves int, date_of_joining string, "
        "status string, permissions string, created_at timestamp_ntz"
    ),
    "department_staff": (
        "id bigint, department_id bigint, staff_id bigint, last_assigned_at timestamp_ntz, "
        "is_online boolean"
    ),
    "agent_red_flags": (
        "id bigint, staff_id bigint, lead_id bigint, flag_date date, created_at timestamp_ntz"
    ),
    "customers": (
        "id bigint, customer_id string, name string, email string, phone string, company string, "
        "service_type string, type string, status string, address string, city string, state string, "
        "pincode string, gstin string, notes string, created_by bigint, outstanding decimal(12,2), "
        "total_payments decimal(12,2), last_transaction date, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "invoices": (
        "id bigint, invoice_number string, customer_id string, customer_name string, "
        f"customer_email string, items array<{INVOICE_LINE}>, "
        "pax array<struct<name:string>>, invoice_type string, currency string, invoice_date date, "
        "due_date date, payment_mode string, reference_no string, subtotal decimal(12,2), "
        "tax_percent decimal(5,2), tax_type string, tax_amount decimal(12,2), "
        "total_amount decimal(12,2), discount decimal(12,2), grand_total decimal(12,2), "
        "paid_amount decimal(12,2), balance_amount decimal(12,2), service_type string, "
        "state_by string, notes string, status string, created_by bigint, screenshot_base64 string, "
        "original_invoice_id bigint, approved_at timestamp_ntz, rejected_at timestamp_ntz, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "payments": (
        "id bigint, payment_no string, invoice_id string, customer_id string, customer_name string, "
        "email string, request_date date, due_date date, amount_due decimal(12,2), "
        "amount_received decimal(12,2), payment_method string, txn_ref string, paid_date date, "
        f"status string, notes string, reminder_log array<{REMINDER}>, "
        "created_by bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "sales_invoices": (
        "id bigint, invoice_id string, customer_id string, customer_name string, invoice_date date, "
        f"due_date date, terms string, line_items array<{QUOTE_LINE}>, "
        "notes string, status string, total_amount decimal(12,2), paid_amount decimal(12,2), "
        "balance_amount decimal(12,2)"
    ),
    "quotes": (
        "id bigint, quote_id string, customer_id string, customer_name string, customer_email string, "
        "salesperson string, quote_date date, expiry_date date, subtotal decimal(12,2), "
        "gst decimal(12,2), total_amount decimal(12,2), status string, notes string, "
        f"created_by bigint, line_items array<{QUOTE_LINE}>"
    ),
    "leads": (
        "id bigint, lead_name string, contact_number string, alternate_contact_number string, "
        "email string, gender string, source string, education_qualification string, "
        "work_experience string, work_description string, interested_countries array<string>, "
        "service_type string, branch string, last_remark string, status string, created_by bigint, "
        "assigned_to bigint, assigned_by bigint, department_id bigint, assigned_at timestamp_ntz, "
        "sla_deadline timestamp_ntz, red_flag_triggered boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "lead_notes": (
        "id bigint, lead_id bigint, remark string, add_to_reminder boolean, reminder_date date, "
        "reminder_time string, commented_by bigint, dismissed boolean, created_at timestamp_ntz"
    ),
    "lead_assignment_history": (
        "id bigint, lead_id bigint, branch string, assigned_to bigint, assigned_by bigint, "
        "assigned_date timestamp_ntz, reason string, notified boolean, "
        "receipts array<struct<request_id:bigint,received_at:timestamp_ntz,actor_id:bigint>>"
    ),
    "expenses": (
        "id bigint, expense_no string, date date, category string, customer string, amount decimal(12,2), "
        "billable boolean, status string, notes string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "requests array<struct<request_id:bigint,received_at:timestamp_ntz,action:string,date:date,category:string,"
        "customer:string,amount:decimal(12,2),billable:boolean,notes:string>>"
    ),
    "recurring_invoices": (
        "id bigint, profile_no string, profile_name string, customer_id string, customer_name string, frequency string, "
        "payment_terms string, start_date date, end_date date, no_end_date boolean, last_invoice_date date, "
        f"next_invoice_date date, status string, notes string, line_items array<{QUOTE_LINE}>, "
        "generated_invoices array<string>, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "requests array<struct<request_id:bigint,received_at:timestamp_ntz,action:string,next_invoice_date:date,invoice_id:string>>"
    ),
    "projects": (
        "id bigint, name string, customer_id bigint, status string, budget decimal(12,2), created_at timestamp_ntz, "
        "time_logs array<struct<id:bigint,log_no:string,customer_id:bigint,log_date:date,task:string,"
        "hours:decimal(9,2),billable:boolean,notes:string,hourly_rate:decimal(12,2),invoiced:boolean,invoice_id:bigint>>"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp_ntz, route string, actor_id bigint, body string"
    ),
}

# Values a column takes when an older extract lacks it; every other missing column is NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "lead_assignment_history": {"reason": "manual", "notified": False},
    "lead_notes": {"dismissed": False, "add_to_reminder": False},
    "leads": {"red_flag_triggered": False, "status": "New"},
    "invoices": {"status": "Pending"},
    "payments": {"status": "Initial Request"},
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed Parquet scan of one domain table stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bring an extract to the declared schema: add absent columns with their defaults, cast the rest."""
    target = schema(name)
    present = set(df.columns)
    defaults = DEFAULTS.get(name, {})
    cols: list[Column] = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazily opened tables under one root folder, scanned once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
