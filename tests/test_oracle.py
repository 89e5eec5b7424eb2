"""Each job against an independent DuckDB statement of what it returns, on the sf0.01 tables."""

import pytest

from ledgerflow import jobs
from ledgerflow.plans import (
     leads
    )
from tests.compare import assert_same_rows, duck_rows, spark_rows

ORDERED = {"ar_aging", "lead_assignment_trail", "monthly_expenses", "new_assignments", "project_list", "time_log_list", "invoice_details", "quote_details", "customer_balances", "recent_invoices",
           "monthly_overview", "customer_ledger", "invoice_register", "approval_queue",
           "rejected_invoices", "payment_register", "customer_page", "quote_page", "lead_list",
           "due_reminders", "unassigned_social_leads", "assignments_on_day", "sales_invoice_register"}


def test_landing_acceptance_matches_oracle(spark, root, duck):
    from ledgerflow.sources import requests
    got = spark_rows(jobs.land_requests(spark, root).select("request_id", "route", "received_at", "accepted"))
    want = duck_rows(duck, requests.LAND_REQUESTS_SQL)
    assert_same_rows(got, want)
