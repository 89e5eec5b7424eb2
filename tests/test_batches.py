"""Applying requests in two batches, chaining the snapshots, equals applying them in one batch."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import ledger, people
from ledgerflow.sources.tables import Tables
from tests.compare import assert_same_rows, spark_rows


def _halves(api):
    cut = api.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    return api.filter(F.col("request_id") <= cut), api.filter(F.col("request_id") > cut)


def _same(a, b):
    assert_same_rows(spark_rows(a), spark_rows(b))


@pytest.fixture(scope="module")
def t(spark, root):
    return Tables(spark, root)


def test_invoice_decisions_in_two_batches(t):
    first, second = _halves(t.api_requests)
    once = ledger.invoice_approval_run(t.api_requests, t.invoices, t.customers)
    a = ledger.invoice_approval_run(first, t.invoices, t.customers)
    b = ledger.invoice_approval_run(second, a.snapshots["invoices"], a.snapshots["customers"])
    _same(b.snapshots["invoices"].select("id", "status", "approved_at", "rejected_at"),
          once.snapshots["invoices"].select("id", "status", "approved_at", "rejected_at"))
    _same(b.snapshots["customers"].select("id", "outstanding", "total_payments"),
          once.snapshots["customers"].select("id", "outstanding", "total_payments"))


def test_receipts_in_two_batches(t):
    first, second = _halves(t.api_requests)
    once = ledger.payment_settlement_run(t.api_requests, t.payments, t.invoices)
    a = ledger.payment_settlement_run(first, t.payments, t.invoices)
    b = ledger.payment_settlement_run(second, a.snapshots["payments"], a.snapshots["invoices"])
    cols = ("id", "amount_received", "payment_method", "txn_ref", "paid_date", "notes", "status")
    _same(b.snapshots["payments"].select(*cols), once.snapshots["payments"].select(*cols))
    _same(b.snapshots["invoices"].select("id", "status"), once.snapshots["invoices"].select("id", "status"))


def test_reminders_in_two_batches(t):
    first, second = _halves(t.api_requests)
    once = ledger.log_reminders(t.api_requests, t.payments)
    a = ledger.log_reminders(first, t.payments)
    b = ledger.log_reminders(second, a.snapshots["payments"])
    _same(b.snapshots["payments"].select("id", "status", "reminder_log"),
          once.snapshots["payments"].select("id", "status", "reminder_log"))


def test_customer_updates_and_registrations_in_two_batches(t):
    first, second = _halves(t.api_requests)
    once = people.update_customers(t.api_requests, t.customers)
    a = people.update_customers(first, t.customers)
    b = people.update_customers(second, a.snapshots["customers"])
    cols = ("id",) + people.CUSTOMER_EDITABLE
    _same(b.snapshots["customers"].select(*cols), once.snapshots["customers"].select(*cols))
    reg_once = people.register_customers(t.api_requests, t.customers).result
    r1 = people.register_customers(first, t.customers)
    r2 = people.register_customers(second, r1.snapshots["customers"])
    _same(r1.result.unionByName(r2.result), reg_once)


def test_sales_status_in_two_batches(t):
    first, second = _halves(t.api_requests)
    once = ledger.post_sales_status(t.api_requests, t.sales_invoices)
    a = ledger.post_sales_status(first, t.sales_invoices)
    b = ledger.post_sales_status(second, a.snapshots["sales_invoices"])
    cols = ("id", "status", "paid_amount", "balance_amount")
    _same(b.snapshots["sales_invoices"].select(*cols), once.snapshots["sales_invoices"].select(*cols))
