"""Worked cases on small hand-built tables, including empty tables and odd values."""

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow.plans import billing, dashboard, leads, ledger, people, reports
from ledgerflow.sources.tables import schema
from tests.builders import table


def _requests(spark, rows):
    """Landed requests made up for the test: (request_id, route, body dict or raw text, actor)."""
    data = []
    for rid, route, body, actor in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        data.append({"request_id": rid, "received_at": dt.datetime(2026, 6, 1, 10, 0, rid), "route": route,
                     "actor_id": actor, "body": text})
    return table(spark, "api_requests", data)


def _sales(spark, rows):
    return table(spark, "sales_invoices", [
        {"id": i, "invoice_id": f"INV-{i:06d}", "customer_name": n, "due_date": due, "status": st,
         "total_amount": D(a), "line_items": []} for i, (n, due, st, a) in enumerate(rows, start=1)])


def test_aging_buckets(spark):
    as_of = dt.date(2026, 7, 1)
    rows = [("C", as_of - dt.timedelta(days=d), "Sent", a)
            for d, a in ((0, 1), (1, 2), (30, 4), (31, 8), (60, 16), (61, 32))]
    rows += [("C", None, "Sent", 64), ("C", as_of, "Paid", 128), ("C", as_of, None, 256)]
    r = reports.ar_aging(_sales(spark, rows)).collect()
    assert [(x.current, x.days30, x.days60, x.days90, x.total) for x in r] == [
        (D("1.00"), D("6.00"), D("24.00"), D("32.00"), D("127.00"))]


def _invoices(spark, rows):
    base = {"items": [], "pax": [], "created_at": dt.datetime(2026, 1, 1), "updated_at": dt.datetime(2026, 1, 1)}
    out = []
    for r in rows:
        row = dict(base)
        row.update(r)
        for k in ("total_amount", "paid_amount", "balance_amount", "grand_total", "subtotal", "tax_amount"):
            if k in row and row[k] is not None:
                row[k] = D(str(row[k]))
        out.append(row)
    return table(spark, "invoices", out)


def test_sales_by_item_trims_and_rounds(spark):
    inv = _invoices(spark, [{"id": 1, "service_type": " Visa ", "total_amount": 100},
                            {"id": 2, "service_type": "Visa", "total_amount": 101},
                            {"id": 3, "service_type": "", "total_amount": 10},
                            {"id": 4, "service_type": None, "total_amount": 20}])
    got = {r.item: (r.qty, r.amount, r.avg_price) for r in reports.sales_by_item(inv).collect()}
    assert got == {"Visa": (2, D("201.00"), 101), "Other": (2, D("30.00"), 15)}


def test_latest_approved_figures(spark):
    inv = _invoices(spark, [
        {"id": 1, "customer_id": "1", "status": "Approved", "paid_amount": 400, "balance_amount": 600},
        {"id": 2, "customer_id": "1", "status": "Approved", "paid_amount": 500, "balance_amount": 100},
        {"id": 3, "customer_id": "1", "status": "Pending", "paid_amount": 0, "balance_amount": 50},
        {"id": 4, "customer_id": "2", "status": "Approved", "paid_amount": 120, "balance_amount": -20}])
    cust = table(spark, "customers", [
        {"id": i, "customer_id": f"CUS{i:03d}", "name": f"c{i}", "created_by": 1, "status": "Active",
         "created_at": dt.datetime(2026, 1, i), "updated_at": dt.datetime(2026, 1, i)} for i in (1, 2)])
    k = dashboard.dashboard_kpis(cust, inv).collect()[0]
    assert (k.payments_received, k.pending_amount) == (D("1020.00"), D("100.00"))
    s = dashboard.customer_stats(cust, inv).collect()[0]
    assert (s.total_outstanding, s.total_payments) == (D("80.00"), D("1020.00"))
    led = {r.id: r for r in dashboard.customer_ledger(cust, inv).collect()}
    assert (led[1].outstanding, led[1].total_payments, led[1].last_invoice_id) == (D("100.00"), D("500.00"), 3)


def test_empty_tables(spark):
    inv = table(spark, "invoices", [])
    cust = table(spark, "customers", [])
    k = dashboard.dashboard_kpis(cust, inv).collect()
    assert [tuple(r) for r in k] == [(0, 0, D("0.00"), D("0.00"))]
    months = dashboard.monthly_overview(inv).collect()
    assert len(months) == 12 and all(r.sales == 0 and r.receipts == 0 for r in months)
    assert [m.month for m in months][:3] == ["Jan", "Feb", "Mar"]
    st = dashboard.invoice_stats(inv).collect()[0]
    assert (st.total_invoices, st.pending, st.total_amount) == (0, 0, None)
    assert [tuple(r) for r in dashboard.most_sold_service(inv).collect()] == [("-", 0)]


def test_most_sold_ties_and_blank_winner(spark):
    inv = _invoices(spark, [{"id": 1, "status": "Approved", "service_type": "b"},
                            {"id": 2, "status": "Approved", "service_type": "a"},
                            {"id": 3, "status": "Approved", "service_type": None},
                            {"id": 4, "status": "Approved", "service_type": None}])
    assert [tuple(r) for r in dashboard.most_sold_service(inv).collect()] == [("-", 2)]


def _quotes(spark, lines):
    return table(spark, "quotes", [{"id": 1, "quote_id": "QT-000001", "status": "Sent", "created_by": 1,
                                    "total_amount": D("1.00"), "line_items": lines}])


def test_quote_pricing(spark):
    lines = [{"description": "a", "qty": D("2"), "rate": D("1000"), "discount": D("10"), "gst": D("18")},
             {"description": "b", "qty": D("0"), "rate": D("500"), "discount": None, "gst": None}]
    q = _quotes(spark, lines)
    totals = [r.line_total for r in billing.quote_lines(q).orderBy("pos").collect()]
    assert totals == [D("2124.00"), D("500.00")]
    t = billing.quote_totals(q).collect()[0]
    assert (t.subtotal, t.tax, t.total_amount, t.lines) == (D("2300.00"), D("324.00"), D("1.00"), 2)


def test_tax_split_half_rate_label(spark):
    inv = _invoices(spark, [{"id": 1, "subtotal": 1050, "tax_amount": 50, "tax_percent": D("5"), "tax_type": None},
                            {"id": 2, "subtotal": 100, "tax_amount": 18, "tax_percent": None, "tax_type": "IGST",
                             "pax": [{"name": "x"}]}])
    got = {r.id: r for r in billing.invoice_tax(inv).collect()}
    assert (got[1].cgst, got[1].sgst, got[1].rate_label, got[1].invoice_amount) == (
        D("25.000"), D("25.000"), "3", D("1000.00"))
    assert (got[2].igst, got[2].rate_label, got[2].invoice_amount) == (D("18.000"), "18", None)


def test_invoice_document_words_and_grouping(spark):
    rows = [{"id": i, "invoice_number": f"INV{i:03d}", "status": "Approved", "grand_total": g,
             "pax": [{"name": "Ann"}, {"name": None}], "invoice_date": dt.date(2026, 6, 5)}
            for i, g in ((1, 0), (2, 118), (3, 100000), (4, D("12345678.50")), (5, -5))]
    docs = {r.id: r for r in billing.invoice_documents(_invoices(spark, rows), table(spark, "customers", [])).collect()}
    assert docs[1].grand_total_words == "Zero Only"
    assert docs[2].grand_total_words == "One Hundred Eighteen Only"
    assert docs[3].grand_total_words == "One Lakh Only"
    assert docs[4].grand_total_text == "1,23,45,678.50"
    assert docs[4].grand_total_words == ("One Crore Twenty Three Lakh Forty Five Thousand Six Hundred "
                                         "Seventy Nine Only")
    assert docs[5].grand_total_words is None
    assert docs[1].travellers == ["1. Ann", "2. -"] and docs[1].invoice_date_text == "05-06-2026"
    assert docs[1].paid_text is None


def test_numbering_continues_without_gaps(spark):
    inv = _invoices(spark, [{"id": 7, "invoice_number": "INV999"}, {"id": 3, "invoice_number": "INV5000"}])
    reqs = _requests(spark, [(11, "invoices/create", {"customer_id": "1", "total_amount": 5}, 2),
                             (12, "invoices/create", {"customer_id": "2"}, 2)])
    run = ledger.submit_invoices(reqs, inv)
    assert [r.invoice_number for r in run.result.orderBy("request_id").collect()] == ["INV1000", "INV1001"]
    snap = run.snapshots["invoices"]
    assert snap.count() == 4 and snap.select("id").distinct().count() == 4


def test_first_decision_wins(spark):
    inv = _invoices(spark, [{"id": 5, "status": "Pending", "customer_id": "1", "balance_amount": 10}])
    cust = table(spark, "customers", [{"id": 1, "customer_id": "CUS001", "name": "c", "created_by": 1,
                                       "outstanding": D("1.00"), "created_at": dt.datetime(2026, 1, 1),
                                       "updated_at": dt.datetime(2026, 1, 1)}])
    reqs = _requests(spark, [(1, "invoices/reject", {"invoice_id": 5}, 1),
                             (2, "invoices/approve", {"invoice_id": 5}, 1),
                             (3, "invoices/approve", {"invoice_id": 6}, 1),
                             (4, "invoices/approve", {"invoice_id": "5"}, 1)])
    run = ledger.invoice_approval_run(reqs, inv, cust)
    assert {r.request_id: r.outcome for r in run.result.collect()} == {
        1: "applied", 2: "already processed", 3: "not found"}
    assert run.snapshots["invoices"].collect()[0].status == "Rejected"
    assert run.extras["postings"].count() == 0


def test_receipts_replace_and_settle(spark):
    pay = table(spark, "payments", [
        {"id": p, "payment_no": "PAY-000001", "invoice_id": f"INV00{p}", "customer_id": "CUS001",
         "amount_due": D("100"), "amount_received": D("0"), "status": "Initial Request", "reminder_log": [],
         "request_date": dt.date(2026, 6, 1), "created_at": dt.datetime(2026, 6, 1),
         "updated_at": dt.datetime(2026, 6, 1)} for p in (1, 2)])
    inv = _invoices(spark, [{"id": i, "invoice_number": f"INV00{i}", "status": "Approved"} for i in (1, 2)])
    reqs = _requests(spark, [
        (1, "payments/record", {"payment_id": 1, "amount_received": "60"}, 1),
        (2, "payments/record", {"payment_id": 1, "amount_received": "40", "notes": "x"}, 1),
        (3, "payments/record", {"payment_id": 2, "amount_received": "100", "notes": "full"}, 1),
        (4, "payments/record", {"payment_id": 2, "amount_received": "40", "notes": ""}, 1),
        (5, "payments/record", {"payment_id": 2, "amount_received": "abc"}, 1)])
    run = ledger.payment_settlement_run(reqs, pay, inv)
    got = {r.payment_id: (r.amount_received, r.status, r.notes) for r in run.result.collect()}
    assert got == {1: (D("40.00"), "Partially Paid", "x"), 2: (D("40.00"), "Partially Paid", "full")}
    status = {r.id: r.status for r in run.snapshots["invoices"].collect()}
    assert status == {1: "Approved", 2: "Paid"}


def test_land_requests_checks_json_types(spark):
    # Bodies made up for the test, including a truncated one and wrong types.
    reqs = _requests(spark, [(1, "invoices/approve", {"invoice_id": 5}, 1),
                             (2, "invoices/approve", {"invoice_id": "5"}, 1),
                             (3, "payments/record", {"payment_id": 1, "amount_received": "abc"}, 1),
                             (4, "payments/record", {"payment_id": 1, "amount_received": "12.5"}, 1),
                             (5, "staff/presence", '{"email": "a@b", "is_onl', 1),
                             (6, "leads/assign", {"lead_ids": [1, 2], "staff_id": 3}, 1),
                             (7, "leads/assign", {"lead_ids": ["1"], "staff_id": 3}, 1),
                             (8, "nowhere", {}, 1),
                             (9, "customers/create", [1, 2], 1)])
    reqs = reqs.unionByName(reqs)
    got = {r.request_id: r.accepted for r in ledger_land(reqs)}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True, 7: False, 8: False, 9: False}


def ledger_land(reqs):
    from ledgerflow.sources.requests import land_requests
    rows = land_requests(reqs).collect()
    assert all((r.reason is None) == r.accepted for r in rows)
    return rows


def test_register_customers_refuses_known_emails(spark):
    cust = table(spark, "customers", [{"id": 4, "customer_id": "CUS004", "name": "a", "email": "A@x.io",
                                       "created_by": 1, "created_at": dt.datetime(2026, 1, 1),
                                       "updated_at": dt.datetime(2026, 1, 1)}])
    reqs = _requests(spark, [(1, "customers/create", {"name": "n", "email": "a@X.io"}, 2),
                             (2, "customers/create", {"name": "n", "email": "new@x.io"}, 2),
                             (3, "customers/create", {"name": "n", "email": "NEW@x.io"}, 2),
                             (4, "customers/create", {"name": "n", "email": None}, 2),
                             (5, "customers/create", {"name": "n", "email": ""}, 2)])
    got = {r.request_id: (r.outcome, r.customer_code) for r in people.register_customers(reqs, cust).result.collect()}
    assert got == {1: ("duplicate email", None), 2: ("created", "CUS005"), 3: ("duplicate email", None),
                   4: ("created", "CUS006"), 5: ("created", "CUS007")}


def test_patch_keeps_absent_fields_and_refuses_empty(spark):
    users = table(spark, "users", [{"id": 3, "name": "u", "email": "u@x", "role": "employee", "paid_leaves": 12,
                                    "location": "Pune", "department": "Ops", "status": "active",
                                    "created_at": dt.datetime(2026, 1, 1)}])
    reqs = _requests(spark, [(1, "employees/patch", {"id": 3, "department": None}, 1),
                             (2, "employees/patch", {"id": 3}, 1),
                             (3, "employees/patch", {"id": 3, "status": "inactive"}, 1)])
    run = people.patch_employees(reqs, users)
    assert [tuple(r) for r in run.result.collect()] == [(3, "Pune", None, "inactive")]
    assert [r.request_id for r in run.extras["refused"].collect()] == [2]


def test_form_fields_by_alias(spark):
    fields = [{"name": "company_name", "values": ["Acme"]}, {"name": "full_name", "values": ["Sam"]},
              {"name": "degree", "values": ["BSc"]}]
    df = spark.createDataFrame([(fields, "ig")], f"field_data {leads.ANSWER_FIELDS}, platform string")
    f = leads.form_lead_fields(F.col("field_data"), F.col("platform"))
    r = df.select(*[c.alias(n) for n, c in f.items()]).collect()[0]
    assert (r.lead_name, r.contact_number, r.email, r.source) == ("Acme", "", None, "Instagram")
    assert r.last_remark == "full_name - Sam, degree - BSc"


def test_keyword_rules_in_order(spark):
    deps = table(spark, "departments", [{"id": i, "name": n, "created_at": dt.datetime(2026, 1, 1)}
                                        for i, n in enumerate(people.SEED_DEPARTMENTS, start=1)])
    texts = ["Study and travel", "Flight prices", "Flight deals", "Hello"]
    rows = table(spark, "leads", [{"id": i, "source": "Facebook", "service_type": t, "status": "New",
                                   "interested_countries": [], "created_at": dt.datetime(2026, 1, 1),
                                   "updated_at": dt.datetime(2026, 1, 1)} for i, t in enumerate(texts, 1)])
    got = {r.lead_id: r.department_id for r in leads.classify_leads(rows, deps).collect()}
    # "flight prices" holds " pr", which the Immigration rule lists before the air-ticket rule.
    assert got == {1: 1, 2: 2, 3: 4, 4: None}


def test_sla_breach_timing(spark):
    base = {"status": "New", "red_flag_triggered": False, "source": "Website", "interested_countries": [],
            "created_at": dt.datetime(2026, 6, 30, 9), "assigned_to": 7, "department_id": 1,
            "assigned_at": dt.datetime(2026, 6, 30, 10), "sla_deadline": dt.datetime(2026, 6, 30, 10, 30)}
    ld = table(spark, "leads", [{**base, "id": i} for i in (1, 2, 3, 4)])
    notes = table(spark, "lead_notes", [
        {"id": 1, "lead_id": 2, "remark": "r", "commented_by": 8, "created_at": dt.datetime(2026, 6, 30, 10, 5),
         "add_to_reminder": False, "dismissed": False},
        {"id": 2, "lead_id": 3, "remark": "r", "commented_by": 7, "created_at": dt.datetime(2026, 6, 30, 10),
         "add_to_reminder": False, "dismissed": False},
        {"id": 3, "lead_id": 4, "remark": "r", "commented_by": 7, "created_at": dt.datetime(2026, 6, 30, 10, 5),
         "add_to_reminder": False, "dismissed": False}])
    assert {r.id for r in leads.sla_breaches(ld, notes, "2026-06-30 10:31:00").collect()} == {1, 2, 3}
    assert leads.sla_breaches(ld, notes, "2026-06-30 10:30:00").count() == 0


def test_declared_schemas_are_used(spark, root):
    from ledgerflow.sources.tables import read_table
    for name in ("invoices", "payments", "leads", "api_requests"):
        assert read_table(spark, root, name).schema == schema(name)


def test_landing_writes_command_tables_and_quarantine(spark, root, tmp_path):
    from ledgerflow.sources.requests import commands, land_requests, write_landing
    from ledgerflow.sources.tables import read_table
    api = read_table(spark, root, "api_requests")
    write_landing(api, str(tmp_path))
    status = land_requests(api)
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rejected.count() == status.filter(~F.col("accepted")).count()
    assert rejected.filter(F.col("reason").isNull() | F.col("body").isNull()).count() == 0
    landed = spark.read.parquet(str(tmp_path / "commands" / "payments_record"))
    assert sorted(landed.collect()) == sorted(commands(api, "payments/record").collect())


def test_run_writes_snapshots_to_a_new_folder(spark, root, tmp_path):
    import pytest as _pytest
    from ledgerflow.sources.tables import read_table
    run = ledger.void_payments(read_table(spark, root, "api_requests"), read_table(spark, root, "payments"))
    run.write(str(tmp_path / "next"))
    nxt = spark.read.parquet(str(tmp_path / "next" / "payments.parquet"))
    assert nxt.count() == read_table(spark, root, "payments").count()
    assert nxt.filter(F.col("status") == "Void").count() >= run.result.count()
    with _pytest.raises(ValueError):
        run.write(root, input_root=root)


def test_transitions_read_landed_command_tables(spark, root, tmp_path):
    from ledgerflow.plans import routing
    from ledgerflow.sources.requests import Landed, write_landing
    from ledgerflow.sources.tables import Tables
    t = Tables(spark, root)
    write_landing(t.api_requests, str(tmp_path))
    landed = Landed(spark, str(tmp_path))
    from tests.compare import assert_same_rows, spark_rows
    pairs = [
        (ledger.invoice_approval_run(landed, t.invoices, t.customers).result,
         ledger.invoice_approval_run(t.api_requests, t.invoices, t.customers).result),
        (ledger.payment_settlement_run(landed, t.payments, t.invoices).result,
         ledger.payment_settlement_run(t.api_requests, t.payments, t.invoices).result),
        (people.patch_employees(landed, t.users).result, people.patch_employees(t.api_requests, t.users).result),
        (routing.manual_assignment_run(landed, t.leads, t.department_staff, t.agent_red_flags).result,
         routing.manual_assignment_run(t.api_requests, t.leads, t.department_staff, t.agent_red_flags).result),
    ]
    for got, want in pairs:
        assert_same_rows(spark_rows(got), spark_rows(want))


def test_membership_sync_is_idempotent(spark, root):
    from ledgerflow.sources.tables import Tables
    t = Tables(spark, root)
    first = people.sync_memberships(t.users, t.departments, t.department_staff)
    again = people.sync_memberships(t.users, t.departments, first.snapshots["department_staff"])
    assert again.result.count() == 0
    snap = first.snapshots["department_staff"]
    assert snap.select("department_id", "staff_id").distinct().count() == snap.count()
