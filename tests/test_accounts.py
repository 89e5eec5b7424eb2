"""Cash application, merged customers and the replayed ledger against plain one-at-a-time models."""

import datetime as dt
import json
import random
from decimal import Decimal as D

import pytest

from ledgerflow.operators.groups import linked_groups
from ledgerflow.plans import cash, merging, replay
from ledgerflow.sources.requests import commands
from ledgerflow.sources.tables import Tables
from tests.builders import table

T0 = dt.datetime(2026, 1, 1)


def by_date(rows, date):
    return sorted(rows, key=lambda r: (r[date] is not None, r[date] or 0, r["id"]))


def apply_receipts(payments, invoices, customers):
    """Pays one invoice after the other."""
    unpaid = by_date([i for i in invoices if i["status"] == "Approved" and i["balance_amount"] > 0], "invoice_date")
    owed, paid = {i["id"]: i["balance_amount"] for i in unpaid}, {i["invoice_number"] for i in invoices if i["status"] == "Paid"}
    receipts = by_date([p for p in payments if p["amount_received"] > 0 and p["status"] != "Void" and p["invoice_id"] not in paid], "paid_date")
    left, out = {p["id"]: p["amount_received"] for p in receipts}, []

    def pay(p, i):
        amount = min(left[p["id"]], owed[i])
        if amount:
            left[p["id"]] -= amount
            owed[i] -= amount
            out.append((p["id"], i, amount))

    for p in receipts:
        named = [i["id"] for i in unpaid if i["invoice_number"] == p["invoice_id"]]
        if named:
            pay(p, min(named))
    for p in receipts:
        account = [c["id"] for c in customers if c["customer_id"] == p["customer_id"]]
        for i in unpaid:
            if account and i["customer_id"] == str(min(account)):
                pay(p, i["id"])
    return sorted(out)


def test_receipts_pay_named_and_then_oldest_invoices(spark, monkeypatch):
    monkeypatch.setattr(cash, "STRETCH", 50)
    rnd = random.Random(6)
    date = lambda: rnd.choice([None, *(dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in range(12))])
    customers = [{"id": i, "customer_id": f"C{i % 4}"} for i in range(1, 7)]
    # Most documents belong to one customer.
    who = lambda: 1 if rnd.random() < 0.6 else rnd.randrange(9)
    invoices = [{"id": i, "invoice_number": f"INV{rnd.randrange(60)}", "customer_id": str(who()), "invoice_date": date(),
                 "balance_amount": D(rnd.randrange(-2, 90)), "status": rnd.choice(["Approved"] * 6 + ["Paid", "Pending"])} for i in range(90)]
    payments = [{"id": i, "invoice_id": rnd.choice([None, "", f"INV{rnd.randrange(90)}"]), "customer_id": f"C{who()}", "paid_date": date(),
                 "amount_received": D(rnd.randrange(0, 120)), "status": rnd.choice(["Paid"] * 6 + ["Void"])} for i in range(80)]
    got = cash.cash_application_run(table(spark, "payments", payments), table(spark, "invoices", invoices), table(spark, "customers", customers))
    want = apply_receipts(payments, invoices, customers)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 60


def test_receipts_of_an_account_that_owes_more_than_one_amount_can_hold(spark):
    invoices = [{"id": i, "invoice_number": f"INV{i}", "customer_id": "1", "balance_amount": D(9_000_000_000), "status": "Approved"} for i in range(4)]
    payments = [{"id": 1, "customer_id": "C1", "amount_received": D(5), "status": "Paid"}]
    got = cash.cash_application_run(table(spark, "payments", payments), table(spark, "invoices", invoices),
                                    table(spark, "customers", [{"id": 1, "customer_id": "C1"}]))
    assert [tuple(r) for r in got.collect()] == [(1, 0, D(5))]


def test_linked_groups_equal_a_plain_search(spark):
    rnd = random.Random(7)
    pairs = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 140)] + [(5, 5), (None, 3), (900, 901), (901, 900)]
    pairs += [(rnd.randrange(300, 500), rnd.randrange(300, 500)) for _ in range(120)]
    root = {n: n for p in pairs for n in p}
    for _ in root:
        for a, b in pairs:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in linked_groups(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}
    assert linked_groups(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_merged_customers_hand_over_totals_and_documents(spark):
    people = [{"id": 1, "customer_id": "CUS1", "email": " A@x ", "phone": "+91 98765-43210", "outstanding": D(5), "last_transaction": dt.date(2026, 1, 1)},
              {"id": 2, "customer_id": "CUS2", "email": "b@x", "phone": "09876543210", "gstin": " g1", "total_payments": D(2)},
              {"id": 3, "customer_id": "CUS3", "email": "", "phone": "-", "gstin": "G1 ", "outstanding": D(7), "last_transaction": dt.date(2026, 2, 1)},
              {"id": 4, "customer_id": "CUS4", "email": "", "phone": "-"}]
    logs = [{"id": i, "customer_id": c} for i, c in [(1, 3), (2, 4), (3, None)]]
    empty = {f: None for f in ("log_no", "log_date", "task", "hours", "billable", "notes", "hourly_rate", "invoiced", "invoice_id")}
    run = merging.customer_merge_run(
        table(spark, "customers", people), table(spark, "invoices", [{"id": 1, "customer_id": "3"}, {"id": 2, "customer_id": "4"}, {"id": 3}]),
        table(spark, "payments", [{"id": 1, "customer_id": "CUS2"}, {"id": 2, "customer_id": "CUS1"}, {"id": 3, "customer_id": "CUS9"}]),
        table(spark, "quotes", [{"id": 1, "customer_id": "CUS3"}, {"id": 2, "customer_id": "2"}, {"id": 3, "customer_id": "4"}]),
        table(spark, "projects", [{"id": 1, "customer_id": 2, "time_logs": [{**empty, **x} for x in logs]}, {"id": 2, "customer_id": 4, "time_logs": None}]))
    assert sorted(map(tuple, run.result.collect())) == [(1, [2, 3], D(12), D(2), 1, 2), (4, [], D(0), D(0), 1, 0)]
    after = {name: {r.id: r for r in df.collect()} for name, df in run.snapshots.items()}
    assert {i: (r.outstanding, r.total_payments, r.last_transaction) for i, r in after["customers"].items()} == {
        1: (D(12), D(2), dt.date(2026, 2, 1)), 4: (None, None, None)}
    names = {name: {i: r.customer_id for i, r in after[name].items()} for name in ("invoices", "payments", "quotes", "projects")}
    assert names == {"invoices": {1: "1", 2: "4", 3: None}, "payments": {1: "CUS1", 2: "CUS1", 3: "CUS9"},
                     "quotes": {1: "CUS1", 2: "1", 3: "4"}, "projects": {1: 1, 2: 4}}
    assert [x.customer_id for x in after["projects"][1].time_logs] == [1, 4, None] and after["projects"][2].time_logs is None
    again = merging.customer_merge_run(*(run.snapshots[name] for name in ("customers", "invoices", "payments", "quotes", "projects")))
    assert sorted(map(tuple, again.result.collect())) == [(1, [], D(12), D(2), 1, 2), (4, [], D(0), D(0), 1, 0)]


def replayed(requests, invoices, payments):
    """Applies one request after the other; returns the documents acted on and the idle requests."""
    status, pay, last, idle = {i.id: i.status for i in invoices}, {p.id: p for p in payments}, {}, set()
    paid_as, gone = {}, set()
    for i in invoices:
        paid_as.setdefault(i.invoice_number, []).append(i.id)
    for at, route, r in sorted(requests, key=lambda x: x[0]):
        if route.startswith("invoices"):
            if status.get(r.invoice_id) != "Pending":
                idle.add(at)
                continue
            status[r.invoice_id] = "Approved" if route.endswith("approve") else "Rejected"
            last["invoice", r.invoice_id] = [status[r.invoice_id], at, r.received_at if route.endswith("approve") else None]
            continue
        p = pay.get(r.payment_id)
        if p is None or p.id in gone:
            idle.add(at)
            continue
        if route.endswith("delete"):
            gone.add(p.id)
            new = None
        elif route.endswith("record"):
            new = "Paid" if r.amount_received >= (p.amount_due or 0) else "Partially Paid" if r.amount_received > 0 else "Initial Request"
            for i in paid_as.get(p.invoice_id, []) if new == "Paid" else []:
                status[i] = "Paid"
                last["invoice", i] = ["Paid", at, last.get(("invoice", i), [None] * 3)[2]]
        else:
            new = "Void" if route.endswith("void") else r.stage
        last["payment", p.id] = [new, at, None]
    return {(*k, *v) for k, v in last.items()}, idle


@pytest.fixture(scope="module")
def small_ledger(spark):
    """A made-up log in which a few documents get many requests."""
    rnd = random.Random(8)
    invoices = [{"id": i, "invoice_number": f"INV{i // 2}", "customer_id": "1", "status": rnd.choice(["Pending", "Pending", "Approved"]), "items": [], "pax": [],
                 "balance_amount": D(i), "paid_amount": D(0)} for i in range(30)]
    payments = [{"id": i, "invoice_id": rnd.choice([None, f"INV{i}"]), "amount_due": D(10), "amount_received": D(0), "status": "Initial Request", "reminder_log": []}
                for i in range(15)]
    log = []
    for i in range(160):
        route = rnd.choice([*replay.DECISIONS, *replay.DECISIONS, "payments/record", "payments/record", "payments/remind", "payments/void", "payments/delete"])
        body = {"invoice_id": rnd.randrange(33)} if route in replay.DECISIONS else {"payment_id": rnd.randrange(17), "stage": "Overdue"}
        if route == "payments/record":
            body["amount_received"] = rnd.choice(["0", "4.50", "10.00"])
        log += [{"request_id": i, "received_at": T0 + dt.timedelta(minutes=i), "route": route, "body": json.dumps(body)}] * rnd.choice([1, 1, 2])
    return (table(spark, "api_requests", log), table(spark, "invoices", invoices), table(spark, "payments", payments),
            table(spark, "customers", [{"id": 1, "outstanding": D(0), "total_payments": D(0)}]))


@pytest.mark.parametrize("source", ["small", "tables"])
def test_replay_equals_one_request_at_a_time(spark, root, small_ledger, source):
    t = Tables(spark, root)
    log, invoices, payments, customers = small_ledger if source == "small" else (t.api_requests, t.invoices, t.payments, t.customers)
    requests = [(r.request_id, route, r) for route in (*replay.DECISIONS, *replay.PAYMENT_ROUTES) for r in commands(log, route).collect()]
    want, idle = replayed(requests, invoices.select("id", "status", "invoice_number").collect(), payments.select("id", "amount_due", "invoice_id").collect())
    run = replay.ledger_replay(log, invoices, payments, customers)
    rows = list(map(tuple, run.result.collect()))
    assert len(rows) == len(want) and set(rows) == want and want
    assert sorted(r.request_id for r in run.extras["refused_requests"].collect()) == sorted(idle)


def test_replay_writes_what_it_reports(small_ledger):
    run = replay.ledger_replay(*small_ledger)
    ended = {(r.kind, r.id): r for r in run.result.collect()}
    invoices, payments = run.snapshots["invoices"].collect(), {r.id: r for r in run.snapshots["payments"].collect()}
    assert len(invoices) == 30 and all(r.status == ended["invoice", r.id].status for r in invoices if ("invoice", r.id) in ended)
    deleted = {i for (kind, i), r in ended.items() if kind == "payment" and r.status is None}
    assert deleted and payments.keys() == set(range(15)) - deleted
    assert all(r.status == ended["payment", i].status for i, r in payments.items() if ("payment", i) in ended)
    posted = sum(r.id for r in ended.values() if r.approved_at)
    assert run.snapshots["customers"].first().outstanding == posted > 0
