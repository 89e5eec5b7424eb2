"""Billing runs, lifecycles and accounts on small made-up tables: reruns add nothing, and plain models agree."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow.operators.roots import chain_roots
from ledgerflow.operators.running import running_sum
from ledgerflow.plans import recurring, statements, timesheets
from tests.builders import table

T0 = dt.datetime(2026, 1, 1)


def test_time_logs_are_billed_once(spark):
    log = {"id": None, "log_no": "TL-1", "customer_id": 1, "task": "Plan", "hours": D("1.50"), "billable": True, "hourly_rate": D("10.33"),
           "invoiced": None, "invoice_id": None, "log_date": None, "notes": None}
    logs = [{**log, "id": 7}, {**log, "id": 3, "hours": None}, {**log, "id": 4, "billable": False}, {**log, "id": 5, "invoiced": True, "invoice_id": 9},
            {**log, "id": 6, "customer_id": 99}]
    projects = table(spark, "projects", [{"id": 1, "created_at": T0, "time_logs": logs}, {"id": 2, "created_at": T0, "time_logs": None}])
    customers = table(spark, "customers", [{"id": 1, "name": "A", "email": "a@x"}])
    invoices = table(spark, "invoices", [{"id": 20, "invoice_number": "INV041"}, {"id": 3, "invoice_number": "INV900"}])
    run = timesheets.time_log_billing(projects, customers, invoices)
    got = [tuple(r) for r in run.result.orderBy("log_id").collect()]
    assert got == [(3, "INV042", "1", "Plan", D("0.00"), D("0.00"), D("0.00"), D("0.00")),
                   (7, "INV043", "1", "Plan", D("15.50"), D("1.39"), D("1.39"), D("18.28"))]
    after = run.snapshots["projects"]
    marks = {x.id: (x.invoiced, x.invoice_id) for r in after.collect() for x in r.time_logs or ()}
    assert marks == {3: (True, 21), 7: (True, 22), 4: (None, None), 5: (True, 9), 6: (None, None)}
    new = run.snapshots["invoices"].where("id > 20").orderBy("id").collect()
    assert [(r.id, r.invoice_number, r.status, r["items"][0].service, r.grand_total, r.invoice_date) for r in new] == [
        (21, "INV042", "Pending", "Time Tracking", None, None), (22, "INV043", "Pending", "Time Tracking", None, None)]
    assert timesheets.time_log_billing(after, customers, run.snapshots["invoices"]).result.count() == 0


def test_recurring_profiles_catch_up_and_then_owe_nothing(spark):
    line = {"description": "x", "qty": D(2), "rate": D(50), "discount": None, "gst": D(18)}
    profile = {"status": "Active", "customer_id": "CUS001", "generated_invoices": ["INV-000001"], "line_items": [line], "requests": []}
    rows = [{"id": 1, **profile, "frequency": "Monthly", "next_invoice_date": dt.date(2026, 1, 31), "payment_terms": "Net 15"},
            {"id": 2, **profile, "frequency": "Weekly", "next_invoice_date": dt.date(2026, 3, 20), "end_date": dt.date(2026, 3, 28)},
            {"id": 3, **profile, "frequency": "Quarterly", "next_invoice_date": dt.date(2026, 4, 1)},
            {"id": 4, **profile, "frequency": "Monthly", "next_invoice_date": dt.date(2026, 1, 1), "status": "Stopped"}]
    sales = table(spark, "sales_invoices", [{"id": 8, "invoice_id": "INV-000008", "line_items": []}])
    run = recurring.recurring_invoice_run(table(spark, "recurring_invoices", rows), sales, as_of="2026-03-31")
    got = [(r.profile_id, r.invoice_date.isoformat(), r.due_date.isoformat(), r.invoice_id, r.total_amount) for r in run.result.orderBy("invoice_id").collect()]
    assert got == [(1, "2026-01-31", "2026-02-15", "INV-000009", D("118.00")), (1, "2026-02-28", "2026-03-15", "INV-000010", D("118.00")),
                   (2, "2026-03-20", "2026-04-19", "INV-000011", D("118.00")), (2, "2026-03-27", "2026-04-26", "INV-000012", D("118.00")),
                   (1, "2026-03-31", "2026-04-15", "INV-000013", D("118.00"))]
    after = run.snapshots["recurring_invoices"]
    first = after.where("id = 1").first()
    assert (first.next_invoice_date, first.last_invoice_date) == (dt.date(2026, 4, 30), dt.date(2026, 3, 31))
    assert first.generated_invoices == ["INV-000001", "INV-000009", "INV-000010", "INV-000013"]
    assert run.snapshots["sales_invoices"].count() == 6
    assert recurring.recurring_invoice_run(after, run.snapshots["sales_invoices"], as_of="2026-03-31").result.count() == 0


def walk(links, node):
    """Root and number of links, by following one link after the other."""
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    if path[-1] in links:
        circle = path[path.index(links[path[-1]]):]
        return min(circle), path.index(min(circle))
    return path[-1], len(path) - 1


def test_chains_and_circles_equal_a_plain_walk(spark):
    rnd = random.Random(4)
    graphs = [{i: i + 1 for i in range(70)}, {1: 1}, {1: 2, 2: 1}, {i: (i + 1) % 40 for i in range(40)},
              {**{100 + i: 101 + i for i in range(30)}, 130: 3, 3: 4, 4: 5, 5: 3, 7: 4, 8: 9},
              {i: rnd.randrange(400) for i in rnd.sample(range(400), 300)}]
    links = {1000 * k + a: 1000 * k + b for k, graph in enumerate(graphs) for a, b in graph.items()}
    got = {r.node: (r.root, r.links) for r in chain_roots(spark.createDataFrame(list(links.items()), "node bigint, parent bigint")).collect()}
    assert got == {n: w for n, w in ((n, walk(links, n)) for n in links) if w[1]}


def test_families_in_a_circle_count_every_invoice(spark):
    rows = [{"id": i, "original_invoice_id": o, "grand_total": D(10 * i), "paid_amount": D(i), "status": "Approved"}
            for i, o in [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (7, 99)]]
    got = sorted(map(tuple, statements.invoice_families(table(spark, "invoices", rows)).collect()))
    assert got == [(1, 3, 2, D(10), D(6)), (4, 3, 2, D(40), D(15)), (7, 1, 0, D(70), D(7))]


def test_running_sums_of_a_large_group_equal_a_plain_window(spark):
    rnd = random.Random(5)
    rows = [(1 if rnd.random() < 0.9 else rnd.choice([2, None]), i, rnd.choice([None, *range(50)]), rnd.choice([None, *range(-9, 9)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, id int, day int, v int")
    order = [F.col("day").asc_nulls_first(), F.col("id")]
    got = {r.id: r.total for r in running_sum(df, ["g"], order, F.floor(F.col("day") / 7), "v", "total", "bigint").collect()}
    total, want = {}, {}
    for g, i, _, v in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[1])):
        want[i] = total[g] = total.get(g, 0) + (v or 0)
    assert got == want
