"""Streams against their batch twins, over several micro-batches and across a stop and restart."""

import datetime as dt
import json
import os
import tempfile
import uuid

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ledgerflow import jobs
from ledgerflow.plans import ledger
from ledgerflow.sources.tables import Tables
from ledgerflow.streaming import balances, intake, router, sla
from tests.builders import table
from tests.compare import assert_same_rows, duck_rows, spark_rows

LINKED = ("departments", "users", "department_staff", "agent_red_flags", "customers", "invoices", "leads",
          "lead_notes", "payments")


def split_root(src: str, parts: int, upto: int | None = None, into: str | None = None) -> str:
    """A table folder whose request log is split, in arrival order, into ``parts`` files (only the
    first ``upto`` written); the other tables link to the originals."""
    root = into or tempfile.mkdtemp(prefix="split-")
    for name in LINKED:
        link = os.path.join(root, f"{name}.parquet")
        if not os.path.exists(link):
            os.symlink(os.path.join(src, f"{name}.parquet"), link)
    log = pq.read_table(os.path.join(src, "api_requests.parquet")).sort_by("received_at")
    out = os.path.join(root, "api_requests.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-log.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(log.slice(i * step, step), os.path.join(out, f"part-{i:04d}.parquet"))
    return root


def test_intake_stream_equals_batch(spark, root):
    got = spark_rows(intake.stream_lead_intake(spark, root))
    want = spark_rows(jobs.lead_intake_run(spark, root))
    assert_same_rows(got, want)


def test_intake_stream_survives_restart(spark, root):
    run = uuid.uuid4().hex
    folder = split_root(root, 6, upto=3)
    intake.stream_lead_intake(spark, folder, run_id=run, max_files_per_trigger=1, close=False)
    split_root(root, 6, into=folder)
    got = spark_rows(intake.stream_lead_intake(spark, folder, run_id=run, max_files_per_trigger=1))
    assert_same_rows(got, spark_rows(jobs.lead_intake_run(spark, root)))


def _state_after(*rows, value=None):
    """The state of one leadgen id without a timer, after a batch of rows."""
    state = GroupState(value, 0, 1000, GroupStateTimeout.EventTimeTimeout, False, True, value is not None, False, False, -1,
                       b"", StructType.fromDDL(intake.STATE))
    assert not list(intake._track(("a",), iter([pd.DataFrame(rows, columns=list(intake.ROW))]), state))
    return state


def test_only_a_lead_with_event_and_answer_sets_a_timer(spark):
    event, answer = (1, 5000, None, None, None), (2, 4000, "form", None, "[]")
    alone = _state_after(event)
    assert alone.oldTimeoutTimestamp == -1 and alone._timeout_timestamp == -1
    assert _state_after(answer)._timeout_timestamp == -1
    assert _state_after(answer, value=alone.get)._timeout_timestamp == 5000
    assert _state_after(event, answer).get == (True, 2, "form", None, "[]", False, 5000)


def test_intake_stream_equals_batch_on_odd_requests(spark, root, tmp_path):
    # Made up for the test: (request id, day, leadgen id, name in the answer or None for an event, form name).
    big = 2**60
    odd = [(1, 1, "a", None, None), (2, 1, "a", "First", "Visa"), (3, 40, "a", "Last", None), (3, 40, "a", "Last", None),
           (4, 2, "b", "Before its event", "Visa"), (5, 30, "b", None, None), (6, 31, "b", None, None),
           (big, 3, "c", "Lower", "x"), (big + 1, 3, "c", "Higher", "x"), (7, 3, "c", None, None),
           (8, 4, "event alone", None, None), (9, 4, "answer alone", "Nobody", "x"),
           (10, 5, None, None, None), (11, 5, None, "No id", "x"), (12, 6, "", None, None), (13, 6, "", "Empty id", "x")]
    rows = []
    for request_id, day, leadgen_id, name, form in odd:
        event = {"entry": [{"changes": [{"field": "leadgen", "value": {"leadgen_id": leadgen_id}}]}]}
        answer = {"leadgen_id": leadgen_id, "form_name": form, "field_data": [{"name": "full_name", "values": [name]}]}
        rows.append({"request_id": request_id, "received_at": dt.datetime(2026, 1, 1) + dt.timedelta(days=day),
                     "route": "leads/answers" if name else "leads/webhook", "body": json.dumps(answer if name else event)})
    rows.append({"request_id": 14, "received_at": dt.datetime(2026, 1, 9), "route": "leads/answers", "body": '{"leadgen_id": "a"'})
    table(spark, "api_requests", rows).write.parquet(str(tmp_path / "api_requests.parquet"))
    os.symlink(os.path.join(root, "departments.parquet"), tmp_path / "departments.parquet")
    got = spark_rows(intake.stream_lead_intake(spark, str(tmp_path)))
    assert_same_rows(got, spark_rows(jobs.lead_intake_run(spark, str(tmp_path))))
    assert {"Last", "Before its event", "Higher"} <= {r[1] for r in got}


def test_sla_stream_equals_definition(spark, root, duck):
    got = spark_rows(sla.stream_sla_breaches(spark, root))
    want = duck_rows(duck, """
        SELECT l.id, l.assigned_to, l.assigned_at, l.assigned_at + INTERVAL 30 MINUTE FROM leads l
        WHERE l.assigned_to IS NOT NULL AND l.assigned_at IS NOT NULL
          AND l.assigned_at + INTERVAL 30 MINUTE <= TIMESTAMP '2026-06-30 12:00:00'
          AND NOT EXISTS (SELECT 1 FROM lead_notes n WHERE n.lead_id = l.id AND n.commented_by = l.assigned_to
                          AND n.created_at > l.assigned_at AND n.created_at <= l.assigned_at + INTERVAL 30 MINUTE)""")
    assert_same_rows(got, want)


def test_breaches_with_odd_rows_need_two_batches_unless_files_come_one_by_one(spark, tmp_path):
    at = dt.datetime(2026, 6, 1, 12)

    def minutes(n):
        return at + dt.timedelta(minutes=n)

    rows = [{"id": i, "assigned_to": to, "assigned_at": t} for i, to, t in (
        (1, 7, at), (2, 7, at), (3, 7, at), (4, 7, at), (5, None, at), (6, 7, None), (7, 7, minutes(60 * 24 * 40)), (8, 8, at), (8, 8, at))]
    notes = [{"id": i, "lead_id": lead, "commented_by": by, "created_at": t} for i, (lead, by, t) in enumerate((
        (1, 7, minutes(30)), (1, 7, minutes(30)), (2, 7, minutes(31)), (3, 9, minutes(5)), (4, None, minutes(5)), (None, 7, minutes(5)),
        (8, 8, at), (5, 7, None)))]
    for name, some in (("leads", rows), ("lead_notes", notes)):
        table(spark, name, some).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "streams", "sla_breaches")
    for files, batches in ((None, {"batch_id=0", "batch_id=1"}), (1, None)):
        run = uuid.uuid4().hex
        got = sla.stream_sla_breaches(spark, str(tmp_path), run_id=run, max_files_per_trigger=files)
        assert sorted(r.lead_id for r in got.collect()) == [2, 3, 4, 8, 8]
        assert batches in (None, {x for x in os.listdir(os.path.join(base, run, "sink")) if x.startswith("batch_id")})


def _postings(spark, root):
    t = Tables(spark, root)
    return spark_rows(ledger.invoice_approval_run(t.api_requests, t.invoices, t.customers).extras["postings"])


def test_balance_stream_over_many_batches_and_a_restart(spark, root):
    run = uuid.uuid4().hex
    folder = split_root(root, 8, upto=4)
    balances.stream_customer_balances(spark, folder, run_id=run, max_files_per_trigger=1)
    split_root(root, 8, into=folder)
    got = spark_rows(balances.stream_customer_balances(spark, folder, run_id=run, max_files_per_trigger=1))
    assert_same_rows(got, _postings(spark, root))


def test_router_assigns_each_waiting_lead_once_to_a_member(spark, root):
    rows = router.stream_lead_router(spark, root).collect()
    assert len({r.lead_id for r in rows}) == len(rows)
    members = {(r.department_id, r.staff_id) for r in Tables(spark, root).department_staff.collect()}
    assert all((r.department_id, r.assigned_to) in members for r in rows)
    waiting = {r.id: r.department_id for r in Tables(spark, root).leads.collect()
               if r.assigned_to is None and r.department_id is not None}
    assert all(waiting.get(r.lead_id) == r.department_id for r in rows)
