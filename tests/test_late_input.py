"""Streams fed out of time order, resumed runs, and answers that must not depend on the session's zone."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerflow.plans import leads, monitoring
from ledgerflow.sources.requests import land_requests
from ledgerflow.streaming import balances, sla
from tests.builders import table
from tests.compare import assert_same_rows, spark_rows
from tests.test_streaming import _postings, split_root


def newer_half_first(root):
    """A folder with only the newer half of the request log, and a function that adds the older half."""
    folder = split_root(root, 2, upto=0)
    log = pq.read_table(os.path.join(root, "api_requests.parquet")).sort_by("received_at")
    half, out = log.num_rows // 2, os.path.join(folder, "api_requests.parquet")
    pq.write_table(log.slice(half), os.path.join(out, "a.parquet"))
    return folder, lambda: pq.write_table(log.slice(0, half), os.path.join(out, "b.parquet"))


def test_balances_count_approvals_that_come_late(spark, root):
    run, (folder, add_older) = uuid.uuid4().hex, newer_half_first(root)
    balances.stream_customer_balances(spark, folder, run_id=run)
    add_older()
    assert_same_rows(spark_rows(balances.stream_customer_balances(spark, folder, run_id=run)), _postings(spark, root))


def test_breaches_of_a_resumed_run_equal_one_run(spark, root):
    folder, run = split_root(root, 1, upto=0), uuid.uuid4().hex
    os.unlink(os.path.join(folder, "leads.parquet"))
    rows = pq.read_table(os.path.join(root, "leads.parquet"))
    out, odd = os.path.join(folder, "leads.parquet"), [i % 2 == 1 for i in range(rows.num_rows)]
    os.makedirs(out)
    pq.write_table(rows.filter(pa.array(odd)), os.path.join(out, "a.parquet"))
    sla.stream_sla_breaches(spark, folder, run_id=run, delay="90 days", close=False)
    pq.write_table(rows.filter(pa.array([not x for x in odd])), os.path.join(out, "b.parquet"))
    got = sla.stream_sla_breaches(spark, folder, run_id=run, delay="90 days")
    assert_same_rows(spark_rows(got), spark_rows(sla.stream_sla_breaches(spark, root)))


def test_json_bodies_may_start_with_white_space(spark):
    rows = [{"request_id": i, "route": "invoices/approve", "body": body, "received_at": dt.datetime(2026, 1, 1)}
            for i, body in enumerate(['\n\t {"invoice_id": 5}', '[1]', '"{"', '{"invoice_id": 5'])]
    got = {r.request_id: r.accepted for r in land_requests(table(spark, "api_requests", rows)).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False}


def test_departments_that_share_a_name_classify_a_lead_once(spark):
    departments = table(spark, "departments", [{"id": 7, "name": "Visa"}, {"id": 3, "name": "Visa"}])
    rows = table(spark, "leads", [{"id": 1, "source": "Website", "service_type": "Visa"}])
    assert [tuple(r) for r in leads.classify_leads(rows, departments).collect()] == [(1, 3)]


def test_response_times_ignore_clock_changes_of_the_session_zone(spark):
    assigned = table(spark, "leads", [{"id": 1, "assigned_to": 2, "assigned_at": dt.datetime(2026, 3, 8, 1, 45)}])
    notes = table(spark, "lead_notes", [{"id": 1, "lead_id": 1, "commented_by": 2, "created_at": dt.datetime(2026, 3, 8, 3, 0)}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert monitoring.lead_response_times(assigned, notes).first().response_seconds == 4500
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
