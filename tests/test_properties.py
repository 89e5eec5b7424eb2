"""Properties of the operators and plans, with Hypothesis-generated inputs."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators.asof import next_event
from ledgerflow.operators.ranking import id_bucket, rank_within, time_bucket
from tests.compare import assert_same_rows, spark_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2026, 6, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 500), st.integers(0, 10_000)),
    min_size=0, max_size=60)


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 7, 50, 100_000]))
def test_rank_within_equals_row_number(spark, rows, width):
    data = [(g, BASE + dt.timedelta(minutes=m), i) for i, (g, m, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, t timestamp_ntz, id long")
    ranked = rank_within(df, ["g"], [F.asc("t"), F.asc("id")], time_bucket("t", width * 60), "r")
    got = {r.id: r.r for r in ranked.collect()}
    want = {}
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))
        want.update({d[2]: k for k, d in enumerate(members, start=1)})
    assert got == want


@SETTINGS
@given(ids=st.lists(st.integers(1, 10_000), unique=True, max_size=50), width=st.sampled_from([1, 13, 10**6]))
def test_global_rank_has_no_gaps(spark, ids, width):
    df = spark.createDataFrame([(i,) for i in ids], "request_id long")
    ranked = rank_within(df, [], [F.asc("request_id")], id_bucket("request_id", width), "r")
    got = sorted((r.request_id, r.r) for r in ranked.collect())
    assert [r for _, r in got] == list(range(1, len(ids) + 1))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 3000)), max_size=40),
       events=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 3000)), max_size=15),
       bucket=st.sampled_from([60, 600, 36_000]))
def test_next_event_equals_search(spark, rows, events, bucket):
    r = spark.createDataFrame([(i, k, BASE + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(rows)],
                              "rid long, k long, t timestamp_ntz")
    e = spark.createDataFrame([(j, k, BASE + dt.timedelta(minutes=m)) for j, (k, m) in enumerate(events)],
                              "eid long, k long, et timestamp_ntz")
    out = next_event(r, e, ["k"], "t", "et", "eid", "nx", bucket)
    got = {x.rid: (x.nx.id if x.nx is not None else None) for x in out.collect()}
    want = {}
    for i, (k, m) in enumerate(rows):
        later = sorted((em, j) for j, (ek, em) in enumerate(events) if ek == k and em >= m)
        want[i] = later[0][1] if later else None
    assert got == want


@pytest.mark.parametrize("name", ["customer_ledger", "assign_round_robin", "department_backlog",
                                  "register_customers", "sla_sweep_run", "presence_drain_run",
                                  "invoice_approval_run", "lead_intake_run"])
def test_results_do_not_depend_on_partitioning(spark, root, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, one)


PYTHON_FOLDS = {"sla_sweep_run", "presence_drain_run"}
BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and n not in {"Tables", "DataFrame", "SparkSession"} and not n.startswith("stream_")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm(spark, small_root, name):
    df = getattr(jobs, name)(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_FOLDS:
        assert "FlatMapGroupsInPandas" not in plan and "FlatMapCoGroupsInPandas" not in plan


@SETTINGS
@given(n=st.integers(0, 60), page=st.integers(1, 5), limit=st.integers(1, 12))
def test_paginate_matches_slicing(spark, n, page, limit):
    from ledgerflow.operators.paging import paginate
    data = [(i, BASE + dt.timedelta(minutes=(i * 7) % 13)) for i in range(n)]
    df = spark.createDataFrame(data, "id long, t timestamp_ntz")
    got = paginate(df, [F.desc("t"), F.desc("id")], page, limit, overall_pos=True).collect()
    ordered = sorted(data, key=lambda r: (r[1], r[0]), reverse=True)
    want = ordered[(page - 1) * limit: page * limit]
    assert [r.id for r in sorted(got, key=lambda r: r.pos)] == [w[0] for w in want]
    assert [r.pos for r in sorted(got, key=lambda r: r.pos)] == list(range((page - 1) * limit + 1,
                                                                          (page - 1) * limit + len(want) + 1))
    assert all(r.total == n and r.pages == -(-n // limit) for r in got)
