"""Appends that a rerun must not double: notices in the outbox, and hand-overs in the assignment history."""

import os

from ledgerflow import jobs
from ledgerflow.plans import leads, routing
from ledgerflow.sources.outbox import Outbox
from ledgerflow.sources.tables import Tables


def test_notices_are_posted_once(spark, small_root, tmp_path):
    folder = str(tmp_path / "outbox")
    first = jobs.post_notices(spark, small_root, folder).groupBy("kind").count().collect()
    want = {"approval": jobs.approval_notices(spark, small_root).count(), "quote": jobs.quote_notices(spark, small_root).count(),
            "reminder": jobs.reminder_notices(spark, small_root).count()}
    assert {r.kind: r["count"] for r in first} == {k: n for k, n in want.items() if n} and sum(want.values())
    assert jobs.post_notices(spark, small_root, folder).count() == sum(want.values())


def test_unfinished_appends_do_not_count(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    notices = spark.createDataFrame([(1, "a@x"), (1, "a@x"), (2, None)], "id bigint, email string")
    outbox.append("quote", notices, "id")
    (part,) = [d for d in os.scandir(tmp_path / "outbox")]
    os.rename(f"{part.path}/_SUCCESS", f"{part.path}/_STARTED")
    assert outbox.read().count() == 0
    outbox.append("quote", notices, "id")
    outbox.append("reminder", notices, "id")
    assert sorted((r.kind, r.about) for r in outbox.read().collect()) == [("quote", 1), ("quote", 2), ("reminder", 1), ("reminder", 2)]


def test_hand_overs_reach_the_next_history(spark, small_root):
    t = Tables(spark, small_root)
    run = routing.assign_round_robin(t.leads, t.department_staff, t.agent_red_flags)
    before, handed = t.lead_assignment_history.count(), run.result.count()
    history = routing.append_history(t.lead_assignment_history, run)
    assert handed and history.count() == before + handed == history.select("id").distinct().count()
    notices = leads.new_assignments(history, run.snapshots["leads"]).result.count()
    assert notices == leads.new_assignments(t.lead_assignment_history, t.leads).result.count() + handed
