"""Routing: worked cases and a plain sequential model of the SLA sweep on whole tables."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import routing
from ledgerflow.sources.tables import read_table
from tests.builders import table

AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0)


def _staff(spark, rows):
    return table(spark, "department_staff", [
        {"id": i, "department_id": d, "staff_id": s, "last_assigned_at": last, "is_online": on}
        for i, (d, s, last, on) in enumerate(rows, start=1)])


def _flags(spark, rows):
    return table(spark, "agent_red_flags", [
        {"id": i, "staff_id": s, "lead_id": 0, "flag_date": d, "created_at": AS_OF}
        for i, (s, d) in enumerate(rows, start=1)])


def test_round_robin_rotation_and_next_batch(spark):
    staff = _staff(spark, [(1, 11, None, True), (1, 12, dt.datetime(2026, 6, 30, 9), True),
                           (1, 13, dt.datetime(2026, 6, 30, 8), True), (1, 14, None, False),
                           (1, 15, None, True)])
    flags = _flags(spark, [(15, dt.date(2026, 6, 30))] * 3)
    leads = table(spark, "leads", [
        {"id": i, "department_id": 1, "created_at": dt.datetime(2026, 6, 1, i), "source": "Website",
         "status": "New", "interested_countries": []} for i in range(1, 6)])
    run = routing.assign_round_robin(leads, staff, flags, "2026-06-30 12:00:00")
    got = [r.assigned_to for r in run.result.orderBy("lead_id").collect()]
    assert got == [11, 13, 12, 11, 13]
    # A later batch continues the rotation from the stamped agents.
    next_staff = run.snapshots["department_staff"]
    more = table(spark, "leads", [{"id": 9, "department_id": 1, "created_at": dt.datetime(2026, 6, 30, 13),
                                   "source": "Website", "status": "New", "interested_countries": []}])
    run2 = routing.assign_round_robin(more, next_staff, flags, "2026-06-30 13:00:00")
    assert [r.assigned_to for r in run2.result.collect()] == [12]


def test_round_robin_loads_differ_by_at_most_one(spark, root):
    t_leads = read_table(spark, root, "leads")
    t_staff = read_table(spark, root, "department_staff")
    t_flags = read_table(spark, root, "agent_red_flags")
    res = routing.assign_round_robin(t_leads, t_staff, t_flags).result
    loads = res.groupBy("department_id", "assigned_to").count().toPandas()
    spread = loads.groupby("department_id")["count"].agg(lambda c: c.max() - c.min())
    assert (spread <= 1).all()


def test_sweep_worked_case(spark):
    staff = _staff(spark, [(1, 11, None, True), (1, 12, None, True)])
    flags = _flags(spark, [(11, dt.date(2026, 6, 30)), (11, dt.date(2026, 6, 30))])
    base = {"status": "New", "red_flag_triggered": False, "source": "Website", "interested_countries": [],
            "created_at": dt.datetime(2026, 6, 30, 9), "assigned_at": dt.datetime(2026, 6, 30, 10),
            "sla_deadline": dt.datetime(2026, 6, 30, 10, 30)}
    leads = table(spark, "leads", [
        {**base, "id": 1, "assigned_to": 11, "department_id": 1},
        {**base, "id": 2, "assigned_to": 12, "department_id": 1},
        {**base, "id": 3, "assigned_to": 12, "department_id": None}])
    notes = table(spark, "lead_notes", [])
    run = routing.sla_sweep(leads, notes, staff, flags, "2026-06-30 12:00:00")
    got = {r.lead_id: (r.flagged_staff_id, r.new_assignee, r.marked) for r in run.result.collect()}
    assert got == {1: (11, 12, False), 2: (12, None, True), 3: (12, None, True)}
    counts = run.extras["counts"].collect()[0]
    assert (counts.checked, counts.flagged, counts.reassigned) == (3, 3, 1)
    # A later sweep of the day reads the new flags: 11 was flagged for the third time and gets no lead.
    later = {**base, "id": 4, "assigned_to": 12, "department_id": 1}
    next_flags = run.snapshots["agent_red_flags"]
    assert sorted(r.id for r in next_flags.collect()) == [1, 2, 3, 4, 5]
    again = routing.sla_sweep(table(spark, "leads", [later]), notes, run.snapshots["department_staff"], next_flags,
                              "2026-06-30 13:00:00")
    assert [(r.lead_id, r.new_assignee, r.marked) for r in again.result.collect()] == [(4, None, True)]


def _pandas(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()


def _sequential_sweep(root):
    """The sweep exactly as described, one breach at a time, in plain pandas and Python."""
    leads = _pandas(root, "leads")
    notes = _pandas(root, "lead_notes")
    staff = _pandas(root, "department_staff")
    flags = _pandas(root, "agent_red_flags")
    cand = leads[(leads.sla_deadline < AS_OF) & leads.red_flag_triggered.eq(False)
                 & leads.assigned_to.notna() & (leads.status == "New")]
    breaches = []
    for lead in cand.itertuples(index=False):
        own = notes[(notes.lead_id == lead.id) & (notes.commented_by == lead.assigned_to)
                    & (notes.created_at > lead.assigned_at)]
        if own.empty:
            breaches.append(lead)
    breaches.sort(key=lambda r: r.id)
    today = AS_OF.date()
    counts = flags[flags.flag_date == today].groupby("staff_id").size().to_dict()
    stamps = {(int(r.department_id), int(r.staff_id)): (None if pd.isna(r.last_assigned_at) else r.last_assigned_at)
              for r in staff.itertuples(index=False)}
    online = {(int(r.department_id), int(r.staff_id)): bool(r.is_online) if not pd.isna(r.is_online) else False
              for r in staff.itertuples(index=False)}
    out = {}
    for pos, b in enumerate(breaches):
        agent = int(b.assigned_to)
        counts[agent] = counts.get(agent, 0) + 1
        if pd.isna(b.department_id):
            out[int(b.id)] = (agent, None, True)
            continue
        dep = int(b.department_id)
        cands = [s for (d, s) in stamps if d == dep and online[(d, s)] and s != agent and counts.get(s, 0) < 3]
        if not cands:
            out[int(b.id)] = (agent, None, True)
            continue
        pick = min(cands, key=lambda s: (stamps[(dep, s)] is not None, stamps[(dep, s)] or dt.datetime.min, s))
        stamps[(dep, pick)] = AS_OF + dt.timedelta(microseconds=pos)
        out[int(b.id)] = (agent, pick, False)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sweep_matches_sequential_model(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    t = {n: read_table(spark, folder, n) for n in ("leads", "lead_notes", "department_staff", "agent_red_flags")}
    res = routing.sla_sweep(t["leads"], t["lead_notes"], t["department_staff"], t["agent_red_flags"]).result
    got = {r.lead_id: (r.flagged_staff_id, r.new_assignee, r.marked) for r in res.collect()}
    assert got == _sequential_sweep(folder)


def test_drain_backlog_only_touches_departments_of_logins(spark):
    staff = _staff(spark, [(1, 11, None, False), (1, 12, dt.datetime(2026, 6, 30, 9), True),
                           (2, 13, None, True)])
    flags = _flags(spark, [])
    base = {"source": "Website", "status": "New", "interested_countries": []}
    leads = table(spark, "leads", [
        {**base, "id": 1, "department_id": 1, "created_at": dt.datetime(2026, 6, 1)},
        {**base, "id": 2, "department_id": 1, "created_at": dt.datetime(2026, 6, 2)},
        {**base, "id": 3, "department_id": 2, "created_at": dt.datetime(2026, 6, 3)}])
    run = routing.drain_backlog(leads, staff, flags, "2026-06-30 12:00:00", logins=[11])
    got = {r.lead_id: r.assigned_to for r in run.result.collect()}
    assert got == {1: 11, 2: 12}
    assert routing.drain_backlog(leads, staff, flags, "2026-06-30 12:00:00").result.count() == 0


def _sequential_drain(changes, staff, leads, flags):
    """Presence requests applied one at a time; each login drains the department's waiting leads
    as a backlog drain at that moment: lead k to agent k mod n of the agents ranked by last
    assignment (never assigned first, then id)."""
    day_us = 86_400_000_000

    def us(x):
        return None if x is None or pd.isna(x) else int(pd.Timestamp(x).value // 1000)

    absent = {(r.staff_id, r.flag_date) for r in flags.groupby(["staff_id", "flag_date"]).size()
              .reset_index(name="n").itertuples() if r.n >= 3}
    out = {}
    for dep in staff.department_id.unique():
        members = staff[staff.department_id == dep]
        online = {int(r.staff_id): r.is_online is True or r.is_online == 1 for r in members.itertuples()}
        stamps = {int(r.staff_id): us(r.last_assigned_at) for r in members.itertuples()}
        waiting = sorted((us(r.created_at), int(r.id)) for r in leads.itertuples()
                         if pd.isna(r.assigned_to) and r.department_id == dep)
        evs = changes[changes.department_id == dep].sort_values(["received_at", "request_id"])
        for ev in evs.itertuples():
            s, t = int(ev.staff_id), us(ev.received_at)
            online[s] = bool(ev.is_online)
            if not ev.is_online:
                continue
            day = (dt.date(1970, 1, 1) + dt.timedelta(days=t // day_us))
            elig = [m for m, on in online.items() if on and (m, day) not in absent]
            if not elig:
                continue
            order = sorted(elig, key=lambda m: (stamps[m] is not None, stamps[m] or 0, m))
            keep, k = [], 0
            for created, lead in waiting:
                if created > t:
                    keep.append((created, lead))
                    continue
                pick = order[k % len(order)]
                stamps[pick] = t + k
                k += 1
                out[lead] = (int(ev.request_id), pick)
            waiting = keep
    return out


@pytest.fixture(params=["UTC", "Asia/Kolkata", "America/New_York"])
def session_zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_presence_drain_uses_the_days_of_the_tables_in_every_session_zone(spark, session_zone):
    staff = _staff(spark, [(1, 11, None, False), (1, 12, None, True)])
    flags = _flags(spark, [(12, dt.date(2026, 3, 8))] * 3)
    users = table(spark, "users", [{"id": 11, "email": "a@example.com"}])
    # 02:30 does not exist that day in New York; the tables' times know no zone.
    log = table(spark, "api_requests", [
        {"request_id": 1, "received_at": dt.datetime(2026, 3, 8, 2, 30), "route": "staff/presence",
         "body": '{"email": "a@example.com", "is_online": true}'},
        {"request_id": 2, "received_at": dt.datetime(2026, 3, 8, 23, 30), "route": "staff/presence",
         "body": '{"email": "a@example.com", "is_online": true}'}])
    base = {"source": "Website", "status": "New", "interested_countries": [], "department_id": 1}
    leads = table(spark, "leads", [{**base, "id": 1, "created_at": dt.datetime(2026, 3, 8, 2, 15)},
                                   {**base, "id": 2, "created_at": dt.datetime(2026, 3, 8, 3, 15)},
                                   {**base, "id": 3, "created_at": dt.datetime(2026, 3, 8, 3, 20)}])
    rows = routing.presence_drain(log, users, staff, leads, flags).result.selectExpr(
        "lead_id", "assigned_to", "cast(assigned_at as string) as at").collect()
    assert sorted(map(tuple, rows)) == [(1, 11, "2026-03-08 02:30:00"), (2, 11, "2026-03-08 23:30:00"),
                                        (3, 11, "2026-03-08 23:30:00")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_presence_drain_matches_sequential_model(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    t = {n: read_table(spark, folder, n) for n in ("api_requests", "users", "department_staff", "leads",
                                                   "agent_red_flags")}
    run = routing.presence_drain(t["api_requests"], t["users"], t["department_staff"], t["leads"],
                                 t["agent_red_flags"])
    got = {r.lead_id: (r.request_id, r.assigned_to) for r in run.result.collect()}
    changes = routing.presence_changes(t["api_requests"], t["users"], t["department_staff"]).toPandas()
    want = _sequential_drain(changes, _pandas(folder, "department_staff"), _pandas(folder, "leads"),
                             _pandas(folder, "agent_red_flags"))
    assert got == want


def test_a_drain_lists_only_the_agents_whose_turn_comes():
    members = [(1, "member", s, None, s, True) for s in range(1, 41)]
    logins = [(1, "event", s, 100 + s, 1000 * s, True) for s in range(1, 41)]
    drained = [(1, "drain", 2, 100 + s, None, None) for s in range(1, 41)]
    rows = routing._drain_orders(pd.DataFrame(members + logins + drained, columns=["department_id", "kind", "a", "b", "t", "flag"]))
    assert [list(a) for a in rows.agents if a is not None] == [[1 + i % 40, 2 + i % 40] for i in range(0, 80, 2)]
