"""Lead routing: round-robin assignment, presence, manual assignment, SLA sweep and login drains.

Round robin has a closed form while the eligible agents stay the same: rank the agents of a
department 0..n-1 by (last_assigned_at NULLS FIRST, staff_id) and the waiting leads 0..k by
(created_at, id); lead k goes to agent k mod n. That is an equi-join, with leads ranked by the
two-phase ``rank_within`` so that a department holding most of the backlog is still ranked by many
tasks.

The SLA sweep and the presence drain are sequential: who is eligible changes as the fold goes.
Departments never share state once each agent's absence cut-off is known, so the fold runs per
department in ``cogroup().applyInPandas`` over narrow integer columns, and everything around it
(breach detection, flag counting, joins) stays in the JVM.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import LEAD_AS_OF, epoch_micros, from_epoch_micros, ts
from ledgerflow.operators.asof import next_event
from ledgerflow.operators.ranking import id_bucket, rank_within, time_bucket
from ledgerflow.plans.leads import SLA_MINUTES, department_backlog, eligible_agents, sla_breaches
from ledgerflow.plans.ledger import Run
from ledgerflow.session import materialize, ship_package
from ledgerflow.sources.requests import commands

ABSENT_AFTER_FLAGS = 3
ASSIGNMENT_COLUMNS = ("lead_id", "department_id", "assigned_to", "assigned_at", "sla_deadline")


def _deadline(at: Column) -> Column:
    return at + F.expr(f"INTERVAL {SLA_MINUTES} MINUTES")


def rotate(backlog: DataFrame, agents: DataFrame, as_of: str) -> DataFrame:
    """Assign ranked ``backlog`` rows (department_id, id, pos) to ``agents`` in rotation.

    Departments without agents keep their leads. Adds ``k`` (0-based position) for stamping.
    """
    order = Window.partitionBy("department_id").orderBy(F.asc_nulls_first("last_assigned_at"), F.asc("staff_id"))
    ranked = agents.select("department_id", "staff_id", "last_assigned_at").withColumn(
        "slot", F.row_number().over(order) - 1)
    sizes = agents.groupBy("department_id").agg(F.count(F.lit(1)).alias("_n"))
    b = backlog.join(sizes, "department_id", "inner").withColumn("k", F.col("pos") - 1)
    b = b.withColumn("slot", F.col("k") % F.col("_n"))
    j = b.join(ranked, ["department_id", "slot"], "inner")
    at = ts(as_of)
    return j.select(F.col("id").alias("lead_id"), "department_id", F.col("staff_id").alias("assigned_to"),
                    at.alias("assigned_at"), _deadline(at).alias("sla_deadline"), "k")


def stamp_agents(department_staff: DataFrame, assigned: DataFrame, as_of: str) -> DataFrame:
    """Next department_staff: each used membership's last_assigned_at becomes as_of + k microseconds
    of its last lead, so the rotation carries on in the next batch."""
    last = (assigned.groupBy("department_id", F.col("assigned_to").alias("staff_id"))
            .agg(F.max("k").alias("_k")))
    j = department_staff.join(last, ["department_id", "staff_id"], "left")
    stamp = from_epoch_micros(epoch_micros(ts(as_of)) + F.col("_k"))
    return j.select(*[F.when(F.col("_k").isNotNull(), stamp).otherwise(F.col(c)).alias(c)
                      if c == "last_assigned_at" else F.col(c) for c in department_staff.columns])


def assign_to_leads(leads: DataFrame, assigned: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Next leads snapshot: assigned leads get assignee, times, department and a cleared flag."""
    a = assigned.select(F.col("lead_id").alias("_lid"), F.col("assigned_to").alias("_to"),
                        F.col("assigned_at").alias("_at"), F.col("sla_deadline").alias("_dl"),
                        F.col("department_id").alias("_dep"), *[c.alias(f"_x_{n}") for n, c in (extra or {}).items()])
    j = leads.join(a, leads["id"] == a["_lid"], "left")
    hit = F.col("_lid").isNotNull()
    repl = {"assigned_to": "_to", "assigned_at": "_at", "sla_deadline": "_dl", "department_id": "_dep"}
    repl.update({n: f"_x_{n}" for n in (extra or {})})
    cols = []
    for c in leads.columns:
        if c in repl:
            cols.append(F.when(hit, F.col(repl[c])).otherwise(leads[c]).alias(c))
        elif c == "red_flag_triggered":
            cols.append(F.when(hit, F.lit(False)).otherwise(leads[c]).alias(c))
        else:
            cols.append(leads[c])
    return j.select(*cols)


def history_rows(assigned: DataFrame, reason: str, assigned_by: Column | None = None) -> DataFrame:
    """Assignment history rows for ``assigned`` (lead_id, assigned_to, assigned_at)."""
    return assigned.select(
        F.col("lead_id"), F.lit(None).cast("string").alias("branch"), F.col("assigned_to"),
        (assigned_by if assigned_by is not None else F.lit(None).cast("bigint")).alias("assigned_by"),
        F.col("assigned_at").alias("assigned_date"), F.lit(reason).alias("reason"),
        F.lit(False).alias("notified"))


def append_history(lead_assignment_history: DataFrame, run: Run) -> DataFrame:
    """Next lead_assignment_history: the run's hand-overs follow the stored ones with ids of their own."""
    new = run.extras["history"]
    top = lead_assignment_history.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    order = [F.col("lead_id"), F.col("assigned_date"), F.col("assigned_to")]
    ranked = rank_within(new, [], order, id_bucket("lead_id"), "_rank").withColumn("id", top + F.col("_rank"))
    receipts = F.array().cast(lead_assignment_history.schema["receipts"].dataType)
    return lead_assignment_history.unionByName(ranked.withColumn("receipts", receipts).select(*lead_assignment_history.columns))


def assign_round_robin(leads: DataFrame, department_staff: DataFrame, agent_red_flags: DataFrame,
                       as_of: str = LEAD_AS_OF, reason: str = "auto_round_robin") -> Run:
    """Every waiting lead to its department's eligible agents in rotation, with a fresh deadline."""
    backlog = department_backlog(leads)
    agents = eligible_agents(department_staff, agent_red_flags, F.to_date(ts(as_of)))
    assigned = rotate(backlog, agents, as_of)
    return Run(result=assigned.select(*ASSIGNMENT_COLUMNS),
               snapshots={"leads": assign_to_leads(leads, assigned),
                          "department_staff": stamp_agents(department_staff, assigned, as_of)},
               extras={"history": history_rows(assigned, reason)})


def presence_changes(api_requests: DataFrame, users: DataFrame, department_staff: DataFrame) -> DataFrame:
    """Every (presence request, membership) pair the request reaches through an exact email match."""
    req = commands(api_requests, "staff/presence")
    u = users.select(F.col("id").alias("staff_id"), F.col("email").alias("_email"))
    matched = req.join(u, req["email"] == u["_email"], "inner")
    return matched.join(department_staff.select("department_id", "staff_id"), "staff_id", "inner").select(
        "request_id", "received_at", "department_id", "staff_id", "is_online")


def apply_presence(api_requests: DataFrame, users: DataFrame, department_staff: DataFrame) -> Run:
    """is_online of each reached membership from its latest matching request."""
    ch = presence_changes(api_requests, users, department_staff)
    per = (ch.groupBy("department_id", "staff_id")
           .agg(F.max_by("is_online", "request_id").alias("is_online")))
    j = department_staff.join(per.withColumnRenamed("is_online", "_on"), ["department_id", "staff_id"], "left")
    nxt = j.select(*[F.when(F.col("_on").isNotNull(), F.col("_on")).otherwise(F.col(c)).alias(c)
                     if c == "is_online" else F.col(c) for c in department_staff.columns])
    return Run(result=per, snapshots={"department_staff": nxt})


def drain_backlog(leads: DataFrame, department_staff: DataFrame, agent_red_flags: DataFrame,
                  as_of: str = LEAD_AS_OF, logins: Sequence[int] = ()) -> Run:
    """Agents logging in at ``as_of`` come online; their departments' whole backlog is assigned
    among every agent then eligible."""
    spark = leads.sparkSession
    who = spark.createDataFrame([(int(s),) for s in logins], "staff_id bigint").withColumn("_login", F.lit(True))
    staff = department_staff.join(who, "staff_id", "left")
    staff_now = staff.select(*[F.when(F.col("_login").isNotNull(), F.lit(True)).otherwise(F.col(c)).alias(c)
                               if c == "is_online" else F.col(c) for c in department_staff.columns])
    affected = staff.filter(F.col("_login").isNotNull()).select("department_id").distinct()
    backlog = department_backlog(leads).join(affected, "department_id", "left_semi")
    agents = eligible_agents(staff_now, agent_red_flags, F.to_date(ts(as_of)))
    assigned = rotate(backlog, agents, as_of)
    return Run(result=assigned.select(*ASSIGNMENT_COLUMNS),
               snapshots={"leads": assign_to_leads(leads, assigned),
                          "department_staff": stamp_agents(staff_now, assigned, as_of)},
               extras={"history": history_rows(assigned, "auto_round_robin_on_login")})


def manual_assignment_run(api_requests: DataFrame, leads: DataFrame, department_staff: DataFrame,
                          agent_red_flags: DataFrame) -> Run:
    """Bulk manual assignments, refused for an agent with three or more flags that day.

    Being offline is no bar. Per lead the latest unrefused request wins.
    """
    req = commands(api_requests, "leads/assign")
    flags = (agent_red_flags.groupBy(F.col("staff_id").alias("_fs"), F.col("flag_date").alias("_fd"))
             .agg(F.count(F.lit(1)).alias("_flags")))
    r = req.join(flags, (req["staff_id"] == flags["_fs"]) & (F.to_date(req["received_at"]) == flags["_fd"]), "left")
    refused_cond = F.coalesce(F.col("_flags"), F.lit(0)) >= ABSENT_AFTER_FLAGS
    refused = r.filter(refused_cond).select("request_id", "staff_id", F.lit("agent absent").alias("reason"))
    ok = r.filter(~refused_cond).select("request_id", "received_at", "actor_id", "branch", "staff_id",
                                        F.explode(F.array_distinct("lead_ids")).alias("lead_id"))
    ok = ok.filter(F.col("lead_id").isNotNull())
    per = (ok.groupBy("lead_id").agg(F.max_by(F.struct("request_id", "received_at", "actor_id", "branch", "staff_id"),
                                              "request_id").alias("_w")))
    existing = per.join(leads.select(F.col("id").alias("lead_id")), "lead_id", "left_semi")
    home = department_staff.groupBy(F.col("staff_id").alias("_hs")).agg(F.min("department_id").alias("_home"))
    j = existing.join(home, F.col("_w.staff_id") == home["_hs"], "left")
    at = F.col("_w.received_at")
    result = j.select("lead_id", F.col("_w.staff_id").alias("assigned_to"), F.col("_w.actor_id").alias("assigned_by"),
                      F.col("_w.branch").alias("branch"), at.alias("assigned_at"), _deadline(at).alias("sla_deadline"),
                      F.col("_home").alias("department_id"))
    history = (ok.join(leads.select(F.col("id").alias("lead_id")), "lead_id", "left_semi")
               .select("lead_id", "branch", F.col("staff_id").alias("assigned_to"),
                       F.col("actor_id").alias("assigned_by"), F.col("received_at").alias("assigned_date"),
                       F.lit("manual").alias("reason"), F.lit(False).alias("notified")))
    nxt = assign_to_leads(leads, result, {"assigned_by": F.col("assigned_by"), "branch": F.col("branch")})
    return Run(result=result, snapshots={"leads": nxt}, extras={"history": history, "refused": refused})


# Sequential sweep --------------------------------------------------------------------------------

SWEEP_COLUMNS = ["lead_id", "department_id", "position", "flagged_staff_id", "new_assignee", "marked", "new_stamp"]
SWEEP_OUT = ("lead_id long, department_id long, position long, flagged_staff_id long, new_assignee long, "
             "marked boolean, new_stamp long")


def _sweep_group(_key, breaches: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Hand over one department's breaches in lead order, each to the agent at the head of the queue.

    ``breaches``: lead_id, department_id, assigned_to, position. ``members``: staff_id, online, stamp (epoch
    microseconds, NULL when never assigned) and cutoff (lead id from which the agent is absent).
    """
    by_staff = {int(m.staff_id): m for m in members.itertuples(index=False)}
    queue = [(not pd.isna(m.stamp), 0 if pd.isna(m.stamp) else int(m.stamp), staff)
             for staff, m in by_staff.items() if m.online]
    heapq.heapify(queue)
    out = []
    for row in breaches.sort_values("lead_id").itertuples(index=False):
        lead, flagged, position = int(row.lead_id), int(row.assigned_to), int(row.position)
        own, chosen = None, None
        while queue and chosen is None:
            head = heapq.heappop(queue)
            cutoff = by_staff[head[2]].cutoff
            if not pd.isna(cutoff) and lead >= cutoff:
                continue  # absent for the rest of the day
            if head[2] == flagged:
                own = head
            else:
                chosen = head[2]
        if own:
            heapq.heappush(queue, own)
        stamp = None
        if chosen is not None:
            stamp = int(by_staff[chosen].as_of) + position
            heapq.heappush(queue, (True, stamp, chosen))
        out.append((lead, int(row.department_id), position, flagged, chosen, chosen is None, stamp))
    return pd.DataFrame(out, columns=SWEEP_COLUMNS)


def sla_sweep(leads: DataFrame, lead_notes: DataFrame, department_staff: DataFrame,
              agent_red_flags: DataFrame, as_of: str = LEAD_AS_OF) -> Run:
    """Flag the agent of each breach in lead id order and hand the lead to the next eligible other
    agent of its department; with none, mark the lead.

    Who is flagged never depends on a pick, so each agent's absence cut-off (the lead id at which
    its flags on the day reach three, counting this sweep's) is computed up front with a
    partitioned rank; then the rotation is folded per department. The next ``agent_red_flags`` holds
    the new flags, so that a later sweep of the day counts them.
    """
    ship_package(leads.sparkSession)
    at = ts(as_of)
    today = F.to_date(at)
    breaches = sla_breaches(leads, lead_notes, as_of).select(
        F.col("id").alias("lead_id"), "assigned_to", "department_id")
    positioned = materialize(rank_within(breaches, [], [F.col("lead_id").asc()], id_bucket("lead_id"), "position")
                             .withColumn("position", F.col("position") - 1))
    existing = (agent_red_flags.filter(F.col("flag_date") == today).groupBy("staff_id")
                .agg(F.count(F.lit(1)).alias("_e")))
    per_agent = rank_within(positioned, ["assigned_to"], [F.col("lead_id").asc()], id_bucket("lead_id"), "_j")
    counted = per_agent.join(existing, per_agent["assigned_to"] == existing["staff_id"], "left")
    cutoffs = (counted.groupBy(F.col("assigned_to").alias("staff_id"))
               .agg(F.min(F.when(F.coalesce("_e", F.lit(0)) + F.col("_j") >= ABSENT_AFTER_FLAGS, F.col("lead_id")))
                    .alias("_c")))
    already = existing.filter(F.col("_e") >= ABSENT_AFTER_FLAGS).select("staff_id", F.lit(-(1 << 62)).alias("_pre"))
    members = (department_staff.join(cutoffs, "staff_id", "left").join(already, "staff_id", "left")
               .select("department_id", "staff_id",
                       F.col("is_online").eqNullSafe(F.lit(True)).alias("online"),
                       epoch_micros("last_assigned_at").alias("stamp"),
                       F.coalesce("_pre", "_c").alias("cutoff"),
                       epoch_micros(at).alias("as_of")))
    with_dep = positioned.filter(F.col("department_id").isNotNull())
    folded = (with_dep.select("department_id", "lead_id", "assigned_to", "position")
              .groupBy("department_id")
              .cogroup(members.groupBy("department_id"))
              .applyInPandas(_sweep_group, SWEEP_OUT))
    orphans = positioned.filter(F.col("department_id").isNull()).select(
        "lead_id", "department_id", "position", F.col("assigned_to").alias("flagged_staff_id"), F.lit(None).cast("bigint").alias("new_assignee"),
        F.lit(True).alias("marked"), F.lit(None).cast("bigint").alias("new_stamp"))
    outcome = folded.unionByName(orphans)
    result = outcome.select("lead_id", "flagged_staff_id", "new_assignee", "marked")
    moved = outcome.filter(F.col("new_assignee").isNotNull()).select(
        "lead_id", "department_id", F.col("new_assignee").alias("assigned_to"), at.alias("assigned_at"),
        _deadline(at).alias("sla_deadline"))
    marked = outcome.filter(F.col("marked")).select(F.col("lead_id").alias("_mid"))
    nxt = assign_to_leads(leads, moved)
    nxt = nxt.join(marked, nxt["id"] == marked["_mid"], "left").select(*[
        F.when(F.col("_mid").isNotNull(), F.lit(True)).otherwise(F.col(c)).alias(c) if c == "red_flag_triggered"
        else F.col(c) for c in leads.columns])
    last_id = agent_red_flags.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    flags = positioned.select((last_id + F.col("position") + 1).alias("id"), F.col("assigned_to").alias("staff_id"),
                              "lead_id", today.alias("flag_date"), at.alias("created_at"))
    counts = outcome.agg(F.count(F.lit(1)).alias("checked"), F.count(F.lit(1)).alias("flagged"),
                         F.count("new_assignee").alias("reassigned"))
    stamps = (outcome.filter(F.col("new_assignee").isNotNull())
              .groupBy("department_id", F.col("new_assignee").alias("staff_id"))
              .agg(F.max("new_stamp").alias("_s")))
    staff = department_staff.join(stamps, ["department_id", "staff_id"], "left").select(*[
        F.when(F.col("_s").isNotNull(), from_epoch_micros("_s"))
        .otherwise(F.col(c)).alias(c)
        if c == "last_assigned_at" else F.col(c) for c in department_staff.columns])
    return Run(result=result, snapshots={"leads": nxt, "department_staff": staff,
                                         "agent_red_flags": agent_red_flags.unionByName(flags)},
               extras={"history": history_rows(moved, "auto_shuffle_sla_breach"),
                       "counts": counts})


# Presence requests with login drains -------------------------------------------------------------

DRAIN_POINTS_OUT = "department_id long, request_id long, t long, final_staff long, final_online boolean"
DRAIN_ORDER_OUT = "department_id long, request_id long, agents array<long>, final_staff long, final_stamp long"
DAY_US = 86_400_000_000


class Rotation:
    """The agents of one department by turn: those never assigned first, then those assigned longest ago.

    ``turn`` holds when each agent was last assigned, or None. Only agents that were added take part.
    """

    def __init__(self, turn: dict[int, int | None]):
        self.turn, self._heap, self._queued = turn, [], set()

    def add(self, staff: int) -> None:
        if staff not in self._queued:
            self._queued.add(staff)
            heapq.heappush(self._heap, (self.turn[staff] is not None, self.turn[staff] or 0, staff))

    def take(self, leads: int, available: Callable[[int], bool]) -> list[int]:
        """The next available agents, as many as ``leads`` at most. They and those found unavailable on the way
        must be added again to take part later."""
        out = []
        while self._heap and len(out) < leads:
            staff = heapq.heappop(self._heap)[2]
            self._queued.remove(staff)
            if available(staff):
                out.append(staff)
        return out


class Presence:
    """Who is online in one department, as its presence events are applied in arrival order.

    ``rows`` mixes 'member' (a=staff, t=last assignment, flag=online), 'event' (a=staff, b=request id,
    t=received_at, flag=is_online) and 'absent' (a=staff, b=day).
    """

    def __init__(self, rows: pd.DataFrame):
        members = rows[rows.kind == "member"]
        self.online = {int(r.a): bool(r.flag) for r in members.itertuples(index=False)}
        self.stamps = {int(r.a): None if pd.isna(r.t) else int(r.t) for r in members.itertuples(index=False)}
        self.absent = {(int(r.a), int(r.b)) for r in rows[rows.kind == "absent"].itertuples(index=False)}
        self.events, self.today = rows[rows.kind == "event"].sort_values(["t", "b"]), None

    def eligible(self, staff: int) -> bool:
        return self.online[staff] and (staff, self.today) not in self.absent

    def logins(self) -> Iterator[tuple[int, int, int]]:
        """Agent, request and time of each login, once it is applied."""
        for ev in self.events.itertuples(index=False):
            staff = int(ev.a)
            if staff in self.online:
                self.online[staff] = bool(ev.flag)
                if ev.flag:
                    self.today = int(ev.t) // DAY_US
                    yield staff, int(ev.b), int(ev.t)


def _drain_points(rows: pd.DataFrame) -> pd.DataFrame:
    """Fold one department's presence events in arrival order into its drain points.

    A drain point is a login at which some agent is eligible (online, not absent that day); the
    leads it drains are decided later, in parallel.
    """
    dep, presence = int(rows["department_id"].iloc[0]), Presence(rows)
    out = [(dep, request, t, None, None) for staff, request, t in presence.logins()
           if presence.eligible(staff) or any(map(presence.eligible, presence.online))]
    out += [(dep, None, None, m, on) for m, on in presence.online.items()]
    return pd.DataFrame(out, columns=["department_id", "request_id", "t", "final_staff", "final_online"])


def _drain_orders(rows: pd.DataFrame) -> pd.DataFrame:
    """Fold one department's presence events again, now with the number of leads that each login drains
    ('drain': a=leads, b=request id), over the rotation: each drain orders its eligible agents by last
    assignment (never first, then id) and lead k of the drain goes to agent k mod n; the agents' stamps
    then move on. Agents whose turn doesn't come are not listed."""
    dep, presence = int(rows["department_id"].iloc[0]), Presence(rows)
    leads = {int(r.b): int(r.a) for r in rows[rows.kind == "drain"].itertuples(index=False)}
    stamps, rotation, day = presence.stamps, Rotation(presence.stamps), None
    out = []
    for staff, request, t in presence.logins():
        # Who was absent on one day may take leads again on the next.
        for s in presence.online if day != presence.today else [staff]:
            if presence.eligible(s):
                rotation.add(s)
        day, m = presence.today, leads.get(request, 0)
        order = rotation.take(m, presence.eligible)
        n = len(order)
        for p, s in enumerate(order):
            stamps[s] = t + p + n * ((m - 1 - p) // n)
            rotation.add(s)
        if order:
            out.append((dep, request, order, None, None))
    out += [(dep, None, None, s, st) for s, st in stamps.items()]
    return pd.DataFrame(out, columns=["department_id", "request_id", "agents", "final_staff", "final_stamp"])


def presence_drain(api_requests: DataFrame, users: DataFrame, department_staff: DataFrame, leads: DataFrame,
                   agent_red_flags: DataFrame, bucket_seconds: int = 3600) -> Run:
    """Apply presence requests in arrival order; each login drains the waiting leads of the agent's
    departments (those created by then) among the agents eligible at that moment, in rotation:
    every login is a ``drain_backlog`` at its own time, so lead k of a drain goes to agent k mod n
    of the eligible agents ranked by last assignment, and the agents' stamps carry to the next.

    Only presence events and drain points pass through Python, folded per department; leads never
    do. Each lead is matched to the first drain at or after its creation with a bucketed as-of
    join, ranked within its drain, and given agent ``rank mod n`` of that drain's rotation.
    """
    ship_package(leads.sparkSession)
    changes = presence_changes(api_requests, users, department_staff)
    null_long = F.lit(None).cast("bigint")
    events = changes.select("department_id", F.lit("event").alias("kind"), F.col("staff_id").alias("a"),
                            F.col("request_id").alias("b"), epoch_micros("received_at").alias("t"),
                            F.col("is_online").alias("flag"))
    members = department_staff.select("department_id", F.lit("member").alias("kind"), F.col("staff_id").alias("a"),
                                      null_long.alias("b"), epoch_micros("last_assigned_at").alias("t"),
                                      F.col("is_online").eqNullSafe(F.lit(True)).alias("flag"))
    absent_days = (agent_red_flags.groupBy("staff_id", "flag_date").agg(F.count(F.lit(1)).alias("_n"))
                   .filter(F.col("_n") >= ABSENT_AFTER_FLAGS))
    absent = department_staff.join(absent_days, "staff_id").select(
        "department_id", F.lit("absent").alias("kind"), F.col("staff_id").alias("a"),
        F.datediff(F.col("flag_date"), F.lit("1970-01-01").cast("date")).cast("bigint").alias("b"),
        null_long.alias("t"), F.lit(None).cast("boolean").alias("flag"))
    log = materialize(events.unionByName(members).unionByName(absent))
    points_all = materialize(log.groupBy("department_id").applyInPandas(_drain_points, DRAIN_POINTS_OUT))
    points = points_all.filter(F.col("request_id").isNotNull()).select("department_id", "request_id", "t")
    waiting = leads.filter(F.col("assigned_to").isNull() & F.col("department_id").isNotNull()).select(
        "department_id", "id", "created_at", epoch_micros("created_at").alias("_c"))
    matched = next_event(waiting, points.withColumn("_tt", from_epoch_micros("t")),
                         ["department_id"], "created_at", "_tt", "request_id", "_drain", bucket_seconds)
    matched = matched.filter(F.col("_drain").isNotNull()).withColumn("request_id", F.col("_drain.id")).drop("_drain")
    counts = matched.groupBy("department_id", "request_id").agg(F.count(F.lit(1)).alias("leads"))
    drains = counts.select("department_id", F.lit("drain").alias("kind"), F.col("leads").alias("a"), F.col("request_id").alias("b"),
                           null_long.alias("t"), F.lit(None).cast("boolean").alias("flag"))
    orders_all = materialize(log.unionByName(drains).groupBy("department_id").applyInPandas(_drain_orders, DRAIN_ORDER_OUT))
    orders = orders_all.filter(F.col("request_id").isNotNull()).select("department_id", "request_id", "agents")
    ranked = rank_within(matched, ["department_id", "request_id"], [F.asc("created_at"), F.asc("id")],
                         time_bucket("created_at", bucket_seconds), "_rank")
    j = ranked.join(orders.join(points.select("department_id", "request_id", "t"), ["department_id", "request_id"]),
                    ["department_id", "request_id"])
    slot = ((F.col("_rank") - 1) % F.size("agents")).cast("int")
    at = from_epoch_micros("t")
    assigned = j.select("request_id", F.col("id").alias("lead_id"), "department_id",
                        F.get(F.col("agents"), slot).alias("assigned_to"), at.alias("assigned_at"),
                        _deadline(at).alias("sla_deadline"))
    online = points_all.filter(F.col("final_staff").isNotNull()).select(
        "department_id", F.col("final_staff").alias("staff_id"), F.col("final_online").alias("_on"))
    stamps = orders_all.filter(F.col("final_staff").isNotNull()).select(
        "department_id", F.col("final_staff").alias("staff_id"), F.col("final_stamp").alias("_st"))
    staff = (department_staff.join(online, ["department_id", "staff_id"], "left")
             .join(stamps, ["department_id", "staff_id"], "left").select(*[
                 F.coalesce(F.col("_on"), F.col(c)).alias(c) if c == "is_online" else
                 F.when(F.col("_st").isNotNull(), from_epoch_micros("_st"))
                 .otherwise(F.col(c)).alias(c) if c == "last_assigned_at" else F.col(c)
                 for c in department_staff.columns]))
    return Run(result=assigned, snapshots={"leads": assign_to_leads(leads, assigned), "department_staff": staff},
               extras={"history": history_rows(assigned, "auto_round_robin_on_login")})


# DuckDB statements of what the routing jobs return ----------------------------------------------

ASSIGN_ROUND_ROBIN_SQL = """
WITH a AS (SELECT staff_id FROM agent_red_flags WHERE flag_date = DATE '2026-06-30' GROUP BY 1 HAVING COUNT(*) >= 3),
e AS (SELECT department_id, staff_id,
        row_number() OVER (PARTITION BY department_id ORDER BY last_assigned_at ASC NULLS FIRST, staff_id) - 1 AS slot,
        COUNT(*) OVER (PARTITION BY department_id) AS n
      FROM department_staff WHERE is_online IS NOT DISTINCT FROM true AND staff_id NOT IN (SELECT staff_id FROM a)),
b AS (SELECT id, department_id, row_number() OVER (PARTITION BY department_id ORDER BY created_at NULLS FIRST, id) - 1 AS k
      FROM leads WHERE assigned_to IS NULL AND department_id IS NOT NULL)
SELECT b.id AS lead_id, b.department_id, e.staff_id AS assigned_to, TIMESTAMP '2026-06-30 12:00:00' AS assigned_at,
  TIMESTAMP '2026-06-30 12:30:00' AS sla_deadline
FROM b JOIN e ON e.department_id = b.department_id AND e.slot = b.k % e.n
"""

APPLY_PRESENCE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_requests WHERE route = 'staff/presence'
             AND json_valid(body) AND starts_with(ltrim(body), '{')
             AND json_type(body, '$.email') = 'VARCHAR' AND json_type(body, '$.is_online') = 'BOOLEAN'),
m AS (SELECT r.request_id, u.id AS staff_id, json_extract(r.body, '$.is_online')::BOOLEAN AS is_online
      FROM r JOIN users u ON u.email = json_extract_string(r.body, '$.email'))
SELECT s.department_id, s.staff_id, arg_max_null(m.is_online, m.request_id) AS is_online
FROM m JOIN department_staff s ON s.staff_id = m.staff_id GROUP BY s.department_id, s.staff_id
"""

MANUAL_ASSIGNMENT_RUN_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, actor_id, body FROM api_requests
           WHERE route = 'leads/assign' AND json_valid(body) AND starts_with(ltrim(body), '{')
             AND json_type(body, '$.lead_ids') = 'ARRAY' AND json_type(body, '$.staff_id') IN ('BIGINT', 'UBIGINT')
             AND COALESCE(list_bool_and(list_transform(json_type(body, '$.lead_ids[*]'), lambda x: x IN ('BIGINT', 'UBIGINT', 'NULL'))), true)),
f AS (SELECT staff_id, flag_date, COUNT(*) AS n FROM agent_red_flags GROUP BY 1, 2),
ok AS (SELECT r.*, json_extract(r.body, '$.staff_id')::BIGINT AS staff_id FROM r
       LEFT JOIN f ON f.staff_id = json_extract(r.body, '$.staff_id')::BIGINT AND f.flag_date = r.received_at::DATE
       WHERE COALESCE(f.n, 0) < 3),
x AS (SELECT DISTINCT ok.request_id, ok.received_at, ok.actor_id, json_extract_string(ok.body, '$.branch') AS branch,
        ok.staff_id, unnest(json_extract(ok.body, '$.lead_ids')::BIGINT[]) AS lead_id FROM ok),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY request_id DESC) AS rn FROM x
                     WHERE lead_id IS NOT NULL) WHERE rn = 1),
h AS (SELECT staff_id, MIN(department_id) AS dep FROM department_staff GROUP BY 1)
SELECT w.lead_id, w.staff_id AS assigned_to, w.actor_id AS assigned_by, w.branch, w.received_at AS assigned_at,
  w.received_at + INTERVAL 30 MINUTE AS sla_deadline, h.dep AS department_id
FROM w JOIN leads l ON l.id = w.lead_id LEFT JOIN h ON h.staff_id = w.staff_id
"""
