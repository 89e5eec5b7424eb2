"""Continuous lead routing over interleaved membership, presence, red-flag and lead events.

The four tables are read as one stream of events, each tagged with its department. A micro-batch first turns
the few membership, presence and flag events of a department into the spans of time in which someone is
available. Leads stay in Spark: each joins the first such span that ends after its creation, is ranked there,
and goes to the agent whose turn it is; leads without a span wait for the next micro-batch. Only the number of
leads per span passes through the second replay, which moves the agents' turns on.

Members, flag counts and waiting leads are written as version ``batch_id`` and read as version
``batch_id - 1``, so a micro-batch that is repeated after a failure gives the same rows again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import epoch_micros, from_epoch_micros
from ledgerflow.operators.asof import next_event
from ledgerflow.operators.ranking import rank_within, time_bucket
from ledgerflow.plans.leads import SLA_MINUTES
from ledgerflow.plans.routing import ABSENT_AFTER_FLAGS, DAY_US, Rotation
from ledgerflow.session import materialize, ship_package
from ledgerflow.sources.requests import PAYLOAD, field_value, rejection_reason
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.common import path_exists, read_sink, run_folders, stream_table

EVENT = "department_id bigint, kind string, staff_id bigint, day bigint, seq bigint, t bigint, flag boolean"
WAITING = "department_id bigint, lead_id bigint, created_at timestamp_ntz"
SPANS = "department_id bigint, first bigint, last bigint"
OUTPUT = ("department_id bigint, lead_id bigint, assigned_to bigint, assigned_at timestamp_ntz, "
          "sla_deadline timestamp_ntz, reason string")
# Microseconds of the first and last moment that a timestamp can hold.
START, END = -62_135_596_800_000_000, 253_402_300_799_999_999


def _event(df: DataFrame, kind: str, seq: str, t: Column, **more: Column) -> DataFrame:
    values = {"kind": F.lit(kind), "seq": F.col(seq), "t": t, "department_id": F.col("department_id")} | more
    fields = (f.split() for f in EVENT.split(", "))
    return df.select(*[values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in fields])


def router_events(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Membership, flag, presence and lead events, each tagged with its department.

    A flag applies from when it was raised and counts towards the day it is dated.
    """
    staff_static = read_table(spark, root, "department_staff").select("department_id", "staff_id").dropna().distinct()
    users = read_table(spark, root, "users").select(F.col("id").alias("staff_id"), F.col("email").alias("_email"))
    members = stream_table(spark, root, "department_staff", max_files_per_trigger).dropna(
        subset=["department_id", "staff_id"])
    flags = stream_table(spark, root, "agent_red_flags", max_files_per_trigger).dropna(
        subset=["flag_date"]).join(staff_static, "staff_id")
    req = stream_table(spark, root, "api_requests", max_files_per_trigger).filter(F.col("route") == "staff/presence")
    req = (req.withColumn(PAYLOAD, F.expr("try_parse_json(body)"))
           .filter(rejection_reason(F.col("route"), ["staff/presence"]).isNull()))
    req = req.select("request_id", "received_at", field_value("email", "string").alias("email"),
                     field_value("is_online", "boolean").alias("is_online"))
    presence = req.join(users, req["email"] == users["_email"]).join(staff_static, "staff_id")
    leads = stream_table(spark, root, "leads", max_files_per_trigger).filter(
        F.col("assigned_to").isNull() & F.col("department_id").isNotNull())
    staff = F.col("staff_id")
    return (_event(members, "member", "id", epoch_micros("last_assigned_at"), staff_id=staff,
                   flag=F.col("is_online").eqNullSafe(F.lit(True)))
            .unionByName(_event(flags, "flag", "id", epoch_micros("created_at"), staff_id=staff,
                                day=F.unix_date("flag_date")))
            .unionByName(_event(presence, "presence", "request_id", epoch_micros("received_at"), staff_id=staff,
                                flag=F.col("is_online")))
            .unionByName(_event(leads, "lead", "id", F.coalesce(epoch_micros("created_at"), F.lit(0)))))


class Duty:
    """Who can take leads in one department, as its events are applied.

    ``rows`` holds the known members (``member``: presence in ``flag``, turn in ``t``), their flags per day
    (``flagged``: count in ``seq``), the time reached before (``clock``) and new events.
    """

    def __init__(self, rows: pd.DataFrame):
        self.online, self.turn, self.flags = {}, {}, {}
        for r in rows[rows.kind == "member"].sort_values("seq", na_position="first").itertuples(index=False):
            self.online[int(r.staff_id)] = bool(r.flag)
            self.turn[int(r.staff_id)] = None if pd.isna(r.t) else int(r.t)
        for r in rows[rows.kind == "flagged"].itertuples(index=False):
            self.flags[int(r.staff_id), int(r.day)] = int(r.seq)
        self.latest = max((t for t in self.turn.values() if t is not None), default=START)
        self.rotation, self.queued_on = Rotation(self.turn), None
        clock = rows[rows.kind == "clock"].t
        self.now = int(clock.iloc[0]) if len(clock) else START
        self.until = max(self.now, int(rows.until.iloc[0]))
        events = rows[rows.kind.isin(["flag", "presence"])].sort_values(["t", "kind", "seq"])
        self.events = list(events.itertuples(index=False))

    def available(self, staff: int) -> bool:
        return self.online[staff] and self.flags.get((staff, self.now // DAY_US), 0) < ABSENT_AFTER_FLAGS

    def spans(self) -> Iterator[tuple[int, int]]:
        """First and last microsecond of each span in which ``available`` stays the same."""
        days = {d for _, d in self.flags} | {int(e.day) for e in self.events if e.kind == "flag"}
        changes = [(START if pd.isna(e.t) else int(e.t), 1, i) for i, e in enumerate(self.events)]
        changes += [(d * DAY_US, 0, 0) for day in days for d in (day, day + 1)]
        for t, is_event, i in sorted(changes):
            if t > self.until:
                break
            if t > self.now:
                yield self.now, t - 1
                self.now = t
            if is_event:
                self._apply(self.events[i])
        yield self.now, END

    def _apply(self, event) -> None:
        staff = int(event.staff_id)
        if event.kind == "flag":
            self.flags[staff, int(event.day)] = self.flags.get((staff, int(event.day)), 0) + 1
        elif staff in self.online:
            self.online[staff] = bool(event.flag)
            if event.flag:
                self.rotation.add(staff)

    def take(self, leads: int) -> list[int]:
        """The available agents by turn (never assigned first, then longest ago), moved on by ``leads`` leads.
        Agents whose turn doesn't come are left out."""
        if self.queued_on != self.now // DAY_US:
            # Who was absent on one day may take leads again on another.
            self.queued_on = self.now // DAY_US
            for staff in filter(self.available, self.online):
                self.rotation.add(staff)
        order = self.rotation.take(leads, self.available)
        base = 1 + max(self.now, self.latest)
        for k in range(leads - len(order), leads):
            self.turn[order[k % len(order)]] = self.latest = base + k
        for staff in order:
            self.rotation.add(staff)
        return order


def _open_spans(rows: pd.DataFrame) -> pd.DataFrame:
    duty, department = Duty(rows), int(rows.department_id.iloc[0])
    found = [(department, first, last) for first, last in duty.spans() if any(map(duty.available, duty.online))]
    return pd.DataFrame(found, columns=["department_id", "first", "last"])


def _turns(rows: pd.DataFrame) -> pd.DataFrame:
    """The agents' order in each span that has leads (``order``), and what is known after the last event."""
    duty, department = Duty(rows), int(rows.department_id.iloc[0])
    leads = {int(r.t): int(r.seq) for r in rows[rows.kind == "leads"].itertuples(index=False)}
    out = []
    for first, _ in duty.spans():
        if first in leads:
            out.append((department, "order", None, None, None, first, None, duty.take(leads[first])))
    out += [(department, "member", s, None, None, duty.turn[s], on, None) for s, on in duty.online.items()]
    out += [(department, "flagged", s, day, n, None, None, None) for (s, day), n in duty.flags.items()]
    out.append((department, "clock", None, None, None, duty.until, None, None))
    return pd.DataFrame(out, columns=[*(f.split()[0] for f in EVENT.split(", ")), "agents"], dtype=object)


def route_batch(spark: SparkSession, folder: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of events; its assignments go to ``<folder>/routed/batch_id=<n>``."""
    def version(name: str, number: int) -> str:
        return os.path.join(folder, name, f"v={number}")

    def before(name: str, schema: str) -> DataFrame:
        path = version(name, batch_id - 1)
        return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    batch = materialize(batch)
    reached = batch.where("kind != 'member'").agg(F.coalesce(F.max("t"), F.lit(START))).first()[0]
    known = before("duty", f"{EVENT}, agents array<bigint>").where("kind != 'order'").drop("agents")
    duty = known.unionByName(batch.where("kind != 'lead'")).withColumn("until", F.lit(reached))
    leads = before("waiting", WAITING).unionByName(batch.where("kind = 'lead'").select(
        "department_id", F.col("seq").alias("lead_id"), from_epoch_micros("t").alias("created_at")))

    spans = materialize(duty.groupBy("department_id").applyInPandas(_open_spans, SPANS))
    placed = next_event(leads, spans.withColumn("last", from_epoch_micros("last")), ["department_id"],
                        "created_at", "last", "first", "span")
    placed = materialize(placed.select("department_id", "lead_id", "created_at", F.col("span.id").alias("first")))
    placed.where("first is null").drop("first").write.mode("overwrite").parquet(version("waiting", batch_id))
    placed = placed.where("first is not null")

    counts = placed.groupBy("department_id", "first").agg(F.count("*").alias("leads"))
    counts = _event(counts, "leads", "leads", F.col("first")).withColumn("until", F.lit(reached))
    duty.unionByName(counts).groupBy("department_id").applyInPandas(_turns, f"{EVENT}, agents array<bigint>") \
        .write.mode("overwrite").parquet(version("duty", batch_id))
    orders = spark.read.parquet(version("duty", batch_id)).where("kind = 'order'").select(
        "department_id", F.col("t").alias("first"), "agents")

    ranked = rank_within(placed, ["department_id", "first"], [F.asc("created_at"), F.asc("lead_id")],
                         time_bucket("created_at"), "rank").join(orders, ["department_id", "first"])
    start = from_epoch_micros("first")
    at = F.greatest("created_at", start)
    ranked.select(
        "department_id", "lead_id",
        F.get("agents", ((F.col("rank") - 1) % F.size("agents")).cast("int")).alias("assigned_to"),
        at.alias("assigned_at"), (at + F.expr(f"INTERVAL {SLA_MINUTES} MINUTES")).alias("sla_deadline"),
        F.when(F.col("created_at") < start, "auto_round_robin_on_login").otherwise("auto_round_robin").alias("reason"),
    ).write.mode("overwrite").parquet(os.path.join(folder, "routed", f"batch_id={batch_id}"))


def stream_lead_router(spark: SparkSession, root: str, run_id: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Route the tables' events as a stream and return every assignment made.

    A lead goes at once to the available agent assigned longest ago, or waits until someone is available.
    """
    ship_package(spark)
    checkpoint, folder = run_folders(spark, "lead_router", run_id)
    query = (router_events(spark, root, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: route_batch(spark, folder, batch, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_sink(spark, os.path.join(folder, "routed"), OUTPUT)
