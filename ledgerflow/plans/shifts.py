"""What agents did and when: their online sessions, and how long they held and how fast they answered leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.asof import next_event
from ledgerflow.operators.ranking import time_bucket
from ledgerflow.sources.requests import CHECKED_REQUESTS_CTE, commands

HOUR = 3600


def online_sessions(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """``staff_id, started_at, ended_at`` of each time that a staff member was online; open sessions end at NULL.

    A request counts for everyone with exactly its email. One person's requests are sorted in one task: they
    are single log-ins.
    """
    people = users.select(F.col("id").alias("staff_id"), "email")
    events = commands(api_requests, "staff/presence").join(people, "email").select("staff_id", "received_at", "request_id", "is_online")
    order = Window.partitionBy("staff_id").orderBy("received_at", "request_id")
    switches = (events.withColumn("_was", F.coalesce(F.lag("is_online").over(order), F.lit(False))).where("is_online != _was")
                .withColumn("ended_at", F.lead("received_at").over(order)))
    return switches.where(F.col("is_online") & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("received_at")))).select(
        "staff_id", F.col("received_at").alias("started_at"), "ended_at")


def agent_shifts(api_requests: DataFrame, users: DataFrame, lead_assignment_history: DataFrame) -> DataFrame:
    """Online sessions with the number of leads handed to the agent in each.

    Hand-overs are counted per agent and hour first. A session takes the whole hours inside it from running
    totals of these counts, and only the hours in which it starts or ends are looked at row by row; so
    sessions and hand-overs are never paired with each other.
    """
    sessions = online_sessions(api_requests, users)
    handed = lead_assignment_history.select(F.col("assigned_to").alias("staff_id"), F.col("assigned_date").alias("at"))
    started = _handed_before(sessions.select("staff_id", F.col("started_at").alias("until")), handed, "before_start")
    ended = _handed_before(sessions.where("ended_at is not null").select("staff_id", F.col("ended_at").alias("until")), handed, "before_end")
    total = handed.groupBy("staff_id").agg(F.count("*").alias("_all"))
    return (sessions.join(started.withColumnRenamed("until", "started_at"), ["staff_id", "started_at"], "left")
            .join(ended.withColumnRenamed("until", "ended_at"), ["staff_id", "ended_at"], "left").join(total, "staff_id", "left")
            .select("staff_id", "started_at", "ended_at",
                    (F.coalesce(F.when(F.col("ended_at").isNull(), F.col("_all")).otherwise(F.col("before_end")), F.lit(0))
                     - F.coalesce("before_start", F.lit(0))).alias("leads_received")))


def _handed_before(moments: DataFrame, handed: DataFrame, out: str) -> DataFrame:
    """For each distinct (``staff_id``, ``until``), the number of hand-overs before that moment."""
    moments = moments.distinct().withColumn("_hour", time_bucket("until", HOUR))
    hours = handed.withColumn("_hour", time_bucket("at", HOUR)).groupBy("staff_id", "_hour").agg(
        F.count("*").alias("_n"), F.sort_array(F.collect_list("at")).alias("_times"))
    earlier = Window.partitionBy("staff_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    marks = hours.select("staff_id", "_hour", "_n").unionByName(moments.select("staff_id", "_hour", F.lit(0).alias("_n")))
    totals = marks.groupBy("staff_id", "_hour").agg(F.sum("_n").alias("_n")).select(
        "staff_id", "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.size(F.filter(F.coalesce("_times", F.array().cast("array<timestamp_ntz>")), lambda t: t < F.col("until")))
    return (moments.join(totals, ["staff_id", "_hour"]).join(hours.drop("_n"), ["staff_id", "_hour"], "left")
            .select("staff_id", "until", (F.col("_before") + inside).alias(out)))


def lead_assignment_trail(lead_assignment_history: DataFrame, lead_notes: DataFrame, users: DataFrame) -> DataFrame:
    """Every hand-over of each lead: by whom, to whom and why, until when it was held, and the first answer.

    An answer is the agent's first note after the hand-over and not after the next one. Order: by lead,
    newest hand-over first.
    """
    steps = Window.partitionBy("lead_id").orderBy("assigned_date", "id")
    held = lead_assignment_history.select(
        F.col("id").alias("history_id"), "lead_id", F.row_number().over(steps).alias("step"), "assigned_to", "assigned_by", "reason",
        "assigned_date", F.lead("assigned_date").over(steps).alias("held_until"),
        (F.col("assigned_date") + F.expr("interval '0.000001' second")).alias("_from"))
    notes = lead_notes.where("commented_by is not null").select(F.col("commented_by").alias("assigned_to"), "lead_id", "created_at", "id")
    found = next_event(held, notes, ["lead_id", "assigned_to"], "_from", "created_at", "id", out="_note")
    at = F.col("_note.time")
    answered = found.withColumn("answered_at", F.when(F.col("held_until").isNull() | (at <= F.col("held_until")), at))
    names = [users.select(F.col("id").alias(c), F.col("name").alias(f"{c}_name")) for c in ("assigned_to", "assigned_by")]
    return (answered.join(names[0], "assigned_to", "left").join(names[1], "assigned_by", "left")
            .orderBy("lead_id", F.desc("step")).select(
                "history_id", "lead_id", "step", "assigned_to_name", "assigned_by_name", "reason", "assigned_date", "held_until", "answered_at"))


LEAD_ASSIGNMENT_TRAIL_SQL = """
WITH h AS (SELECT *, row_number() OVER w AS step, lead(assigned_date) OVER w AS held_until FROM lead_assignment_history
           WINDOW w AS (PARTITION BY lead_id ORDER BY assigned_date, id)),
a AS (SELECT h.id, MIN(n.created_at) AS answered_at FROM h JOIN lead_notes n ON n.lead_id = h.lead_id AND n.commented_by = h.assigned_to
        AND n.created_at > h.assigned_date AND (h.held_until IS NULL OR n.created_at <= h.held_until) GROUP BY h.id)
SELECT h.id AS history_id, h.lead_id, h.step::INT AS step, t.name AS assigned_to_name, b.name AS assigned_by_name, h.reason,
  h.assigned_date, h.held_until, a.answered_at
FROM h LEFT JOIN a ON a.id = h.id LEFT JOIN users t ON t.id = h.assigned_to LEFT JOIN users b ON b.id = h.assigned_by
ORDER BY h.lead_id, h.step DESC
"""

AGENT_SHIFTS_SQL = "WITH " + CHECKED_REQUESTS_CTE + """,
e AS (SELECT u.id AS staff_id, a.received_at, a.request_id, json_extract(a.body, '$.is_online')::BOOLEAN AS on_now
      FROM accepted a JOIN users u ON u.email = json_extract_string(a.body, '$.email') WHERE a.route = 'staff/presence'),
s AS (SELECT * FROM e QUALIFY on_now <> COALESCE(lag(on_now) OVER (PARTITION BY staff_id ORDER BY received_at, request_id), false)),
p AS (SELECT *, lead(received_at) OVER (PARTITION BY staff_id ORDER BY received_at, request_id) AS ended_at FROM s)
SELECT p.staff_id, p.received_at AS started_at, p.ended_at,
  (SELECT COUNT(*) FROM lead_assignment_history h WHERE h.assigned_to = p.staff_id AND h.assigned_date >= p.received_at
     AND (p.ended_at IS NULL OR h.assigned_date < p.ended_at)) AS leads_received
FROM p WHERE on_now AND (ended_at IS NULL OR ended_at > received_at)
"""
