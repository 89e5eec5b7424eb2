"""Response-window breaches as a stream: assignments with no assignee note inside 30 minutes.

A watermarked stream-stream left outer join of assignments with notes, the time-range condition
bounding the state: an assignment is held only until the notes' watermark passes the end of its
window, then it is emitted if no note matched. (A stream-stream anti join is not available, so the
outer join plus ``isNull`` expresses it.)
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import LEAD_AS_OF, ts
from ledgerflow.plans.leads import SLA_MINUTES
from ledgerflow.streaming.common import (
    batch_writer, closed_replay, make_dirs, read_sink, run_folders, stream_table)

OUTPUT = "lead_id bigint, assigned_to bigint, assigned_at timestamp_ntz, deadline timestamp_ntz"


def _event_time(c):
    """Event time that is never NULL, so the join state has the same schema in every run."""
    return F.coalesce(c.cast("timestamp"), F.lit(0).cast("timestamp"))


def breach_stream(leads: DataFrame, notes: DataFrame, clock: DataFrame | None, as_of: str = LEAD_AS_OF,
                  delay: str = "3 days") -> DataFrame:
    """Unmatched assignments from streaming ``leads`` and ``notes``; ``clock`` ticks advance event time."""
    window = F.expr(f"INTERVAL {SLA_MINUTES} MINUTES")
    a = (leads.filter(F.col("assigned_to").isNotNull() & F.col("assigned_at").isNotNull()
                      & (F.col("assigned_at") + window <= ts(as_of)))
         .select(F.col("id").alias("lead_id"), "assigned_to", "assigned_at",
                 _event_time(F.col("assigned_at")).alias("a_time")))
    n = notes.select(F.col("lead_id").alias("n_lead"), F.col("commented_by").alias("n_author"),
                     _event_time(F.col("created_at")).alias("n_time"))
    if clock is not None:
        # Ticks carry negative keys no row has, different on the two sides so they never match.
        # The keys are computed from the tick time rather than literals: constant keys would let
        # the optimizer infer a contradiction through the join condition and drop the ticks.
        key = -F.unix_seconds(F.col("at"))
        tick = clock.select((key - 1).alias("n_lead"), (key - 1).alias("n_author"),
                            _event_time(F.col("at")).alias("n_time"))
        n = n.unionByName(tick)
        a_tick = clock.select(key.alias("lead_id"), key.alias("assigned_to"),
                              F.lit(None).cast("timestamp_ntz").alias("assigned_at"),
                              _event_time(F.col("at")).alias("a_time"))
        a = a.unionByName(a_tick)
    a = a.withWatermark("a_time", delay)
    n = n.withWatermark("n_time", delay)
    cond = ((a["lead_id"] == n["n_lead"]) & (a["assigned_to"] == n["n_author"])
            & (n["n_time"] > a["a_time"]) & (n["n_time"] <= a["a_time"] + window))
    j = a.join(n, cond, "leftOuter")
    # Clock rows are dropped per batch (``drop_clock``), not here: a filter on the preserved side
    # would be pushed below the watermark and remove the ticks before they move event time.
    return (j.filter(F.col("n_lead").isNull())
            .select("lead_id", "assigned_to", "assigned_at", (F.col("assigned_at") + window).alias("deadline")))


def drop_clock(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("lead_id") >= 0)


def stream_sla_breaches(spark: SparkSession, root: str, as_of: str = LEAD_AS_OF, delay: str = "3 days",
                        run_id: str | None = None, max_files_per_trigger: int | None = None,
                        close: bool = True) -> DataFrame:
    """Replay the leads and notes tables as streams and return every breach emitted.

    A clock tick just after ``as_of`` plus the watermark delay closes every window ending by
    ``as_of``. Passing the same ``run_id`` resumes a stopped run from its checkpoint. The tick makes all
    later input late: pass ``close=False`` while more leads or notes are still to come.
    """
    checkpoint, sink = run_folders(spark, "sla_breaches", run_id)
    clock_dir = os.path.join(os.path.dirname(sink), "clock")
    make_dirs(spark, clock_dir)
    leads = stream_table(spark, root, "leads", max_files_per_trigger)
    notes = stream_table(spark, root, "lead_notes", max_files_per_trigger)

    def run_available() -> None:
        clock = spark.readStream.schema("at timestamp").parquet(clock_dir)
        q = (breach_stream(leads, notes, clock, as_of, delay).writeStream
             .foreachBatch(batch_writer(sink, drop_clock)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    if close:
        # One tick at as_of plus the delay closes all windows ending by as_of.
        tick = spark.sql(f"SELECT CAST(TIMESTAMP_NTZ '{as_of}' + INTERVAL {delay} + INTERVAL 1 SECOND AS STRING) AS t")
        closed_replay(spark, clock_dir, tick.first()["t"], run_available, one_batch=not max_files_per_trigger)
    else:
        run_available()
    return read_sink(spark, sink, OUTPUT).select("lead_id", "assigned_to", "assigned_at", "deadline")
