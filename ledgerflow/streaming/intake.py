"""Continuous lead intake from the request log, one lead per leadgen id, surviving restarts.

Requests are read as a stream in arrival order with a watermark on ``received_at``; redelivered
copies are dropped by request id within the watermark. Webhook events and form answers meet in a
per-leadgen-id state (``applyInPandasWithState``) that remembers whether an event was seen and the
answer with the highest request id, whichever arrives first. Once both are there, a timer runs until
the watermark passes the key's last activity and the lead is emitted once; the state then stays, so a
webhook redelivered later never yields a second lead. Field extraction and classification run per
micro-batch on the JVM.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerflow.plans.leads import ANSWER_FIELDS, KEYWORD_RULES, SAMPLE_LEADGEN_ID, classify, form_lead_fields
from ledgerflow.sources.requests import PAYLOAD, rejection_reason
from ledgerflow.session import ship_package
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.common import (
    batch_writer, closed_replay, make_dirs, read_sink, run_folders, stream_table)

ROUTES = ("leads/webhook", "leads/answers")
# Event time of the tick that closes a finite replay: later than any request.
END_OF_REPLAY = "2200-01-01 00:00:00"
STATE = ("event_seen boolean, best_rid long, form_name string, platform string, field_json string, "
         "emitted boolean, last_seen long")
ROW = ("request_id", "event_ms", "form_name", "platform", "field_json")
EMITTED = "leadgen_id string, answer_request_id long, form_name string, platform string, field_json string"
OUTPUT = ("leadgen_id string, lead_name string, contact_number string, email string, last_remark string, "
          "source string, status string, department_id bigint, answer_request_id bigint")


def intake_rows(requests: DataFrame, clock: DataFrame | None, delay: str) -> DataFrame:
    """Webhook events and answers as (leadgen_id, request_id, form fields, event time).

    Only answers have a ``field_json``.
    """
    rows = requests.filter(F.col("route").isin(*ROUTES))
    if clock is not None:
        rows = rows.unionByName(clock.select(
            F.lit(-1).cast("bigint").alias("request_id"), F.col("at").cast("timestamp_ntz").alias("received_at"),
            F.lit("clock").alias("route"), F.lit(None).cast("bigint").alias("actor_id"), F.lit("{}").alias("body")))
    rows = (rows.withColumn("_t", F.col("received_at").cast("timestamp")).withWatermark("_t", delay)
            .dropDuplicatesWithinWatermark(["request_id"]))
    rows = (rows.withColumn(PAYLOAD, F.expr("try_parse_json(body)"))
            .withColumn("_reason", rejection_reason(F.col("route"), ROUTES)))
    first = "$.entry[0].changes[0]"
    event_id = F.expr(f"try_variant_get({PAYLOAD}, '{first}.value.leadgen_id', 'string')")
    is_event = ((F.col("route") == "leads/webhook") & F.col("_reason").isNull()
                & (F.expr(f"try_variant_get({PAYLOAD}, '{first}.field', 'string')") == "leadgen")
                & event_id.isNotNull() & (event_id != SAMPLE_LEADGEN_ID))
    answer_id = F.expr(f"try_variant_get({PAYLOAD}, '$.leadgen_id', 'string')")
    is_answer = (F.col("route") == "leads/answers") & F.col("_reason").isNull() & answer_id.isNotNull()
    fields = F.expr(f"try_variant_get({PAYLOAD}, '$.field_data', '{ANSWER_FIELDS}')")
    return rows.filter((F.col("route") == "clock") | is_event | is_answer).select(
        F.when(is_event, event_id).when(is_answer, answer_id).alias("leadgen_id"),
        "request_id", "_t", F.unix_millis("_t").alias("event_ms"),
        F.expr(f"try_variant_get({PAYLOAD}, '$.form_name', 'string')").alias("form_name"),
        F.expr(f"try_variant_get({PAYLOAD}, '$.platform', 'string')").alias("platform"),
        F.when(is_answer, F.to_json(F.coalesce(fields, F.array().cast(ANSWER_FIELDS)))).alias("field_json"))


def _track(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per leadgen id: remember the event and the best answer; emit once when the watermark passes."""
    leadgen_id = key[0]
    if leadgen_id is None:
        for _ in batches:
            pass
        return
    if state.exists:
        ev, rid, form, plat, fields, emitted, last = state.get
    else:
        ev, rid, form, plat, fields, emitted, last = False, -1, None, None, None, False, 0
    if state.hasTimedOut:
        if ev and rid >= 0 and not emitted:
            emitted = True
            yield pd.DataFrame({"leadgen_id": [leadgen_id], "answer_request_id": [rid], "form_name": [form],
                                "platform": [plat], "field_json": [fields]})
        state.update((ev, rid, form, plat, fields, emitted, last))
        return
    for pdf in batches:
        # Most ids have a row or two, for which itertuples takes longer than all the rest here.
        for request_id, event_ms, *answer in zip(*(pdf[c] for c in ROW)):
            last = max(last, int(event_ms))
            if pd.isna(answer[-1]):
                ev = True
            elif int(request_id) > rid:
                rid, (form, plat, fields) = int(request_id), answer
    state.update((ev, rid, form, plat, fields, emitted, last))
    if ev and rid >= 0 and not emitted:
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs() + 1))


def tracked_leads(requests: DataFrame, clock: DataFrame | None = None, delay: str = "2 days") -> DataFrame:
    rows = intake_rows(requests, clock, delay)
    return rows.groupBy("leadgen_id").applyInPandasWithState(
        _track, EMITTED, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def lead_fields(emitted: DataFrame, departments: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    """Lead rows for emitted answers: fields by alias, remark, source, status, department."""
    parsed = emitted.withColumn("field_data", F.from_json("field_json", ANSWER_FIELDS))
    f = form_lead_fields(F.col("field_data"), F.col("platform"))
    rows = parsed.select("leadgen_id", "answer_request_id", "form_name", *[c.alias(n) for n, c in f.items()])
    out = classify(rows, departments, F.col("source"), F.col("form_name"), F.col("last_remark"), rules)
    return out.select("leadgen_id", "lead_name", "contact_number", "email", "last_remark", "source",
                      F.lit("New").alias("status"), "department_id", "answer_request_id")


def stream_lead_intake(spark: SparkSession, root: str, delay: str = "2 days", run_id: str | None = None,
                       max_files_per_trigger: int | None = None,
                       close: bool = True) -> DataFrame:
    """Run intake over the request log as a stream and return every lead appended to the sink.

    ``close`` adds a clock tick beyond the last request so a finite replay flushes every key; a
    run that will be resumed with more requests leaves it out. The same ``run_id`` resumes a stopped
    run from its checkpoint.
    """
    ship_package(spark)
    checkpoint, sink = run_folders(spark, "lead_intake", run_id)
    departments = read_table(spark, root, "departments")
    requests = stream_table(spark, root, "api_requests", max_files_per_trigger)
    clock_dir = os.path.join(os.path.dirname(sink), "clock")
    make_dirs(spark, clock_dir)

    def run_available() -> None:
        clock = spark.readStream.schema("at timestamp").parquet(clock_dir)
        q = (tracked_leads(requests, clock, delay).writeStream
             .foreachBatch(batch_writer(sink, lambda b: lead_fields(b, departments)))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    if close:
        closed_replay(spark, clock_dir, END_OF_REPLAY, run_available, one_batch=not max_files_per_trigger)
    else:
        run_available()
    return read_sink(spark, sink, OUTPUT).drop("answer_request_id")
