"""Forward as-of join: for each row, the first event with the same keys at or after its time.

Spark has no as-of join, and a window over all rows and events of a key would sort a whole key in
one task. Here events are grouped by (key, time bucket) into small sorted arrays; each row looks in
its own bucket first and otherwise takes the first event of the nearest later bucket, found with a
window over the small per-bucket table. Rows are only ever equi-joined on (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import time_bucket


def next_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], row_time: str, event_time: str,
               event_id: str, out: str = "next_event", bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out``: struct(time, id) of the first event at or after ``row_time`` (ties by id), or NULL."""
    keys = list(keys)
    ev = events.select(*keys, F.col(event_time).alias("time"), F.col(event_id).alias("id"),
                       time_bucket(event_time, bucket_seconds).alias("_eb"))
    per_bucket = ev.groupBy(*keys, "_eb").agg(F.sort_array(F.collect_list(F.struct("time", "id"))).alias("_evs"))
    firsts = per_bucket.select(*keys, "_eb", F.get(F.col("_evs"), 0).alias("_first"))
    row_bucket = time_bucket(row_time, bucket_seconds)
    buckets = (rows.select(*keys, row_bucket.alias("_eb")).distinct()
               .unionByName(firsts.select(*keys, "_eb")).distinct())
    later_w = Window.partitionBy(*keys).orderBy("_eb").rowsBetween(1, Window.unboundedFollowing)
    later = (buckets.join(firsts, keys + ["_eb"], "left")
             .select(*keys, "_eb", F.first("_first", ignorenulls=True).over(later_w).alias("_later")))
    tagged = rows.withColumn("_rb", row_bucket)
    pb = per_bucket.withColumnRenamed("_eb", "_rb")
    lt = later.withColumnRenamed("_eb", "_rb")
    j = tagged.join(pb, keys + ["_rb"], "left").join(lt, keys + ["_rb"], "left")
    t = F.col(row_time)
    here: Column = F.get(F.filter(F.coalesce("_evs", F.array()), lambda e: e["time"] >= t), 0)
    return j.withColumn(out, F.coalesce(here, F.col("_later"))).drop("_rb", "_evs", "_later")
