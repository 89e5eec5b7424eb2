"""A table of notices waiting for delivery, to which a repeated or retried job adds nothing twice.

Every append writes a folder of its own, which counts only once Spark has marked it as complete. A notice
is known by its kind and the row it is about, and an append leaves out those that are there already. So a
job that died half-way is simply run again. Two appends of the same kind must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "kind string, about bigint, email string, notice string, posted_at timestamp"


class Outbox:
    """The notices under one folder: ``kind``, ``about`` (the id of the row it concerns), ``email`` (NULL if
    the receiver is fixed), ``notice`` (all its columns as JSON) and ``posted_at``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _complete(self) -> list[str]:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        done = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/_SUCCESS")
        return [str(status.getPath().getParent()) for status in done.getFileSystem(conf).globStatus(done) or ()]

    def read(self) -> DataFrame:
        parts = self._complete()
        return self.spark.read.schema(SCHEMA).parquet(*parts) if parts else self.spark.createDataFrame([], SCHEMA)

    def append(self, kind: str, notices: DataFrame, about: str) -> None:
        """Adds the notices of ``kind`` whose row, named by the column ``about``, has none yet."""
        email = F.col("email") if "email" in notices.columns else F.lit(None).cast("string")
        new = notices.select(F.lit(kind).alias("kind"), F.col(about).cast("bigint").alias("about"), email.alias("email"),
                             F.to_json(F.struct("*")).alias("notice"), F.current_timestamp().alias("posted_at"))
        posted = self.read().where(F.col("kind") == kind).select("about")
        new.join(posted, "about", "left_anti").dropDuplicates(["about"]).select("kind", "about", "email", "notice", "posted_at").write.parquet(
            f"{self.folder}/{uuid.uuid4().hex}")
