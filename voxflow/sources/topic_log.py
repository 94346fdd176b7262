"""A message topic kept as files, appended to as a unit.

A topic is a folder with data files and a list of commits. An append first writes its messages to a new
folder, which no reader looks at. Only when all are there does one more row in the list of commits make
them visible, all at once. An attempt that fails leaves files behind, but no commit.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.operators.running import numbered

TOPIC_PARTITIONS = 12
_COMMITS = "version long, folder string, messages long"


class TopicLog:
    """One topic in ``path``. Any number of readers may read it while one writer appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commits(self) -> list:
        """The commits so far: version, folder and number of messages."""
        try:
            return self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits").orderBy("version").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def commit(self, folder: str) -> None:
        """Make the messages in ``folder`` part of the topic; they stay where they are."""
        row = (len(self.commits()), folder, self.spark.read.parquet(folder).count())
        # One row is one file, which appears whole or not at all.
        self.spark.createDataFrame([row], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def read(self) -> DataFrame:
        """All committed messages, in the message layout."""
        folders = [c.folder for c in self.commits()]
        return (self.spark.read.schema(schemas.MESSAGE).parquet(*folders) if folders
                else self.spark.createDataFrame([], schemas.MESSAGE))

    def append(self, messages: DataFrame, order: list[str], topic: str = schemas.INPUT_TOPIC,
               partitions: int = TOPIC_PARTITIONS) -> str:
        """Append messages (key, value and the columns of ``order``) and return their folder.

        ``order`` tells the messages apart and gives their order within a partition. A key that the topic
        knows stays in its partition. Offsets start after the greatest one of the partition, without gaps.
        Nothing becomes visible if any message isn't written.
        """
        before = self.read()
        # Only the places are numbered across the cluster; the messages themselves move once, to be joined.
        known = before.filter("key IS NOT NULL").groupBy("key").agg(F.min("partition").alias("_home"))
        spread = F.pmod(F.when(F.col("key").isNull(), F.xxhash64(*order)).otherwise(F.xxhash64("key")), F.lit(partitions))
        places = (messages.select("key", *order).join(known, "key", "left")
                  .select(*order, F.coalesce("_home", spread.cast("int")).alias("partition")))
        places = numbered(places, ["partition"], order, "_number")
        ends = before.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
        places = places.join(ends, "partition", "left").select(
            *order, "partition", (F.coalesce("_next", F.lit(0)) + F.col("_number")).alias("offset"))
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        (messages.join(places, order).select(
            "key", "value", F.lit(topic).alias("topic"), "partition", "offset",
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")).write.parquet(folder))
        if places.count() != self.spark.read.parquet(folder).count():
            raise RuntimeError(f"not every message was written, or {order} don't tell them apart")
        self.commit(folder)
        return folder
