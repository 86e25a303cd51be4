"""How far a consumer group has come while a stream splits its topic.

A position is the next offset to read after a stop, so it must never pass a
message without output.  Kafka delivers a partition in order.  The files of a
topic folder can be read, and can even arrive, in any order; there a position
moves only over offsets that are written or that the topic does not have.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.operators.delivery import MESSAGE_IDENTITY
from logsieve.operators.offsets import any_of
from logsieve.sources.topics import read_topic

Partition = tuple[str, int]
# How long a file with the offsets that are missing before a new file may still arrive.
PATIENCE = "10 minutes"


@dataclass(frozen=True)
class TopicFolder:
    """A topic as files, with the time for which missing offsets may still arrive (none for a finished table)."""

    path: str
    patience: str = PATIENCE

    def offsets(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.path).select(*MESSAGE_IDENTITY, "_metadata.file_path", "_metadata.file_modification_time")


def _first_holes(there: DataFrame, starts: DataFrame, patience: str) -> DataFrame:
    """Per partition, where the first offsets are missing before a file that has just arrived.

    Offsets that are missing within a file do not exist: a file holds consecutive messages.
    """
    key = ["topic", "partition"]
    files = there.groupBy(*key, "file_path").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.max("file_modification_time").alias("arrived")
    )
    earlier = Window.partitionBy(*key).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    seen = files.join(F.broadcast(starts), key).withColumn("next", F.coalesce(F.max("last").over(earlier) + 1, "start_offset"))
    fresh = F.col("arrived") > F.current_timestamp() - F.expr(f"INTERVAL {patience}")
    return seen.where(fresh & (F.col("first") > F.col("next"))).select(*key, F.greatest("next", "start_offset").alias("offset"))


def reached(batch: DataFrame, positions: dict[Partition, int], topic: TopicFolder | None = None, earlier: DataFrame | None = None) -> dict[Partition, tuple[int, int, int]]:
    """Start, new position and end of what is written, for every partition of a batch that has been written.

    ``earlier`` has the identities of messages that earlier batches wrote, needed
    where those ran ahead of a position.  Only the offsets between the position and
    the end of the batch are read, which are the batch's own if it comes in order.
    """
    written = batch.select(*MESSAGE_IDENTITY, "offset")
    if earlier is not None:
        passed = any_of([(F.col("partition") == p) & (F.col("offset") < position) for (_, p), position in sorted(positions.items())])
        written = written.union(earlier.where(~passed).select(*MESSAGE_IDENTITY, F.lit(None).cast("bigint")))
    written = written.toDF(*MESSAGE_IDENTITY, "read")
    bounds = written.groupBy("topic", "partition").agg(F.min("read").alias("first"), (F.max("offset") + 1).alias("end")).where("first IS NOT NULL").collect()
    ends = {(r["topic"], r["partition"]): (positions.get((r["topic"], r["partition"]), r["first"]), r["end"]) for r in bounds}
    if topic is None or not ends:
        return {key: (start, max(start, end), end) for key, (start, end) in ends.items()}
    spark = batch.sparkSession
    low = {key: positions.get(key, 0) for key in ends}
    near = any_of([(F.col("partition") == p) & F.col("offset").between(low[t, p], end - 1) for (t, p), (_, end) in sorted(ends.items())])
    there = topic.offsets(spark).where(near)
    unwritten = there.select(*MESSAGE_IDENTITY).join(written.where(near), MESSAGE_IDENTITY, "left_anti")
    starts = spark.createDataFrame([(*key, start) for key, start in low.items()], "topic STRING, partition INT, start_offset BIGINT")
    stops = unwritten.union(_first_holes(there, starts, topic.patience)).groupBy("topic", "partition").agg(F.min("offset").alias("offset"))
    stop = {(r["topic"], r["partition"]): r["offset"] for r in stops.collect()}
    found = {}
    for key, (start, end) in ends.items():
        position = max(low[key], min(end, stop.get(key, end)))
        found[key] = (min(start, position), position, end)
    return found
