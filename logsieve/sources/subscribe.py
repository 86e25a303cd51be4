"""Subscribing to an offline topic as a consumer group.

Kafka resolves ``latest`` to each partition's end offset when the query
starts; the offline topic does the same from the offsets present at start,
then streams every later file.  Partitions that appear later are read from
their first offset, as Kafka does for new partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources.topics import from_offsets, read_topic, read_topic_stream


def end_offsets(spark: SparkSession, path: str, topic: str) -> dict[int, int]:
    """End offset (last + 1) of each partition now: one small row per partition."""
    rows = read_topic(spark, path, topic).groupBy("partition").agg(F.max("offset").alias("last")).collect()
    return {int(r["partition"]): int(r["last"]) + 1 for r in rows}


def subscribe(
    spark: SparkSession,
    path: str,
    topic: str,
    starting: str | dict[int, int] = "latest",
    max_files_per_trigger: int | None = 100,
) -> DataFrame:
    """Stream a topic from ``latest``, ``earliest`` or explicit start offsets."""
    stream = read_topic_stream(spark, path, topic, max_files_per_trigger)
    if starting == "earliest":
        return stream
    starts = end_offsets(spark, path, topic) if starting == "latest" else starting
    return from_offsets(stream, starts)
