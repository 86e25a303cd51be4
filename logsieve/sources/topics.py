"""Topic sources: a message topic read in batch or as a stream.

A topic has Kafka's record layout (``key, value, topic, partition, offset,
timestamp, timestampType``).  It is read either from Kafka or, offline, from a
Parquet table or directory with the same columns; every transform downstream
is the same for both.  Positions are offsets, never files, so "latest",
"earliest" and explicit start offsets mean the same thing for both kinds.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.joins import small_table

# Kafka's record layout, the schema of every topic source.
TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def spread_input(df: DataFrame) -> DataFrame:
    """Give a batch read at least one partition per core.

    A topic stored as a few large, unsplittable row groups would otherwise be
    parsed by a few tasks while the other cores idle.  Large inputs already
    have far more splits than cores and are left as they are, so this never
    adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic(spark: SparkSession, path: str, topic: str | None = None, spread: bool = False) -> DataFrame:
    """Batch read of an offline topic (Parquet), optionally one topic only.

    The topic filter reaches the Parquet scan as a pushed filter.  ``spread``
    asks for at least one partition per core, for reads that feed the parse.
    """
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    df = df.where(F.col("topic") == topic) if topic is not None else df
    return spread_input(df) if spread else df


def stream_reader(spark: SparkSession, path: str, schema: str):
    reader = spark.readStream.schema(schema)
    if os.path.isfile(path):
        # A single-file table: watch its folder, but only files of that name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader, path


def read_topic_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = 100,
) -> DataFrame:
    """Streaming read of an offline topic folder; new files become new batches.

    A batch takes a bounded number of files, so a long backlog is worked off in steps.
    """
    reader, path = stream_reader(spark, path, TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic is not None else df


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str | dict[int, int] = "latest",
    max_offsets_per_trigger: int | None = 5_000_000,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` subscribing as a group.

    ``starting_offsets`` is ``"latest"``, ``"earliest"`` or a partition ->
    offset mapping (inclusive).  Kafka's document must list every partition, with
    -2 for the earliest offset.  An
    existing checkpoint overrides the start, as the connector documents.
    """
    if isinstance(starting_offsets, dict):
        starting = json.dumps({topic: {str(p): int(o) for p, o in sorted(starting_offsets.items())}})
    else:
        starting = starting_offsets
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "kafka.group.id": group_id,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def from_offsets(df: DataFrame, starts: dict[int, int] | Column | DataFrame) -> DataFrame:
    """Rows at or after each partition's start offset, inclusive.

    ``starts`` is a partition -> offset mapping, a column expression giving the
    start of the row's partition (null means no start), or a DataFrame
    ``(topic, partition, start_offset)``.  Partitions without a start are read
    from their earliest offset.  A start inside an offset gap begins at the
    next present offset, since the comparison is on offsets, not positions.
    A DataFrame of starts is one row per partition: it is measured and
    broadcast (see :mod:`logsieve.operators.joins`), so the topic is never
    shuffled by partition.
    """
    if isinstance(starts, DataFrame):
        small = small_table(starts.select("topic", "partition", "start_offset"))
        kept = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
        return df.join(small, ["topic", "partition"], "left").where(kept).select(*df.columns)
    if isinstance(starts, dict):
        if not starts:
            return df
        lookup = F.create_map(*[F.lit(x) for p, o in sorted(starts.items()) for x in (int(p), int(o))])
        start = F.element_at(lookup, F.col("partition").cast("int"))
        start = F.when(F.col("partition").isin(*[int(p) for p in starts]), start)
    else:
        start = starts
    return df.where(start.isNull() | (F.col("offset") >= start))
