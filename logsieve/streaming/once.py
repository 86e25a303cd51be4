"""The split with every message in the sink exactly once, however late or often it comes.

A message is a repeat if its offset has been seen before.  Seen offsets are kept as
ranges in the stream's state, one short list for every 65,536 offsets of a
partition, so the state follows the holes in the offsets and not the messages, and a
busy partition is spread over many tasks.  The rows then go to Spark's file sink, which
publishes a batch in one step, together with the offsets that can be read from it.

The file sink skips batch numbers that it already has, so every checkpoint has a
folder of its own below the sink.  What the sink held when a checkpoint began is kept
beside it, as ranges too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from logsieve.operators.routes import SPLIT_COLUMNS, SPLIT_SCHEMA
from logsieve.streaming.split_stream import TRIGGER, kept_text, new_run, split_stream, start_split_to_files

RANGES = "firsts ARRAY<BIGINT>, lasts ARRAY<BIGINT>"
MESSAGE = "topic STRING, partition INT, offset BIGINT, value BINARY"
BUCKET = ["topic", "partition", "bucket"]
# Offsets of one bucket: 2^16.
BUCKET_BITS = 16


def merge_ranges(firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that do not overlap, with those that follow one another joined."""
    order = np.argsort(firsts, kind="stable")
    firsts, lasts = firsts[order], lasts[order]
    begins = np.append(True, firsts[1:] > lasts[:-1] + 1)
    return firsts[begins], lasts[np.append(begins[1:], True)]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Messages with offsets that the bucket's ranges do not hold yet."""
    firsts, lasts = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for batch in batches:
        batch = batch.drop_duplicates("offset")
        offsets = batch["offset"].to_numpy()
        at = np.searchsorted(firsts, offsets, "right") - 1
        new = offsets > np.append(lasts, -1)[at]
        if new.any():
            firsts, lasts = merge_ranges(np.append(firsts, offsets[new]), np.append(lasts, offsets[new]))
            yield batch.loc[new, ["topic", "partition", "offset", "value"]]
    state.update((firsts.tolist(), lasts.tolist()))


def offset_ranges(rows: DataFrame) -> DataFrame:
    """The offsets of split rows as ranges per bucket; a bucket's set has a bounded size."""
    offsets = rows.select(F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"), F.shiftright("src_offset", BUCKET_BITS).alias("bucket"), "src_offset")
    held = offsets.groupBy(*BUCKET).agg(F.array_sort(F.collect_set("src_offset")).alias("held"))
    beside = lambda step: lambda offset, i: F.coalesce(F.get("held", i + step) != offset + step, F.lit(True))
    return held.select(*BUCKET, F.filter("held", beside(-1)).alias("firsts"), F.filter("held", beside(1)).alias("lasts"))


def read_published(spark: SparkSession, sink_path: str) -> DataFrame:
    """The rows of all published batches."""
    rows = spark.createDataFrame([], SPLIT_SCHEMA).select(*SPLIT_COLUMNS)
    try:
        runs = [r["value"] for r in spark.read.text(f"{sink_path}/runs").distinct().collect()]
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return rows
    for run in sorted(runs):
        try:
            rows = rows.union(spark.read.schema(SPLIT_SCHEMA).parquet(f"{sink_path}/run={run}").select(*SPLIT_COLUMNS))
        except AnalysisException as e:
            # The run has a name but has not started.
            if "PATH_NOT_FOUND" not in str(e):
                raise
    return rows


def _begin(spark: SparkSession, sink_path: str, checkpoint_path: str) -> str:
    """The run of a checkpoint.  A new one first notes what the sink holds."""

    def start() -> str:
        offset_ranges(read_published(spark, sink_path)).write.mode("overwrite").parquet(f"{checkpoint_path}/held-before")
        run = new_run()
        spark.createDataFrame([(run,)], "value STRING").coalesce(1).write.mode("append").text(f"{sink_path}/runs")
        return run

    return kept_text(spark, f"{checkpoint_path}/run", start)


def start_split_once(stream: DataFrame, sink_path: str, checkpoint_path: str, trigger: str | None = TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Split a stream so that every message reaches the sink exactly once; see :func:`read_published`."""
    spark = stream.sparkSession
    run = _begin(spark, sink_path, checkpoint_path)
    before = spark.read.schema(f"topic STRING, partition INT, bucket BIGINT, {RANGES}").parquet(f"{checkpoint_path}/held-before")
    messages = stream.select("topic", "partition", "offset", "value", F.shiftright("offset", BUCKET_BITS).alias("bucket"))
    inside = F.exists(F.arrays_zip("firsts", "lasts"), lambda r: F.col("offset").between(r["firsts"], r["lasts"]))
    late = messages.join(before, BUCKET, "left").where(~F.coalesce(inside, F.lit(False))).select(*messages.columns)
    once = late.groupBy(*BUCKET).applyInPandasWithState(_unseen, MESSAGE, RANGES, "append", "NoTimeout")
    return start_split_to_files(split_stream(once), f"{sink_path}/run={run}", checkpoint_path, trigger, available_now)
