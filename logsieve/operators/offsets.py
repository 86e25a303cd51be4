"""Offsets of a topic and the consumer-position ledger.

The ledger is an append-only table of commits ``(topic, group_id, partition,
from_offset, until_offset, run_seq, batch_id)``; ``until_offset`` is the next
offset to read.  The last commit in ``(run_seq, batch_id)`` order wins, even
when it moves a position backwards, and a partition missing from later commits
keeps its value.

All operators are aggregations: per-partition summaries shuffle only partial
aggregates, and anything that needs every offset of a partition in order
(holes in the sequence) is cut into fixed offset buckets first, so one hot
partition never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.operators.joins import small_table

LEDGER_COLUMNS = ["topic", "group_id", "partition", "from_offset", "until_offset", "run_seq", "batch_id"]
LEDGER_SCHEMA = (
    "topic STRING, group_id STRING, partition INT, from_offset BIGINT, "
    "until_offset BIGINT, run_seq BIGINT, batch_id BIGINT"
)

# Offsets per bucket when a partition's offset sequence is scanned in order; it bounds
# the number of distinct offsets gathered into one bucket.
GAP_BUCKET = 1 << 16

def _distinct_offsets(topic_df: DataFrame) -> DataFrame:
    return topic_df.select("topic", "partition", "offset").distinct()


# --- the topic ------------------------------------------------------------------


def batch_offset_ranges(batch: DataFrame) -> DataFrame:
    """Half-open offset range and message count of each partition in a batch.

    Taken before any filtering; repeated deliveries do not change it.
    """
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def partition_offset_bounds(topic_df: DataFrame) -> DataFrame:
    """Earliest and end offsets, message and repeat counts, and time range per partition."""
    return topic_df.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("messages"),
        (F.count(F.lit(1)) - F.count_distinct("offset")).alias("repeated_rows"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def offsets_for_timestamp(topic_df: DataFrame, at: Column | str) -> DataFrame:
    """First offset produced at or after ``at`` per partition, else its end offset."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    return topic_df.groupBy("topic", "partition").agg(
        F.coalesce(
            F.min(F.when(F.col("timestamp") >= at_col, F.col("offset"))),
            F.max("offset") + 1,
        ).alias("offset")
    )


def offset_gap_report(topic_df: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets between a partition's first and last offset.

    Offsets are grouped into buckets of ``bucket`` consecutive offsets, and each
    bucket's distinct offsets are gathered into one sorted array - at most
    ``bucket`` values, whatever the data size.  The set is built map-side
    before the one shuffle, so repeated deliveries of a message collapse where
    they are read instead of all meeting in one task, and a hot partition is
    spread over its many buckets.  Holes inside a bucket come from adjacent
    array elements; holes that span buckets come from a much smaller table of
    per-bucket first and last offsets.
    """
    per_bucket = (
        topic_df.select("topic", "partition", "offset")
        .where(F.col("offset").isNotNull())
        .groupBy("topic", "partition", F.expr(f"offset div {int(bucket)}").alias("bucket"))
        .agg(F.array_sort(F.collect_set("offset")).alias("offs"))
    )
    inner = per_bucket.select(
        "topic",
        "partition",
        F.explode(
            F.expr(
                "filter(zip_with(slice(offs, 1, size(offs) - 1), slice(offs, 2, size(offs) - 1),"
                " (a, b) -> named_struct('gap_from', a + 1, 'gap_until', b)), g -> g.gap_until > g.gap_from)"
            )
        ).alias("g"),
    ).select("topic", "partition", "g.gap_from", "g.gap_until")
    edges = per_bucket.select(
        "topic", "partition", "bucket", F.col("offs")[0].alias("first"), F.element_at("offs", -1).alias("last")
    )
    across = (
        edges.withColumn(
            "next_first", F.lead("first").over(Window.partitionBy("topic", "partition").orderBy("bucket"))
        )
        .where(F.col("next_first") > F.col("last") + 1)
        .select("topic", "partition", (F.col("last") + 1).alias("gap_from"), F.col("next_first").alias("gap_until"))
    )
    return inner.unionByName(across).withColumn("missing", F.col("gap_until") - F.col("gap_from"))


# --- the ledger -----------------------------------------------------------------


def committed_positions(ledger: DataFrame) -> DataFrame:
    """Current position of every topic, group and partition with a commit.

    The winning commit is the last in ``(run_seq, batch_id)`` order; identical
    repeated commit rows are the same commit and tie harmlessly.
    """
    return ledger.groupBy("topic", "group_id", "partition").agg(
        F.max_by("until_offset", F.struct("run_seq", "batch_id")).alias("offset")
    )


def restore_offsets(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """One group's position per partition; empty when the group never committed."""
    mine = ledger.where((F.col("topic") == topic) & (F.col("group_id") == group_id))
    return committed_positions(mine)


def upsert_positions(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """Positions table ``(topic, group_id, partition, offset, run_seq, batch_id)`` after new commits.

    Each key keeps the entry from the latest commit in ``(run_seq, batch_id)``
    order, whichever table it comes from; untouched keys keep their row.
    """
    cols = ["topic", "group_id", "partition", "offset", "run_seq", "batch_id"]
    incoming = commits.select(
        "topic", "group_id", "partition", F.col("until_offset").alias("offset"), "run_seq", "batch_id"
    )
    both = positions.select(*cols).unionByName(incoming)
    order = F.struct("run_seq", "batch_id")
    return both.groupBy("topic", "group_id", "partition").agg(
        F.max_by("offset", order).alias("offset"),
        F.max(order).alias("_order"),
    ).select("topic", "group_id", "partition", "offset", "_order.run_seq", "_order.batch_id")


def ledger_continuity_check(ledger: DataFrame) -> DataFrame:
    """Commits whose range does not start where the previous commit ended.

    ``kind`` is ``gap`` when the range starts after the previous end and
    ``overlap`` when it starts before it.  The ledger holds one row per batch
    and partition, so a window per group and partition stays small.
    """
    w = Window.partitionBy("topic", "group_id", "partition").orderBy("run_seq", "batch_id")
    prev = ledger.select(*LEDGER_COLUMNS).distinct().withColumn("prev_until", F.lag("until_offset").over(w))
    return prev.where(F.col("prev_until").isNotNull() & (F.col("from_offset") != F.col("prev_until"))).select(
        "topic",
        "group_id",
        "partition",
        "run_seq",
        "batch_id",
        "from_offset",
        "prev_until",
        F.when(F.col("from_offset") > F.col("prev_until"), F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
    )


def next_run_seq(ledger: DataFrame, group_id: str) -> Column:
    """Scalar subquery: the group's largest run_seq + 1, or 1 when it has none."""
    return (
        ledger.where(F.col("group_id") == group_id)
        .agg(F.coalesce(F.max("run_seq") + 1, F.lit(1)).cast("bigint").alias("run_seq"))
        .scalar()
    )


# --- where consumers start --------------------------------------------------------


def partition_bounds(topic_df: DataFrame) -> DataFrame:
    """Earliest and end offset of each topic partition."""
    return topic_df.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def start_positions(
    topic_df: DataFrame, ledger: DataFrame, groups: DataFrame, bounds: DataFrame | None = None
) -> DataFrame:
    """Start offset of every group and partition of its topic on restart.

    A group with commits resumes each partition at its restored position, or
    at the earliest offset where the partition has none.  A group with no
    commits starts at the end offset for ``latest`` and at the earliest offset
    for ``earliest``.  Columns: ``group_id, topic, partition, start_offset,
    earliest_offset, end_offset``.  ``bounds`` may pass precomputed
    :func:`partition_bounds` of ``topic_df``.
    """
    bounds = partition_bounds(topic_df) if bounds is None else bounds
    restored = committed_positions(ledger)
    active = ledger.select("topic", "group_id").distinct().withColumn("has_commits", F.lit(True))
    g = groups.select("group_id", "topic", "auto_offset_reset").join(active, ["topic", "group_id"], "left")
    per_partition = g.join(bounds, "topic").join(restored, ["topic", "group_id", "partition"], "left")
    start = (
        F.when(F.col("has_commits").isNotNull(), F.coalesce(F.col("offset"), F.col("earliest_offset")))
        .when(F.lower(F.col("auto_offset_reset")) == "latest", F.col("end_offset"))
        .otherwise(F.col("earliest_offset"))
    )
    return per_partition.select(
        "group_id", "topic", "partition", start.alias("start_offset"), "earliest_offset", "end_offset"
    )


def any_of(conditions: list[Column]) -> Column:
    """True where one of the conditions holds; halves are joined so that the expression stays shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def from_starts(starts: DataFrame) -> Column:
    """A condition on ``partition`` and ``offset`` that the topic's scan can prune by.

    It has one term per partition, with the lowest start of any group.
    """
    lowest = starts.groupBy("partition").agg(F.min("start_offset").alias("start")).orderBy("partition").collect()
    return any_of([(F.col("partition") == r["partition"]) & (F.col("offset") >= r["start"]) for r in lowest])


def resume_rows(topic_df: DataFrame, starts: DataFrame) -> DataFrame:
    """Each group's input rows at or after its partition's start, one row per group and input row.

    ``starts`` has one row per group and partition; it is measured and
    broadcast (see :mod:`logsieve.operators.joins`), so the topic side is
    never shuffled, and the scan skips what lies before every start.
    """
    small = small_table(starts.select("group_id", "topic", "partition", "start_offset"))
    return topic_df.where(from_starts(small)).join(small, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))


def topic_resume(topic_df: DataFrame, ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Messages each group reads on restart: ``group_id, partition, offset, timestamp``."""
    starts = start_positions(topic_df, ledger, groups)
    return resume_rows(topic_df, starts).select("group_id", "partition", "offset", "timestamp")


def consumer_lag(topic_df: DataFrame, ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct offsets at or after each group's position, per group and partition.

    The topic is scanned once: its offsets are made distinct (one even shuffle
    on the full identity), the partition bounds come from those, and the
    small table of starts is joined back and counted with map-side partial
    counts.  Every partition has offsets, so every group and partition keeps
    a row, with lag 0 where nothing is left to read.
    """
    distinct = _distinct_offsets(topic_df)
    starts = start_positions(topic_df, ledger, groups, bounds=partition_bounds(distinct))
    small = small_table(starts.select("group_id", "topic", "partition", "start_offset", "end_offset"))
    joined = distinct.join(small, ["topic", "partition"])
    return joined.groupBy("group_id", "partition", "start_offset", "end_offset").agg(
        F.count(F.when(F.col("offset") >= F.col("start_offset"), 1)).alias("lag")
    ).select("group_id", "partition", F.col("start_offset").alias("position"), "end_offset", "lag")


# --- commits ----------------------------------------------------------------------


def commit_rows(batch: DataFrame, starts: DataFrame | None, group_id: str, run_seq: Column, batch_id: int) -> DataFrame:
    """Ledger rows for one processed batch: one per partition that had rows.

    ``from_offset`` is the partition's start when ``starts`` is given
    (``topic, partition, start_offset``), else the smallest offset of the
    batch; ``until_offset`` is the largest offset + 1.  An empty batch gives no
    rows, so nothing is committed for it.
    """
    ranges = batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("until_offset")
    )
    if starts is not None:
        ranges = ranges.join(starts.select("topic", "partition", "start_offset"), ["topic", "partition"], "left")
        first = F.coalesce(F.col("start_offset"), F.col("first_offset"))
    else:
        first = F.col("first_offset")
    return ranges.select(
        "topic",
        F.lit(group_id).alias("group_id"),
        F.col("partition").cast("int").alias("partition"),
        first.cast("bigint").alias("from_offset"),
        F.col("until_offset").cast("bigint"),
        run_seq.cast("bigint").alias("run_seq"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def reset_rows(positions: DataFrame, group_id: str, run_seq: Column) -> DataFrame:
    """Ledger rows that move a group to ``positions`` ``(topic, partition, offset)``.

    Each row is an empty range at the new position, so restoring the group
    afterwards returns exactly these offsets, even where they are lower.
    """
    return positions.select(
        "topic",
        F.lit(group_id).alias("group_id"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("from_offset"),
        F.col("offset").cast("bigint").alias("until_offset"),
        run_seq.cast("bigint").alias("run_seq"),
        F.lit(0).cast("bigint").alias("batch_id"),
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with each chain of commits that continue one another merged into one row.

    Commits of different runs stay apart, and so do those around a hole or a
    rewind, so every position and every finding of the continuity check stays.
    """
    run = Window.partitionBy("topic", "group_id", "partition", "run_seq").orderBy("batch_id")
    begins = F.coalesce(F.lag("until_offset").over(run) != F.col("from_offset"), F.lit(True))
    chains = ledger.distinct().withColumn("begins", begins.cast("int")).withColumn("chain", F.sum("begins").over(run))
    return chains.groupBy("topic", "group_id", "partition", "run_seq", "chain").agg(
        F.min_by("from_offset", "batch_id").alias("from_offset"), F.max_by("until_offset", "batch_id").alias("until_offset"),
        F.min("batch_id").alias("batch_id")).select(*LEDGER_COLUMNS)
