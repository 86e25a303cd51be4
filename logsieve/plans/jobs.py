"""The jobs of the log-splitting deployment, each runnable over a folder of tables.

Every function takes a Spark session and the folder that holds the tables
``ods_base_log`` (the raw topic), ``raw_log_lines`` (collected log-file
lines), ``offset_ledger`` (committed consumer positions) and
``consumer_groups``, and returns a DataFrame.  Jobs that write (sinks, ledger
commits, streaming checkpoints) write under a fresh folder inside the shared
checkpoint root and return what they wrote, read back; the input tables are
only ever read, and the ledger is extended by appending next to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import blocks as B
from logsieve.operators import activity, census, counts, delivery, offsets, parse, quality, routes
from logsieve.operators.joins import small_table
from logsieve.session import run_dir
from logsieve.sinks import ledger as ledger_sink
from logsieve.sinks import topics as topic_sink
from logsieve.sources import logfiles
from logsieve.sources.subscribe import subscribe
from logsieve.sources.topics import TOPIC_COLUMNS, from_offsets, read_topic, read_topic_stream, spread_input
from logsieve.streaming import live, merged, once
from logsieve.streaming import split_stream as S
from logsieve.streaming.positions import TopicFolder

# Deployment settings: the raw topic, its consumer groups and the replay point.
RAW_TOPIC = "ODS_BASE_LOG"
MAIN_GROUP = "ODS_BASE_LOG_GROUP"
AUDIT_GROUP = "ODS_BASE_LOG_AUDIT"
REPLAY_FROM = "2026-03-05T12:00:00Z"
BACKFILL_START = 100

# The tables are complete: no file with earlier offsets is still to come.
COMPLETE = "0 minutes"
# Offsets of one bucket in the check of commits against output: 2^12.
OFFSET_BUCKET_BITS = 12

POSITIONS_SCHEMA = "topic STRING, group_id STRING, partition INT, offset BIGINT, run_seq BIGINT, batch_id BIGINT"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def raw_topic(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    """The raw topic; ``spread`` for reads that go straight into the parse."""
    return read_topic(spark, table_path(tables_dir, "ods_base_log"), spread=spread)


def parsed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_messages(raw_topic(spark, tables_dir, spread=True))


def base_ledger(spark: SparkSession, tables_dir: str, *appended: str) -> DataFrame:
    return ledger_sink.read_ledger(spark, table_path(tables_dir, "offset_ledger"), *appended)


def consumer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "consumer_groups"))


def _read_split(spark: SparkSession, path: str) -> DataFrame:
    """Split rows written under ``path`` (an empty write reads as no rows)."""
    return spark.read.schema(routes.SPLIT_SCHEMA).parquet(path).select(*routes.SPLIT_COLUMNS)


def _replay_time() -> F.Column:
    return F.lit(REPLAY_FROM).cast("timestamp")


# --- parsing and the single outputs ----------------------------------------------


def record_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.record_values(raw_topic(spark, tables_dir))


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_logs(raw_topic(spark, tables_dir, spread=True))


def json_object_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.json_object_fields(raw_topic(spark, tables_dir, spread=True))


def json_string_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.json_string_fields(raw_topic(spark, tables_dir, spread=True))


def json_long_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.json_long_fields(raw_topic(spark, tables_dir, spread=True))


def json_array_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.json_array_elements(raw_topic(spark, tables_dir, spread=True))


def error_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.error_logs(parsed_topic(spark, tables_dir))


def non_error_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.non_error_logs(parsed_topic(spark, tables_dir))


def common_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.common_fields(parsed_topic(spark, tables_dir))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.page_views(parsed_topic(spark, tables_dir))


def page_displays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.page_displays(parsed_topic(spark, tables_dir))


def page_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.page_actions(parsed_topic(spark, tables_dir))


def page_actions_with_action_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.page_actions(parsed_topic(spark, tables_dir), with_action_ts=True)


def app_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.app_starts(parsed_topic(spark, tables_dir))


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set-aside messages, written to the ``_rejects`` topic and read back."""
    out = os.path.join(run_dir(spark, "reject_quarantine"), f"topic={B.REJECT_TOPIC}")
    rows = routes.reject_quarantine(parsed_topic(spark, tables_dir))
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.split_logs(parsed_topic(spark, tables_dir))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.flat_outputs(parsed_topic(spark, tables_dir))


def log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.log_status_counts(parsed_topic(spark, tables_dir))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.route_counts_from_parse(parsed_topic(spark, tables_dir))


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clock_skew_report(parsed_topic(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_delivery_report(parsed_topic(spark, tables_dir))


def new_device_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.new_device_starts(parsed_topic(spark, tables_dir))


def reject_reasons_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = raw_topic(spark, tables_dir, spread=True)
    return quality.reject_reasons_by_device(parse.parse_messages(topic, keep=["key", "timestamp"]))


def page_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.page_sessions(parsed_topic(spark, tables_dir))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table of all devices, written and read back."""
    table = os.path.join(run_dir(spark, "device_daily_summary"), "days")
    activity.store_days(activity.device_days(parsed_topic(spark, tables_dir)), table, load=1)
    return activity.read_days(spark, table)


def item_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.item_engagement(parsed_topic(spark, tables_dir))


def release_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.release_health(parsed_topic(spark, tables_dir))


def log_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.field_census(raw_topic(spark, tables_dir, spread=True))


def idempotent_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    once = delivery.distinct_messages(raw_topic(spark, tables_dir))
    return routes.split_logs(parse.parse_messages(once))


# --- log files -----------------------------------------------------------------------


def log_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of all log files, appended to the raw topic and read back."""
    out = os.path.join(run_dir(spark, "log_file_ingest"), "topics")
    messages = logfiles.lines_to_messages(logfiles.read_lines(spark, table_path(tables_dir, "raw_log_lines")))
    logfiles.append_to_topic(messages, out)
    return spark.read.schema(messages.schema).parquet(out).select(*messages.columns)


def file_log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = logfiles.read_lines(spark, table_path(tables_dir, "raw_log_lines"), spread=True)
    messages = logfiles.lines_to_messages(lines)
    parsed = parse.parse_messages(messages, keep=["src_file", "src_line"])
    return routes.split_logs(parsed, source=[("src_file", "src_file"), ("src_line", "src_line")])


# --- offsets of the topic ----------------------------------------------------------


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.batch_offset_ranges(raw_topic(spark, tables_dir))


def partition_offset_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.partition_offset_bounds(raw_topic(spark, tables_dir))


def offsets_for_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.offsets_for_timestamp(raw_topic(spark, tables_dir), _replay_time())


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.offset_gap_report(raw_topic(spark, tables_dir))


def topic_scan_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill read: offset 100 onwards in even partitions, everything in odd ones."""
    topic = read_topic(spark, table_path(tables_dir, "ods_base_log"), RAW_TOPIC, spread=True)
    start = F.when(F.col("partition") % 2 == 0, F.lit(BACKFILL_START).cast("bigint"))
    return from_offsets(topic, start).select(*TOPIC_COLUMNS)


# --- the ledger ------------------------------------------------------------------------


def offset_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.restore_offsets(base_ledger(spark, tables_dir), RAW_TOPIC, AUDIT_GROUP)


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of every group, kept as a table that each run of a group updates.

    The commits come in the order of their runs.  Every version of the table is
    written beside the one before it, which is never changed.
    """
    work, ledger = run_dir(spark, "committed_positions"), base_ledger(spark, tables_dir)
    positions = spark.createDataFrame([], POSITIONS_SCHEMA)
    latest = ledger.agg(F.max("run_seq")).first()[0] or 0
    for name, commits in (("earlier", ledger.where(F.col("run_seq") < latest)), ("latest", ledger.where(F.col("run_seq") == latest))):
        offsets.upsert_positions(positions, commits).write.parquet(os.path.join(work, name))
        positions = spark.read.schema(POSITIONS_SCHEMA).parquet(os.path.join(work, name))
    return positions.select("topic", "group_id", "partition", "offset")


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A compacted ledger, written so that later commits can be appended to it."""
    path = os.path.join(run_dir(spark, "ledger_compaction"), "ledger")
    ledger_sink.append_commits(offsets.compact_ledger(base_ledger(spark, tables_dir)), path, "compacted")
    return ledger_sink.read_ledger(spark, path)


def ledger_continuity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.ledger_continuity_check(base_ledger(spark, tables_dir))


def _topic_ledger_groups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return raw_topic(spark, tables_dir), base_ledger(spark, tables_dir), consumer_groups(spark, tables_dir)


def topic_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.topic_resume(*_topic_ledger_groups(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.consumer_lag(*_topic_ledger_groups(spark, tables_dir))


def _group_starts(spark: SparkSession, tables_dir: str, group_id: str) -> DataFrame:
    starts = offsets.start_positions(*_topic_ledger_groups(spark, tables_dir))
    return starts.where(F.col("group_id") == group_id)


def resume_split(spark: SparkSession, tables_dir: str, group_id: str = MAIN_GROUP) -> tuple[DataFrame, DataFrame]:
    """Restart the split for a group: restore, split, write, then commit.

    Returns the written output and the appended commits, both read back.
    The commit is derived from the written output itself (every message
    leaves at least one row there) and appended only after the write has
    returned, so a position never moves past output that is not durable.
    """
    work = run_dir(spark, "resume")
    ledger = base_ledger(spark, tables_dir)
    starts = _group_starts(spark, tables_dir, group_id).select("group_id", "topic", "partition", "start_offset")
    starts = small_table(starts)
    batch = spread_input(offsets.resume_rows(raw_topic(spark, tables_dir), starts).select(*TOPIC_COLUMNS))
    out_path, ledger_path = os.path.join(work, "output"), os.path.join(work, "ledger")
    topic_sink.write_topics(routes.split_logs(parse.parse_messages(batch)), out_path, mode="overwrite")
    written = _read_split(spark, out_path).select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset")
    )
    commits = offsets.commit_rows(written, starts, group_id, offsets.next_run_seq(ledger, group_id), 0)
    ledger_sink.append_commits(commits, ledger_path, "resume")
    return _read_split(spark, out_path), ledger_sink.read_ledger(spark, ledger_path)


def resume_log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_split(spark, tables_dir)[0]


def offset_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_split(spark, tables_dir)[1]


def group_offset_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the main group back to the replay time by appending empty-range commits."""
    work = run_dir(spark, "reset")
    ledger = base_ledger(spark, tables_dir)
    topic = read_topic(spark, table_path(tables_dir, "ods_base_log"), RAW_TOPIC)
    target = offsets.offsets_for_timestamp(topic, _replay_time())
    rows = offsets.reset_rows(target, MAIN_GROUP, offsets.next_run_seq(ledger, MAIN_GROUP))
    ledger_path = os.path.join(work, "ledger")
    ledger_sink.append_commits(rows, ledger_path, "reset")
    return ledger_sink.read_ledger(spark, ledger_path)


def replay_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: split again from the chosen offsets into the regular sink layout."""
    out = os.path.join(run_dir(spark, "replay_offsets"), "output")
    rows = topic_scan_from_offsets(spark, tables_dir)
    topic_sink.write_topics(routes.split_logs(parse.parse_messages(rows)), out, mode="overwrite")
    return _read_split(spark, out)


def replay_since_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewind to the replay time: record the rewound starts, then split from them."""
    work = run_dir(spark, "replay_time")
    topic = read_topic(spark, table_path(tables_dir, "ods_base_log"), RAW_TOPIC)
    target = offsets.offsets_for_timestamp(topic, _replay_time())
    ledger = base_ledger(spark, tables_dir)
    ledger_path = os.path.join(work, "ledger")
    rewound = offsets.reset_rows(target, MAIN_GROUP, offsets.next_run_seq(ledger, MAIN_GROUP))
    ledger_sink.append_commits(rewound, ledger_path, "rewind")
    starts = ledger_sink.read_ledger(spark, ledger_path).select(
        "topic", "partition", F.col("from_offset").alias("start_offset")
    )
    out = os.path.join(work, "output")
    # Times never decrease with offsets, so this drops nothing and lets the scan skip what is older.
    since = spread_input(from_offsets(topic.where(F.col("timestamp") >= _replay_time()), starts))
    topic_sink.write_topics(routes.split_logs(parse.parse_messages(since)), out, mode="overwrite")
    return _read_split(spark, out)


# --- sinks ---------------------------------------------------------------------------


def publish_unkeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "publish_unkeyed"), "topics")
    topic_sink.write_topics(topic_sink.unkeyed_messages(log_split(spark, tables_dir)), out)
    return spark.read.schema("topic STRING, key STRING, value STRING").parquet(out).select("topic", "key", "value")


def publish_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages in one folder per topic and partition.

    A rebalance on (topic, partition) gathers each partition's messages into
    few files; adaptive execution splits a partition that a hot device fills
    and merges small ones, so no task holds a whole hot key.
    """
    out = os.path.join(run_dir(spark, "publish_keyed"), "topics")
    keyed = topic_sink.keyed_messages(routes.keyed_logs(parsed_topic(spark, tables_dir)))
    keyed = keyed.select("topic", "key", "value", "partition").hint("rebalance", "topic", "partition")
    keyed.write.mode("append").partitionBy("topic", "partition").parquet(out)
    return spark.read.schema("topic STRING, key STRING, value STRING, partition INT").parquet(out).select(
        "topic", "key", "value", "partition"
    )


# --- streaming -------------------------------------------------------------------------


def stream_log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run of the streaming split: from the earliest offsets, commits after each batch."""
    return stream_split_run(spark, tables_dir)[0]


def stream_split_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the streaming split over the raw topic until it has caught up.

    Returns the sink's rows and the ledger commits the run appended.
    """
    work = run_dir(spark, "stream_split")
    sink, ledger_path = os.path.join(work, "output"), os.path.join(work, "ledger")
    run_seq = offsets.next_run_seq(base_ledger(spark, tables_dir), MAIN_GROUP)
    run_seq_value = spark.range(1).select(run_seq.alias("r")).first()["r"]
    path = table_path(tables_dir, "ods_base_log")
    query = S.start_split_with_commits(
        subscribe(spark, path, RAW_TOPIC, starting="earliest"), sink, os.path.join(work, "checkpoint"), ledger_path, MAIN_GROUP,
        int(run_seq_value), TopicFolder(path, COMPLETE)
    )
    S.run_to_completion(query)
    return _read_split(spark, sink), ledger_sink.read_ledger(spark, ledger_path)


def at_least_once_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check of the streaming split's guarantee: every committed range has durable output.

    One row per commit the run appended, with the messages of its range in
    the topic and how many of them have at least one output row.
    """
    output, commits = stream_split_run(spark, tables_dir)
    topic = read_topic(spark, table_path(tables_dir, "ods_base_log"), RAW_TOPIC)
    msgs = topic.select("topic", "partition", "offset").distinct()
    written = output.select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset")
    ).distinct().withColumn("has_output", F.lit(1))
    ranges = small_table(commits.select("topic", "partition", "run_seq", "batch_id", "from_offset", "until_offset"))
    # Ranges are cut into buckets of offsets, so a message meets only the commits near it.
    bucket = lambda c: F.shiftright(c, OFFSET_BUCKET_BITS)
    cut = ranges.withColumn("bucket", F.explode(F.sequence(bucket("from_offset"), bucket(F.greatest("from_offset", F.col("until_offset") - 1)))))
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    in_range = msgs.withColumn("bucket", bucket("offset")).join(cut, ["topic", "partition", "bucket"]).where(inside)
    checked = in_range.join(written, ["topic", "partition", "offset"], "left").groupBy(
        "topic", "partition", "run_seq", "batch_id", "from_offset", "until_offset"
    ).agg(F.count(F.lit(1)).alias("messages"), F.count("has_output").alias("messages_written"))
    return checked.select(
        "topic",
        F.lit(MAIN_GROUP).alias("group_id"),
        "partition",
        "run_seq",
        "batch_id",
        "from_offset",
        "until_offset",
        "messages",
        "messages_written",
        (F.col("messages") == F.col("messages_written")).alias("durable"),
    )


def stream_dedup_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_dir(spark, "stream_dedup")
    sink = os.path.join(work, "output")
    stream = read_topic_stream(spark, table_path(tables_dir, "ods_base_log"))
    S.run_to_completion(S.start_split_to_files(S.dedup_split(stream), sink, os.path.join(work, "checkpoint")))
    return _read_split(spark, sink)


def atomic_output_and_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions derived from the exactly-once sink itself: last source offset + 1."""
    work = run_dir(spark, "atomic")
    sink = os.path.join(work, "output")
    stream = read_topic_stream(spark, table_path(tables_dir, "ods_base_log"))
    S.run_to_completion(once.start_split_once(stream, sink, os.path.join(work, "checkpoint")))
    rows = once.read_published(spark, sink)
    return rows.groupBy(F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition")).agg(
        (F.max("src_offset") + 1).alias("position")
    )


def merged_log_split(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Split a stream until it has caught up, while the small files of its batches are merged."""
    work = run_dir(spark, "merged_split")
    sink = merged.MergedFolder(os.path.join(work, "output"))
    query = S.start_split_with_commits(
        stream, sink, os.path.join(work, "checkpoint"), os.path.join(work, "ledger"), MAIN_GROUP, run_seq=1, available_now=True
    )
    merged.merge_while_running(spark, query, sink, every=5)
    # Nothing else has read the folder yet.
    sink.remove_replaced(spark, keep=0)
    return merged.read_merged(spark, sink.sink_path)


def live_log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that the live split sends for the main group, from its stored positions until it has caught up."""
    work = run_dir(spark, "live_split")
    group = consumer_groups(spark, tables_dir).where(F.col("group_id") == MAIN_GROUP).first()
    job = live.LiveSplit(
        source=table_path(tables_dir, "ods_base_log"), topic=RAW_TOPIC, group_id=MAIN_GROUP, output=os.path.join(work, "output"),
        ledger=os.path.join(work, "ledger"), checkpoint=os.path.join(work, "checkpoint"),
        earlier_ledger=table_path(tables_dir, "offset_ledger"), reset=group["auto_offset_reset"], patience=COMPLETE,
    )
    S.run_to_completion(job.start(spark))
    return live.read_messages(spark, os.path.join(work, "output"))
