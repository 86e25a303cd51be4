"""Jobs that write or stream, checked against the batch split over a whole sample table."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsieve.operators import offsets
from logsieve.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def split_rows(spark, folder):
    return Counter(tuple(r) for r in jobs.log_split(spark, folder).collect())


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_split_equals_batch_and_commits_to_the_end(spark, folder, split_rows):
    out, commits = jobs.stream_split_run(spark, folder)
    assert _rows(out) == split_rows
    ends = {r.partition: r.until_offset for r in jobs.batch_offset_ranges(spark, folder).collect()}
    restored = offsets.restore_offsets(commits, jobs.RAW_TOPIC, jobs.MAIN_GROUP).collect()
    assert {r.partition: r.offset for r in restored} == ends
    next_run = spark.range(1).select(offsets.next_run_seq(jobs.base_ledger(spark, folder), jobs.MAIN_GROUP)).first()[0]
    assert {r.run_seq for r in commits.collect()} == {next_run}
    assert min(r.batch_id for r in commits.collect()) == 0


def test_every_committed_range_is_durable(spark, folder):
    rows = jobs.at_least_once_delivery(spark, folder).collect()
    assert rows and all(r.durable for r in rows)


def test_stream_dedup_equals_batch_dedup(spark, folder):
    assert _rows(jobs.stream_dedup_split(spark, folder)) == _rows(jobs.idempotent_replay(spark, folder))


def test_positions_from_the_sink_are_end_offsets(spark, folder):
    got = {(r.topic, r.partition): r.position for r in jobs.atomic_output_and_offsets(spark, folder).collect()}
    ends = {(r.topic, r.partition): r.until_offset for r in jobs.batch_offset_ranges(spark, folder).collect()}
    assert got == ends


def _split_of(split_rows, keep):
    return Counter({row: n for row, n in split_rows.items() if keep(row)})


def test_resume_splits_exactly_the_restart_rows(spark, folder, split_rows):
    resume = jobs.topic_resume(spark, folder).where(F.col("group_id") == jobs.MAIN_GROUP)
    starts = {}
    for r in resume.collect():
        starts[r.partition] = min(starts.get(r.partition, r.offset), r.offset)
    want = _split_of(split_rows, lambda row: row[3] in starts and row[4] >= starts[row[3]])
    assert _rows(jobs.resume_log_split(spark, folder)) == want


def test_replays(spark, folder, split_rows):
    want = _split_of(split_rows, lambda row: row[3] % 2 == 1 or row[4] >= jobs.BACKFILL_START)
    assert _rows(jobs.replay_from_offsets(spark, folder)) == want
    at = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    topic = jobs.raw_topic(spark, folder).select("partition", "offset", "timestamp").collect()
    late = {(r.partition, r.offset) for r in topic
            if (r.timestamp if r.timestamp.tzinfo else r.timestamp.replace(tzinfo=dt.timezone.utc)) >= at}
    want = _split_of(split_rows, lambda row: (row[3], row[4]) in late)
    assert _rows(jobs.replay_since_timestamp(spark, folder)) == want


def test_publish(spark, folder, split_rows):
    want = Counter()
    for row, n in split_rows.items():
        want[(row[0], row[1])] += n
    unkeyed = jobs.publish_unkeyed(spark, folder).collect()
    assert {r.key for r in unkeyed} == {None}
    assert Counter((r.topic, r.value) for r in unkeyed) == want
    keyed = jobs.publish_keyed(spark, folder).collect()
    assert Counter((r.topic, r.value) for r in keyed) == want
    # Page, display, action and start messages carry the device they are keyed by.
    flat = [r for r in keyed if r.topic not in ("_rejects", "DWD_ERROR_LOG_TOPIC")]
    assert flat and all(r.key == json.loads(r.value).get("mid") for r in flat)
    errors = [r for r in keyed if r.topic == "DWD_ERROR_LOG_TOPIC"]
    assert errors and all(r.key == (json.loads(r.value).get("common") or {}).get("mid") for r in errors)
    seen = {}
    for r in keyed:
        if r.key is not None:
            assert seen.setdefault((r.topic, r.key), r.partition) == r.partition


def test_restart_at_the_end_reads_and_commits_nothing(spark, data_root, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    src = os.path.join(data_root, "sf0.001")
    for t in ["ods_base_log", "raw_log_lines", "consumer_groups"]:
        pq.write_table(pq.read_table(os.path.join(src, f"{t}.parquet")), os.path.join(scratch, f"{t}.parquet"))
    ends = {r.partition: r.until_offset for r in jobs.batch_offset_ranges(spark, src).collect()}
    n = len(ends)
    ledger = pa.table({
        "topic": [jobs.RAW_TOPIC] * n, "group_id": [jobs.MAIN_GROUP] * n,
        "partition": pa.array(list(ends), pa.int32()), "from_offset": pa.array([0] * n, pa.int64()),
        "until_offset": pa.array(list(ends.values()), pa.int64()), "run_seq": pa.array([1] * n, pa.int64()),
        "batch_id": pa.array([0] * n, pa.int64()),
    })
    pq.write_table(ledger, os.path.join(scratch, "offset_ledger.parquet"))
    out, commits = jobs.resume_split(spark, scratch)
    assert out.count() == 0 and commits.count() == 0
    lag = jobs.consumer_lag(spark, scratch).where(F.col("group_id") == jobs.MAIN_GROUP).collect()
    assert lag and all(r.lag == 0 for r in lag)
