"""Streaming runs: stream equals batch, commits follow output, crashes lose nothing."""

import datetime as dt
import json
import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logsieve.operators import offsets
from logsieve.sources.subscribe import subscribe
from logsieve.sources.topics import read_topic
from logsieve.streaming import once, positions
from logsieve.streaming.positions import TopicFolder
from tests.helpers import canonical, topic_rows

LOGS = [
    '{"common":{"mid":"m1"},"page":{"page_id":"home"},"displays":[{"item":"a"},null,{"item":"b"}],"ts":1}',
    '{"common":{"mid":"m2"},"start":{"entry":"icon","loading_time":"12.5"},"ts":2}',
    '{"err":{"code":1}}',
    '{"common":{},"ts":3}',
    "not json",
    None,
    '{"common":{"mid":"m3"},"page":{},"actions":[{"action_id":"x","ts":9}],"ts":4}',
    '{"common":{"mid":"m1"},"page":{"page_id":"cart"},"ts":5}',
]


_ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _land(spark, folder, rows, name):
    """Land one file of topic records, as a producer's file drop would."""
    cols = list(zip(*rows))
    table = pa.table([pa.array([None if v is None else bytes(v) for v in cols[0]], pa.binary()),
                      pa.array([None if v is None else bytes(v) for v in cols[1]], pa.binary()),
                      pa.array(cols[2], pa.string()), pa.array(cols[3], pa.int32()), pa.array(cols[4], pa.int64()),
                      pa.array(cols[5], pa.timestamp("us", tz="UTC")), pa.array(cols[6], pa.int32())],
                     schema=_ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _split_rows(df):
    return canonical(
        (r.topic, r.value if r.topic in ("_rejects", "DWD_ERROR_LOG_TOPIC") else json.loads(r.value), r.src_partition,
         r.src_offset, r.element_index, r.reject_reason)
        for r in df.collect()
    )


@pytest.fixture
def topic_dir(spark, scratch):
    """A topic folder landed in three files, with one message delivered twice."""
    rows = topic_rows(LOGS * 3, partitions=2)
    folder = os.path.join(scratch, "topic")
    os.makedirs(folder)
    for i, chunk in enumerate([rows[:8], rows[8:16], rows[16:] + rows[3:4]]):
        _land(spark, folder, chunk, f"part{i}")
    return folder, rows + rows[3:4]


def test_subscribe_latest_skips_backlog(spark, scratch):
    folder = os.path.join(scratch, "topic")
    os.makedirs(folder)
    _land(spark, folder, topic_rows(LOGS[:4]), "old")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    stream = subscribe(spark, folder, "ODS_BASE_LOG", starting="latest")
    q = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt).start()
    q.processAllAvailable()
    new = [(None, bytearray(b"{}"), "ODS_BASE_LOG", 0, 4 + i, r[5], 0) for i, r in enumerate(topic_rows(LOGS[:2]))]
    _land(spark, folder, new, "new")
    q.processAllAvailable()
    q.stop()
    assert sorted(r.offset for r in spark.read.parquet(sink).collect()) == [4, 5]


def _age(folder, name, seconds):
    then = time.time() - seconds
    os.utime(os.path.join(folder, f"{name}.parquet"), (then, then))


def test_missing_offsets_hold_a_position_for_a_while(spark, scratch):
    folder = os.path.join(scratch, "topic")
    os.makedirs(folder)
    rows = topic_rows(LOGS)
    _land(spark, folder, rows[:3], "a")
    _land(spark, folder, rows[5:], "b")
    reached = lambda: positions.reached(read_topic(spark, folder), {}, TopicFolder(folder))
    assert reached() == {("ODS_BASE_LOG", 0): (0, 3, 8)}
    _age(folder, "b", 3600)
    assert reached() == {("ODS_BASE_LOG", 0): (0, 8, 8)}


def test_ranges_of_seen_offsets():
    firsts, lasts = once.merge_ranges(np.array([5, 1, 9, 2]), np.array([7, 1, 9, 4]))
    assert (firsts.tolist(), lasts.tolist()) == ([1, 9], [7, 9])
