"""The live split: a subscription by name, stored positions, keyed messages and new partitions."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsieve.__main__ import main
from logsieve.operators import offsets
from logsieve.plans import jobs
from logsieve.sinks.ledger import read_ledger
from logsieve.sources.topics import TOPIC_SCHEMA
from logsieve.streaming import live
from tests.helpers import topic_rows
from tests.test_streaming import LOGS, _land

COLUMNS = "topic STRING, group_id STRING, partition INT, from_offset BIGINT, until_offset BIGINT, run_seq BIGINT, batch_id BIGINT"


@pytest.fixture
def job(spark, scratch):
    """A topic with two partitions, whose group has read offset 0 of the first one."""
    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    _land(spark, source, topic_rows(LOGS, partitions=2), "a")
    ledger = os.path.join(scratch, "ledger")
    spark.createDataFrame([("ODS_BASE_LOG", "g", 0, 0, 1, 1, 0)], COLUMNS).write.parquet(f"{ledger}/commit=first")
    return live.LiveSplit(source, "ODS_BASE_LOG", "g", os.path.join(scratch, "out"), ledger, os.path.join(scratch, "checkpoint"), trigger="0 seconds")


def _sent(spark, job):
    return Counter((r["src_partition"], r["src_offset"], r["topic"], r["element_index"]) for r in live.read_messages(spark, job.output).collect())


def _expected(spark, rows):
    split = live.keyed_split(spark.createDataFrame(rows, TOPIC_SCHEMA))
    return Counter((r["src_partition"], r["src_offset"], r["topic"], r["element_index"]) for r in split.collect())


def test_one_command_runs_the_job(spark, scratch, job):
    main(["live", "--source", job.source, "--topic", job.topic, "--group", "new", "--output", job.output, "--ledger", job.ledger,
          "--checkpoint", job.checkpoint, "--reset", "earliest", "--until-caught-up"])
    assert _sent(spark, job) == _expected(spark, topic_rows(LOGS, partitions=2))


def test_main_group_resumes_from_the_ledger(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = jobs.live_log_split(spark, folder)
    assert got.columns == live.MESSAGE_COLUMNS
    read = jobs.topic_resume(spark, folder).where(F.col("group_id") == jobs.MAIN_GROUP).select("partition", "offset").distinct()
    want = live.keyed_split(jobs.raw_topic(spark, folder).join(read, ["partition", "offset"])).select(*live.MESSAGE_COLUMNS)
    plain = lambda df: Counter((*tuple(r)[:2], r["value"] if r["topic"] == "_rejects" else json.dumps(json.loads(r["value"])), *tuple(r)[3:]) for r in df.collect())
    assert plain(got) == plain(want) and got.count() > 0
