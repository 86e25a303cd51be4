"""The live split: from the raw topic to the output topics, until it is stopped.

The job subscribes to its topic by name, resumes its consumer group from the offset
ledger, sends every message keyed by its device and then commits the positions of
the batch.  Partitions that the topic gets later are read from their first offset.
Source and output are Kafka (``kafka:host:port,...``) or folders:

    python -m logsieve live --source kafka:broker:9092 --output kafka:broker:9092 \\
        --topic ODS_BASE_LOG --group ODS_BASE_LOG_GROUP --ledger PATH --checkpoint PATH
"""

from __future__ import annotations

import argparse
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsieve.operators.offsets import next_run_seq, restore_offsets, start_positions
from logsieve.operators.parse import parse_messages
from logsieve.operators.routes import keyed_logs
from logsieve.session import build_session
from logsieve.sinks.ledger import read_ledger
from logsieve.sinks.topics import keyed_messages
from logsieve.sources.subscribe import subscribe
from logsieve.sources.topics import from_offsets, kafka_source_options, read_topic
from logsieve.streaming import split_stream as S
from logsieve.streaming.positions import PATIENCE, TopicFolder

KAFKA = "kafka:"
MESSAGE_COLUMNS = ["topic", "key", "value", "partition", "src_partition", "src_offset", "element_index", "reject_reason"]
MESSAGE_SCHEMA = (
    "topic STRING, key STRING, value STRING, partition INT, src_partition INT, src_offset BIGINT, element_index INT, reject_reason STRING"
)


def keyed_split(stream: DataFrame) -> DataFrame:
    """The split's messages with their keys and output partitions."""
    return keyed_messages(keyed_logs(parse_messages(stream)))


def read_messages(spark: SparkSession, output_path: str) -> DataFrame:
    """The messages that a live split has written to a folder."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(output_path).select(*MESSAGE_COLUMNS)


@dataclass(frozen=True)
class LiveSplit:
    """Settings of the job.

    ``reset`` is where a group without commits starts: ``latest`` or ``earliest``.
    ``earlier_ledger`` is a ledger that is read but not written.  ``patience`` is how long
    files with missing offsets may still arrive in a source folder.
    """

    source: str
    topic: str
    group_id: str
    output: str
    ledger: str
    checkpoint: str
    earlier_ledger: str | None = None
    reset: str = "latest"
    patience: str = PATIENCE
    trigger: str = S.TRIGGER

    def _commits(self, spark: SparkSession) -> DataFrame:
        return read_ledger(spark, *[p for p in (self.earlier_ledger, self.ledger) if p])

    def _starts(self, spark: SparkSession) -> dict[int, int]:
        """First offset to read of each partition that is known; others are read from their beginning."""
        ledger = self._commits(spark)
        if self.source.startswith(KAFKA):
            return {r["partition"]: r["offset"] for r in restore_offsets(ledger, self.topic, self.group_id).collect()}
        group = spark.createDataFrame([(self.group_id, self.topic, self.reset)], "group_id STRING, topic STRING, auto_offset_reset STRING")
        starts = start_positions(read_topic(spark, self.source, self.topic), ledger, group)
        return {r["partition"]: r["start_offset"] for r in starts.collect()}

    def _stream(self, spark: SparkSession, starts: dict[int, int]) -> DataFrame:
        if not self.source.startswith(KAFKA):
            return subscribe(spark, self.source, self.topic, starts or "earliest")
        # Kafka takes start offsets only with a list of all partitions, so a new checkpoint
        # of a group with positions reads past the retained messages before them once.
        options = kafka_source_options(self.source.removeprefix(KAFKA), self.topic, self.group_id, "earliest" if starts else self.reset)
        return from_offsets(spark.readStream.format("kafka").options(**options).load(), starts)

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start the job, or go on with it where its checkpoint ends."""
        # The starts belong to the checkpoint: a batch that is replayed after its commit must be whole again.
        held = S.kept_text(spark, f"{self.checkpoint}/starts", lambda: json.dumps(self._starts(spark)))
        starts = {int(p): offset for p, offset in json.loads(held).items()}
        run_seq = spark.range(1).select(next_run_seq(self._commits(spark), self.group_id).alias("run_seq")).first()["run_seq"]
        output = S.KafkaOutput(self.output.removeprefix(KAFKA)) if self.output.startswith(KAFKA) else S.FolderOutput(self.output)
        return S.start_split_with_commits(
            self._stream(spark, starts), output, self.checkpoint, self.ledger, self.group_id, run_seq,
            topic=None if self.source.startswith(KAFKA) else TopicFolder(self.source, self.patience),
            starts={(self.topic, p): offset for p, offset in starts.items()}, split=keyed_split, trigger=self.trigger,
        )


def main(argv: list[str]) -> None:
    """Run the live split until it is stopped."""
    parser = argparse.ArgumentParser(prog="logsieve live", description=main.__doc__)
    for name in ("source", "topic", "group", "output", "ledger", "checkpoint"):
        parser.add_argument(f"--{name}", required=True)
    parser.add_argument("--reset", choices=["latest", "earliest"], default="latest", help="where a group without commits starts")
    parser.add_argument("--until-caught-up", action="store_true", help="stop when everything there is has been split")
    args = parser.parse_args(argv)
    job = LiveSplit(args.source, args.topic, args.group, args.output, args.ledger, args.checkpoint, reset=args.reset)
    query = job.start(build_session("logsieve-live"))
    if args.until_caught_up:
        S.run_to_completion(query)
    else:
        query.awaitTermination()
