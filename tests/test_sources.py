"""Sources: Kafka options, log-file lines in batch and as a stream."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from logsieve.sources import logfiles


def _lines_file(folder, name, rows):
    table = pa.table({"file_path": [r[0] for r in rows], "line_no": pa.array([r[1] for r in rows], pa.int64()),
                      "line": [r[2] for r in rows]})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


LINES = [
    ("/logs/h1/app.log", 1, "\ufeff{\"common\":{},\"page\":{}}"),
    ("/logs/h1/app.log", 2, "   "),
    ("/logs/h1/app.log", 3, "{\"common\":{},\"start\":{}}\r"),
    ("/logs/h1/app.log", 4, "\tat com.example.Main(Main.java:1)"),  # a made-up stack-trace line
    ("/logs/h1/app.log", 5, "\r"),
    ("/logs/h1/app.log", 6, "\ufeff\ufeff x\r\r"),
]


def test_lines_become_messages(spark):
    df = spark.createDataFrame(LINES, logfiles.LINE_SCHEMA)
    got = {r.src_line: r.value for r in logfiles.lines_to_messages(df).collect()}
    assert got == {1: "{\"common\":{},\"page\":{}}", 3: "{\"common\":{},\"start\":{}}",
                   4: "\tat com.example.Main(Main.java:1)", 6: "\ufeff x\r"}


def test_lines_stream_picks_up_new_files(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    _lines_file(folder, "day1", LINES[:3])
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    stream = logfiles.lines_to_messages(logfiles.read_lines_stream(spark, folder))
    q = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt).start()
    q.processAllAvailable()
    _lines_file(folder, "day2", LINES[3:])
    q.processAllAvailable()
    q.stop()
    assert sorted(r.src_line for r in spark.read.parquet(sink).collect()) == [1, 3, 4, 6]


def test_ingest_appends_to_the_topic(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    _lines_file(folder, "day1", LINES)
    topic, ckpt = os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt")
    q = logfiles.start_ingest_stream(spark, folder, topic, ckpt)
    q.processAllAvailable()
    q.stop()
    streamed = spark.read.parquet(topic).collect()
    assert sorted(r.src_line for r in streamed) == [1, 3, 4, 6]
    batch_topic = os.path.join(scratch, "batch_topic")
    for _ in range(2):
        logfiles.append_to_topic(logfiles.lines_to_messages(spark.createDataFrame(LINES, logfiles.LINE_SCHEMA)), batch_topic)
    appended = spark.read.parquet(batch_topic).collect()
    assert sorted(r.src_line for r in appended) == [1, 1, 3, 3, 4, 4, 6, 6]
    assert {r.topic for r in streamed + appended} == {"ODS_BASE_LOG"}
