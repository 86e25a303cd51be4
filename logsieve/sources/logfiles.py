"""App-server log files as a source of raw messages.

The collector on each host delivers line records ``(file_path, line_no,
line)``; one non-blank line is one message.  Cleaning removes one leading
byte-order mark and one trailing carriage return (CRLF hosts) and nothing
else: lines are not validated here, so non-JSON lines reach the split and are
set aside there with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sinks.topics import keep_topics_open, write_topics
from logsieve.sources.topics import spread_input, stream_reader

LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"

# The same cleaning in plain SQL over a table raw_log_lines, as an independent check.
LOG_FILE_INGEST_SQL = """
WITH no_bom AS (
  SELECT file_path, line_no,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM raw_log_lines),
cleaned AS (
  SELECT file_path, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS value
  FROM no_bom)
SELECT 'ODS_BASE_LOG' AS topic, value, file_path AS src_file, line_no AS src_line
FROM cleaned
WHERE NOT regexp_matches(value, '^[ \\t\\n\\r\\x0b\\x0c]*$')
"""
RAW_TOPIC = "ODS_BASE_LOG"


def clean_line(line):
    """Drop one leading U+FEFF and one trailing CR."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def lines_to_messages(lines: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """One message ``(topic, value, src_file, src_line)`` per non-blank cleaned line."""
    cleaned = lines.select(
        F.lit(topic).alias("topic"),
        clean_line(F.col("line")).alias("value"),
        F.col("file_path").alias("src_file"),
        F.col("line_no").cast("bigint").alias("src_line"),
    )
    return cleaned.where(~F.col("value").rlike(r"^\s*$"))


def read_lines(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Line records; ``spread`` asks for at least one partition per core."""
    df = spark.read.schema(LINE_SCHEMA).parquet(path)
    return spread_input(df) if spread else df


def read_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Line records as a stream: every new file the collector lands is picked up."""
    reader, path = stream_reader(spark, path, LINE_SCHEMA)
    return reader.parquet(path)


def append_to_topic(messages: DataFrame, topic_path: str) -> None:
    """Append ingested messages to an offline topic folder (one sub-folder per topic).

    Offsets are a broker's to assign; offline, the source file and line keep
    each message's identity.
    """
    write_topics(messages, topic_path)


def start_ingest_stream(spark: SparkSession, lines_path: str, topic_path: str, checkpoint_path: str):
    """Ingest collected lines continuously: every new file of lines becomes messages in the topic.

    The file sink commits each batch together with the files it consumed, so
    a restart neither loses nor repeats lines.  Readers see the folder through
    the sink's log, so only this stream should write to it.
    """
    keep_topics_open(spark)
    messages = lines_to_messages(read_lines_stream(spark, lines_path))
    return (
        messages.writeStream.format("parquet")
        .option("path", topic_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("topic")
        .start()
    )
