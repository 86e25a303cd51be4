"""A folder for the live split in which the small files of its batches are merged into large ones.

Rows lie in folders below ``data``.  The entries below ``log`` say which folders count:
each batch and each merge adds one entry, a single small file that appears in one step.
The entry of a merge names those it replaces.  Readers so change from the old files to
the new ones at once, and what the split writes during a merge counts all the same.  A
merge that was cut off has no entry, and its files are never read.

A merged folder with a full file's worth of text is left alone by later merges, so a row
is rewritten only while the newest large file fills up.  Run one merge at a time.

Replaced files are removed after a while, when readers that still use them have ended,
and only by the process that wrote them.  Those of earlier processes stay; see
:meth:`MergedFolder.unread`.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsieve.operators.delivery import MESSAGE_IDENTITY
from logsieve.operators.routes import SPLIT_COLUMNS, SPLIT_SCHEMA
from logsieve.streaming.split_stream import kept_text, new_run

# Text of a full file: 128 MiB.
FILE_TEXT = 128 << 20
# How long replaced files stay for readers that have begun, and the time between merges, in seconds.
KEEP, EVERY = 3600.0, 60.0
# ``reached`` is the last batch of each run whose rows are in the folder or in those it replaces.
ENTRY_SCHEMA = "name STRING, merged BOOLEAN, text_bytes BIGINT, reached MAP<STRING, BIGINT>, replaces ARRAY<STRING>"


def _entries(spark: SparkSession, sink_path: str) -> list[Row]:
    """All entries of the log.  Those removed during the read were replaced long before it."""
    log = spark.read.schema(ENTRY_SCHEMA).option("recursiveFileLookup", True).option("ignoreMissingFiles", True)
    try:
        return log.json(f"{sink_path}/log").collect()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return []


def _current(entries: list[Row]) -> list[Row]:
    """Entries that no other one replaces."""
    replaced = {name for e in entries for name in e["replaces"]}
    return [e for e in entries if e["name"] not in replaced]


def _rows(spark: SparkSession, sink_path: str, entries: list[Row]) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(*[f"{sink_path}/data/{e['name']}" for e in entries])


def read_merged(spark: SparkSession, sink_path: str) -> DataFrame:
    """All rows written so far, each as often as it was written, with the ``file`` that holds it."""
    entries = _current(_entries(spark, sink_path))
    if not entries:
        return spark.createDataFrame([], f"{SPLIT_SCHEMA}, file STRING").select(*SPLIT_COLUMNS, "file")
    return _rows(spark, sink_path, entries).select(*SPLIT_COLUMNS, F.col("_metadata.file_path").alias("file"))


class MergedFolder:
    """The writing side: an output of :func:`logsieve.streaming.split_stream.start_split_with_commits`."""

    def __init__(self, sink_path: str):
        self.sink_path, self.run, self.restarted = sink_path, "", True
        self._made: set[str] = set()
        self._replaced: dict[str, float] = {}

    def begin(self, spark: SparkSession, checkpoint_path: str) -> None:
        self.run, self.restarted = kept_text(spark, f"{checkpoint_path}/run", new_run), True

    def _publish(self, spark: SparkSession, name: str, merged: bool, text_bytes: int, reached: dict[str, int], replaces: list[str]) -> None:
        entry = spark.createDataFrame([(name, merged, text_bytes, reached, replaces)], ENTRY_SCHEMA)
        entry.coalesce(1).write.json(f"{self.sink_path}/log/{name}")
        self._made.add(name)

    def __call__(self, rows: DataFrame, epoch_id: int) -> None:
        """Write a batch, unless it is a replay of one that is already there."""
        spark = rows.sparkSession
        if self.restarted and any(e["reached"].get(self.run, -1) >= epoch_id for e in _entries(spark, self.sink_path)):
            return
        self.restarted = False
        name, size = new_run(), Observation()
        rows = rows.observe(size, F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("text_bytes"))
        rows.write.parquet(f"{self.sink_path}/data/{name}")
        self._publish(spark, name, False, size.get["text_bytes"], {self.run: epoch_id}, [])

    def written(self, spark: SparkSession) -> DataFrame:
        """Identities of all messages with output."""
        return read_merged(spark, self.sink_path).select(*[F.col(f"src_{c}").alias(c) for c in MESSAGE_IDENTITY])

    def merge(self, spark: SparkSession) -> bool:
        """Merge the files that are not full; false if there is nothing to merge."""
        entries = _entries(spark, self.sink_path)
        current = _current(entries)
        full = {e["name"] for e in current if e["merged"] and e["text_bytes"] >= FILE_TEXT}
        parts = [e for e in current if e["name"] not in full]
        if not parts or (len(parts) == 1 and parts[0]["merged"]):
            return False
        text_bytes = sum(e["text_bytes"] for e in parts)
        # Sorted by topic, so that a reader of one topic skips most of a file.
        rows = _rows(spark, self.sink_path, parts).select(*SPLIT_COLUMNS).coalesce(max(1, text_bytes // FILE_TEXT))
        name = new_run()
        rows.sortWithinPartitions("topic", "src_partition", "src_offset").write.parquet(f"{self.sink_path}/data/{name}")
        reached: dict[str, int] = {}
        for e in entries:
            reached |= {run: max(epoch, reached.get(run, -1)) for run, epoch in e["reached"].items()}
        # Entries that were replaced before are named again: the merge that replaced them may be removed first.
        replaces = [e["name"] for e in entries if e["name"] not in full]
        self._publish(spark, name, True, text_bytes, reached, replaces)
        for old in replaces:
            if old in self._made:
                self._replaced.setdefault(old, time.monotonic())
        return True

    def remove_replaced(self, spark: SparkSession, keep: float = KEEP) -> None:
        """Remove what this object wrote and a merge replaced over ``keep`` seconds ago."""
        jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
        for name in [n for n, since in self._replaced.items() if time.monotonic() - since >= keep]:
            for part in ("log", "data"):
                path = jvm.org.apache.hadoop.fs.Path(f"{self.sink_path}/{part}/{name}")
                path.getFileSystem(conf).delete(path, True)
            del self._replaced[name]
            self._made.discard(name)

    def unread(self, spark: SparkSession) -> list[str]:
        """Replaced folders of earlier processes, which may be removed by hand: first below ``log``, then below ``data``."""
        entries = _entries(spark, self.sink_path)
        current = {e["name"] for e in _current(entries)}
        return sorted(e["name"] for e in entries if e["name"] not in current and e["name"] not in self._made)


def merge_while_running(spark: SparkSession, query: StreamingQuery, sink: MergedFolder, every: float = EVERY, keep: float = KEEP) -> None:
    """Merge the sink's files again and again until the query that writes them ends."""
    while not query.awaitTermination(every):
        sink.merge(spark)
        sink.remove_replaced(spark, keep)
    sink.merge(spark)
