"""The sink whose small files are merged: no reader ever misses a row or sees it twice."""

import os

import pytest

from logsieve.operators import parse, routes
from logsieve.plans import jobs
from logsieve.sources.topics import TOPIC_SCHEMA, read_topic_stream
from logsieve.streaming import merged
from tests.helpers import topic_rows

LOG = '{"common":{"mid":"m%d"},"page":{"page_id":"home"},"ts":%d}'


def _batch(spark, first, n=3):
    """Split rows with offsets from ``first`` on, the first one twice."""
    rows = [("T", f"v{i}", "RAW", 0, i, 0, None) for i in [first, *range(first, first + n)]]
    return spark.createDataFrame(rows, routes.SPLIT_SCHEMA)


def _offsets(spark, sink):
    return sorted(r.src_offset for r in merged.read_merged(spark, sink.sink_path).collect())


def _folders(sink):
    return sorted(os.listdir(os.path.join(sink.sink_path, "data")))


@pytest.fixture
def sink(spark, scratch):
    s = merged.MergedFolder(os.path.join(scratch, "sink"))
    s.begin(spark, os.path.join(scratch, "checkpoint"))
    return s


def test_merging_keeps_every_row_as_often_as_it_was_written(spark, sink):
    assert _offsets(spark, sink) == [] and not sink.merge(spark)
    for epoch in range(3):
        sink(_batch(spark, 10 * epoch), epoch)
    sink(_batch(spark, 0).limit(0), 3)
    want = _offsets(spark, sink)
    assert want == [0, 0, 1, 2, 10, 10, 11, 12, 20, 20, 21, 22]
    assert sink.merge(spark) and _offsets(spark, sink) == want
    assert len({r.file for r in merged.read_merged(spark, sink.sink_path).collect()}) == 1
    assert not sink.merge(spark) and _offsets(spark, sink) == want


def test_a_reader_that_began_before_the_merge_can_finish(spark, sink):
    sink(_batch(spark, 0), 0)
    sink(_batch(spark, 10), 1)
    reader = merged.read_merged(spark, sink.sink_path)
    sink.merge(spark)
    sink.remove_replaced(spark)
    assert reader.count() == 8 and len(_folders(sink)) == 3
    sink.remove_replaced(spark, keep=0)
    assert len(_folders(sink)) == 1 and len(_offsets(spark, sink)) == 8


def test_rows_written_during_a_merge_are_kept(spark, sink, monkeypatch):
    sink(_batch(spark, 0), 0)
    publish = sink._publish

    def write_first(spark, name, is_merge, *rest):
        if is_merge:
            monkeypatch.setattr(sink, "_publish", publish)
            sink(_batch(spark, 10), 1)
        publish(spark, name, is_merge, *rest)

    monkeypatch.setattr(sink, "_publish", write_first)
    sink.merge(spark)
    assert _offsets(spark, sink) == [0, 0, 1, 2, 10, 10, 11, 12]


def test_a_merge_cut_off_before_its_entry_changes_nothing(spark, sink, monkeypatch):
    sink(_batch(spark, 0), 0)
    sink(_batch(spark, 10), 1)
    want = _offsets(spark, sink)

    def cut_off(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sink, "_publish", cut_off)
        with pytest.raises(KeyboardInterrupt):
            sink.merge(spark)
    assert _offsets(spark, sink) == want
    assert sink.merge(spark) and _offsets(spark, sink) == want


def test_a_replayed_batch_is_not_written_again(spark, sink, scratch):
    """The process stops after the write, before the stream notes the batch; a merge came between."""
    sink(_batch(spark, 0), 0)
    sink(_batch(spark, 10), 1)
    sink.merge(spark)
    sink.remove_replaced(spark, keep=0)
    again = merged.MergedFolder(sink.sink_path)
    again.begin(spark, os.path.join(scratch, "checkpoint"))
    again(_batch(spark, 10), 1)
    again(_batch(spark, 20), 2)
    want = [0, 0, 1, 2, 10, 10, 11, 12, 20, 20, 21, 22]
    assert _offsets(spark, sink) == want
    # A new checkpoint counts from 0 and is another run.
    other = merged.MergedFolder(sink.sink_path)
    other.begin(spark, os.path.join(scratch, "checkpoint-2"))
    other(_batch(spark, 30), 0)
    assert _offsets(spark, sink) == [*want, 30, 30, 31, 32]


def test_files_of_earlier_processes_are_listed_and_stay(spark, sink, scratch):
    sink(_batch(spark, 0), 0)
    later = merged.MergedFolder(sink.sink_path)
    later.begin(spark, os.path.join(scratch, "checkpoint"))
    later(_batch(spark, 10), 1)
    later.merge(spark)
    later(_batch(spark, 20), 2)
    later.merge(spark)
    later.remove_replaced(spark, keep=0)
    # The first merge is gone, and the folder that it replaced still does not count.
    assert len(later.unread(spark)) == 1 and len(_folders(sink)) == 2
    assert _offsets(spark, sink) == [0, 0, 1, 2, 10, 10, 11, 12, 20, 20, 21, 22]


def test_full_files_are_left_alone(spark, sink, monkeypatch):
    monkeypatch.setattr(merged, "FILE_TEXT", 8)
    sink(_batch(spark, 0), 0)
    sink.merge(spark)
    first = {r.file for r in merged.read_merged(spark, sink.sink_path).collect()}
    assert not sink.merge(spark)
    sink(_batch(spark, 10), 1)
    sink.merge(spark)
    assert first < {r.file for r in merged.read_merged(spark, sink.sink_path).collect()}


def test_merged_stream_equals_the_batch_split(spark, scratch):
    rows = topic_rows([LOG % (i, i) for i in range(12)] + ["not json", None], partitions=2)
    topic = spark.createDataFrame(rows + rows[:1], TOPIC_SCHEMA)
    topic.repartition(4).write.parquet(os.path.join(scratch, "topic"))
    got = jobs.merged_log_split(spark, read_topic_stream(spark, os.path.join(scratch, "topic"), max_files_per_trigger=1))
    key = lambda df: sorted(map(repr, df.select(*routes.SPLIT_COLUMNS).collect()))
    assert key(got) == key(routes.split_logs(parse.parse_messages(topic)))
    assert len({r.file for r in got.collect()}) == 1
