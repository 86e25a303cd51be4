"""Reports on deliveries, new devices and the ledger."""

import os

from logsieve.operators import offsets, parse, quality
from logsieve.plans import jobs
from logsieve.sinks.ledger import read_ledger
from tests.helpers import T0, topic_df

START_MS = int(T0.timestamp() * 1000)


def _start(mid, ts, is_new="null"):
    return '{"common":{"mid":%s,"is_new":%s},"start":{},"ts":%d}' % (mid, is_new, ts)


def test_late_deliveries_per_hour(spark):
    """Message i is delivered i seconds after the start."""
    df = topic_df(spark, [_start('"a"', START_MS - 600_000), _start('"a"', START_MS + 1000 - 600_001), _start('"a"', START_MS + 9000), _start('"a"', 0), "bad"])
    got = quality.late_delivery_report(parse.parse_messages(df.union(df))).collect()
    assert [(r.messages, r.late_messages, r.max_lag_ms) for r in got] == [(3, 1, 600_001)]


def test_first_start_of_each_device(spark):
    df = topic_df(spark, [_start('"a"', 9, '"1"'), _start('"a"', 5), _start('"a"', 5, '"1"'), _start('"b"', 7, '"1"'), _start('"b"', 0), _start("null", 3)])
    got = {r.mid: tuple(r)[1:] for r in quality.new_device_starts(parse.parse_messages(df.union(df))).collect()}
    assert got == {"a": (5, None, 3, False, 2), "b": (7, "1", 1, True, 0)}


def test_compacted_ledger_keeps_every_position_and_hole(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ledger, compact = read_ledger(spark, f"{folder}/offset_ledger.parquet"), jobs.ledger_compaction(spark, folder)
    assert compact.count() < ledger.distinct().count()
    for view in (offsets.committed_positions, lambda x: offsets.ledger_continuity_check(x), offsets.compact_ledger):
        if view is offsets.compact_ledger:
            assert sorted(view(compact).collect()) == sorted(compact.collect())
        else:
            assert sorted(map(str, view(compact).collect())) == sorted(map(str, view(ledger).collect()))
