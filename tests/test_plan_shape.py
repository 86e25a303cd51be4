"""Physical plans: one parse per message, no shuffle, no Python; restarts that skip what was read."""

import pytest

from logsieve.operators import offsets, parse, routes
from tests.helpers import topic_df


def _physical_plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_split_parses_once_without_shuffle(spark, capsys):
    df = topic_df(spark, ['{"common":{},"page":{},"displays":[{}]}', '{"err":{}}'] * 20)
    plan = _physical_plan(routes.split_logs(parse.parse_messages(df)), capsys)
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_single_outputs_parse_once(spark, capsys):
    df = topic_df(spark, ['{"common":{},"page":{},"actions":[{}]}'] * 10)
    parsed = parse.parse_messages(df)
    for out in (routes.page_views(parsed), routes.page_actions(parsed), routes.app_starts(parsed),
                routes.reject_quarantine(parsed)):
        plan = _physical_plan(out, capsys)
        assert plan.count("from_json(") == 1
        assert "Exchange" not in plan


def test_restart_lets_the_scan_skip_what_was_read(spark, capsys, scratch):
    topic_df(spark, ["{}"] * 20, partitions=2).write.parquet(f"{scratch}/topic")
    starts = spark.createDataFrame([("g", "ODS_BASE_LOG", 0, 7), ("g", "ODS_BASE_LOG", 1, 9)],
                                   "group_id STRING, topic STRING, partition INT, start_offset BIGINT")
    rows = offsets.resume_rows(spark.read.parquet(f"{scratch}/topic"), starts)
    pushed = next(line for line in _physical_plan(rows, capsys).splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(offset,7)" in pushed and "GreaterThanOrEqual(offset,9)" in pushed
    assert rows.count() == 3 + 1
