"""Queries against their plain SQL statements, run by DuckDB."""

import datetime as dt
import os

import duckdb
import pytest

from logsieve.operators import offsets, sql
from logsieve.plans import jobs

TABLES = ["ods_base_log", "offset_ledger", "consumer_groups"]
QUERIES = [
    "batch_offset_ranges",
    "partition_offset_bounds",
    "offsets_for_timestamp",
    "offset_gap_report",
    "committed_positions",
    "offset_restore",
    "ledger_continuity_check",
    "topic_resume",
    "consumer_lag",
    "topic_scan_from_offsets",
    "group_offset_reset",
    "offset_commit",
    "log_status_counts",
    "non_error_logs",
    "error_logs",
    "json_object_fields",
    "json_array_elements",
    "json_string_fields",
    "json_long_fields",
    "common_fields",
    "record_values",
    "parse_logs",
    "reject_quarantine",
    "route_counts",
    "page_views",
    "page_displays",
    "page_actions",
    "page_actions_with_action_ts",
    "app_starts",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


def test_start_positions(spark, folder, con):
    starts = offsets.start_positions(
        jobs.raw_topic(spark, folder), jobs.base_ledger(spark, folder), jobs.consumer_groups(spark, folder)
    )
    cols = ["group_id", "topic", "partition", "earliest_offset", "end_offset", "start_offset"]
    got = _rows(starts.select(*cols).collect())
    want = _rows(con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql.statement('start_positions')})").fetchall())
    assert got == want
