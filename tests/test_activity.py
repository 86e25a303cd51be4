"""Sessions, daily activity, item engagement, releases and fields, against a plain walk over the logs."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from logsieve.operators import activity, census, parse
from logsieve.sources.topics import TOPIC_SCHEMA, read_topic
from tests import naive
from tests.helpers import topic_df, topic_rows

# Logs made up for the tests, beside those of the sample tables.
ODD = [
    '{"common":{"mid":"a","vc":2.10},"page":{"last_page_id":"x","page_id":"p","item":17,"item_type":"sku"},"displays":[null,{"item":"17","item_type":"sku"}],"ts":1}',
    '{"common":{"mid":"a"},"page":{"page_id":null,"last_page_id":""},"actions":[{"item":"3,5","item_type":"t"},{"item":"3,5","item_type":"t"}],"ts":600001}',
    '{"common":{"mid":"a","vc":"2.10"},"page":{"page_id":"q","during_time":9223372036854775807},"start":{"loading_time":5},"ts":600001}',
    '{"common":{"mid":"a","vc":"2.10"},"err":{"a":{"b":[[1,{"c":null}],"x"]},"a.b":1},"page":{},"ts":253402300800000}',
    '{"common":{"mid":null,"vc":"2.1"},"page":{"last_page_id":"x","item":"1","item_type":"sku"},"ts":0}',
    "[1]", "bad", "", None,
]


@pytest.fixture(scope="module")
def messages(data_root):
    """Identity and text of every message, once."""
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(data_root, "sf0.001", "ods_base_log.parquet")).to_pylist()
    found = {(r["topic"], r["partition"], r["offset"]): naive.decode(r["value"]) for r in rows}
    return found | {("odd", r[3], r[4]): text for r, text in zip(topic_rows(ODD), ODD)}


@pytest.fixture(scope="module")
def topic(spark, data_root):
    """The sample topic with its repeats, and each odd log twice."""
    odd = topic_df(spark, ODD, topic="odd")
    return read_topic(spark, os.path.join(data_root, "sf0.001", "ods_base_log.parquet")).union(odd).union(odd)


@pytest.fixture(scope="module")
def parsed(topic):
    return parse.parse_messages(topic)


def logs(messages, *statuses):
    for key, text in messages.items():
        if (status := naive.status(text)) in statuses:
            yield key, status, naive.load(text), {topic: [v for t, v, *_ in naive.split(text) if t == topic] for topic in
                                                  ("DWD_PAGE_LOG_TOPIC", "DWD_PAGE_DISPLAY_TOPIC", "DWD_PAGE_ACTION_TOPIC", "DWD_START_LOG_TOPIC")}


def leaf(log, name):
    value = (log.get("common") or {}).get(name)
    return "2.10" if value == 2.1 else naive.text_of(value)


def test_sessions(parsed, messages):
    views = defaultdict(list)
    for key, _, log, out in logs(messages, "ok"):
        for view in out["DWD_PAGE_LOG_TOPIC"]:
            if "mid" in view and view["ts"] > 0:
                views[view["mid"]].append((view["ts"], key, view.get("last_page_id"), view.get("page_id")))
    want = []
    for mid, seen in views.items():
        sessions = []
        for view in sorted(seen, key=lambda v: v[:2]):
            if not sessions or view[2] is None:
                sessions.append([])
            sessions[-1].append(view)
        want += [(mid, i, s[0][0], s[-1][0], s[-1][0] - s[0][0], len(s), s[0][3], s[-1][3]) for i, s in enumerate(sessions, 1)]
    got = activity.page_sessions(parsed)
    assert got.columns == ["mid", "session_no", "start_ts", "end_ts", "session_ms", "pages", "entry_page", "exit_page"]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, want))


def days_by_hand(messages):
    want = {}
    for _, status, log, out in logs(messages, "ok", "error"):
        mid, ts = leaf(log, "mid"), naive.long_of(log.get("ts"))
        if mid is not None and 1 <= ts <= activity.LAST_TS:
            day = want.setdefault((mid, dt.date(1970, 1, 1) + dt.timedelta(ts // 86_400_000)), [0] * 6 + [ts, ts])
            counts = [len(rows) for rows in out.values()] + [status == "error", sum(v["during_time"] for v in out["DWD_PAGE_LOG_TOPIC"])]
            day[:] = [a + b for a, b in zip(day, counts)] + [min(day[6], ts), max(day[7], ts)]
    return {(*key, *map(int, day)) for key, day in want.items()}


def test_daily_table_is_replaced_by_day(spark, scratch, topic, parsed, messages):
    plain = lambda df: [(*tuple(r)[:7], int(r["view_ms"]), *tuple(r)[8:]) for r in df.collect()]
    table = os.path.join(scratch, "days")
    early = parsed.where("offset % 3 > 0")
    activity.store_days(activity.device_days(early), table, load=1)
    assert plain(activity.read_days(spark, table)) and set(plain(activity.read_days(spark, table))) != days_by_hand(messages)
    # The rest comes late, with one day's logs among it; then the same load runs again.
    for load in (2, 3):
        activity.store_days(activity.device_days(parsed, parsed["offset"] % 3 == 0), table, load)
        found = plain(activity.read_days(spark, table))
        assert len(found) == len(set(found)) and set(found) == days_by_hand(messages)


def test_item_engagement(parsed, messages):
    counts, devices = defaultdict(Counter), defaultdict(set)
    for _, _, log, out in logs(messages, "ok"):
        for topic, prefix in (("DWD_PAGE_DISPLAY_TOPIC", "display"), ("DWD_PAGE_LOG_TOPIC", "page"), ("DWD_PAGE_ACTION_TOPIC", "action")):
            for row in out[topic]:
                item = row.get(f"{prefix}_item_type"), row.get(f"{prefix}_item")
                if None not in item:
                    counts[item][prefix] += 1
                    devices[item] |= {row["mid"]} if "mid" in row else set()
    want = {(*item, n["display"], n["page"], n["action"], len(devices[item])) for item, n in counts.items()}
    got = [tuple(r) for r in activity.item_engagement(parsed).collect()]
    assert len(got) == len(want) and set(got) == want


def test_release_health(parsed, messages):
    seen, starts = defaultdict(list), defaultdict(list)
    for _, status, log, out in logs(messages, "ok", "error"):
        if (version := leaf(log, "vc")) is not None:
            seen[version].append((status == "error", leaf(log, "mid"), len(out["DWD_START_LOG_TOPIC"])))
            starts[version] += [r["loading_time_ms"] for r in out["DWD_START_LOG_TOPIC"] if r["loading_time_ms"] > 0]
    devices = lambda rows: len({mid for _, mid, _ in rows} - {None})
    want = {v: (len(rows), sum(r[0] for r in rows), devices(rows), devices([r for r in rows if r[0]]), sum(r[2] for r in rows)) for v, rows in seen.items()}
    got = activity.release_health(parsed).collect()
    assert {r["version_code"]: tuple(r)[1:6] for r in got} == want and len(got) == len(want)
    for r in got:
        times, found = starts[r["version_code"]], r["p95_loading_ms"]
        assert (found is None) == (not times)
        if times:
            assert found in times
            assert sum(t <= found for t in times) >= math.ceil(0.94 * len(times)) and sum(t >= found for t in times) >= 0.04 * len(times)


def walk(value, path=""):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    if path:
        yield path, kind
    inner = {f"{path}.{k}" if path else k: [v] for k, v in value.items()} if kind == "object" else {f"{path}[]": value} if kind == "array" else {}
    for name, values in inner.items():
        for v in values:
            yield from walk(v, name)


def test_field_census(spark, messages, topic):
    twice = '{"n":{"m":1,"m":2}}'
    times, holders = Counter(), Counter()
    for text in [*messages.values(), twice]:
        if (log := naive.load(text)) is not None:
            found = Counter(walk(log))
            times += found
            holders += Counter(found.keys())
    got = census.field_census(topic.union(spark.createDataFrame(topic_rows([twice], topic="twice"), TOPIC_SCHEMA))).collect()
    assert {(r["path"], r["kind"]): (r["occurrences"], r["messages"]) for r in got} == {key: (n, holders[key]) for key, n in times.items()}
    assert {r["path"] for r in got if r["is_read"]} >= {"common", "common.mid", "displays[].order", "actions[]", "start.entry"}
    assert not any(r["is_read"] for r in got if r["path"].startswith("err."))
    assert ("err.a.b[][].c", "null") in times


def test_field_census_counts_a_message_once(spark):
    """Texts that come under one offset are one message; the others share their fields."""
    rows = topic_rows(['{"a":[1,2]}', '{"a":[3,4]}', '{"a":[5,6]}'])
    again = (*rows[0][:1], bytearray(b'{"a":[7,8]}'), *rows[0][2:])
    got = census.field_census(spark.createDataFrame([*rows, again], TOPIC_SCHEMA)).collect()
    assert {(r["path"], r["kind"]): (r["occurrences"], r["messages"]) for r in got} == {("a", "array"): (3, 3), ("a[]", "number"): (6, 3)}
