"""The Spark jobs against the naive per-message rules, over whole sample tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is a regular
sample with every kind of dirt the producers send.
"""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logsieve.plans import jobs
from tests import naive
from tests.helpers import canonical

SAMPLES = ["sf0.01", "odd"]


def _messages(folder):
    t = pq.read_table(os.path.join(folder, "ods_base_log.parquet")).to_pylist()
    return [(m["topic"], m["partition"], m["offset"], naive.decode(m["value"])) for m in t]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, _messages(folder)


def _collect(df):
    return [r.asDict() for r in df.collect()]


def test_parse_logs(spark, sample):
    folder, msgs = sample
    got = Counter((r["partition"], r["offset"], r["status"], r["text"]) for r in _collect(jobs.parse_logs(spark, folder)))
    want = Counter((p, o, naive.status(t), t) for _, p, o, t in msgs)
    assert got == want


def test_record_values(spark, sample):
    folder, msgs = sample
    got = Counter((r["partition"], r["offset"], r["value"]) for r in _collect(jobs.record_values(spark, folder)))
    assert got == Counter((p, o, t) for _, p, o, t in msgs)


def _split_want(msgs):
    out = []
    for topic, p, o, t in msgs:
        for dest, value, idx, reason in naive.split(t):
            out.append((dest, value, topic, p, o, idx, reason))
    return out


def _split_got(rows):
    return [
        (r["topic"], r["value"] if r["topic"] in ("_rejects", "DWD_ERROR_LOG_TOPIC") else json.loads(r["value"]),
         r["src_topic"], r["src_partition"], r["src_offset"], r["element_index"], r["reject_reason"])
        for r in rows
    ]


def test_log_split(spark, sample):
    folder, msgs = sample
    assert canonical(_split_got(_collect(jobs.log_split(spark, folder)))) == canonical(_split_want(msgs))


def test_idempotent_replay(spark, sample):
    folder, msgs = sample
    once = list({(t, p, o): (t, p, o, v) for t, p, o, v in msgs}.values())
    assert canonical(_split_got(_collect(jobs.idempotent_replay(spark, folder)))) == canonical(_split_want(once))


def test_route_counts(spark, sample):
    folder, msgs = sample
    want_rows, want_msgs = Counter(), {}
    for dest, _, _, p, o, _, _ in _split_want(msgs):
        want_rows[dest] += 1
        want_msgs.setdefault(dest, set()).add((p, o))
    got = {r["topic"]: (r["rows"], r["messages"]) for r in _collect(jobs.route_counts(spark, folder))}
    assert got == {k: (want_rows[k], len(want_msgs[k])) for k in want_rows}


def test_flat_outputs(spark, sample):
    folder, msgs = sample
    views, displays, actions, actions_ts, starts = [], [], [], [], []
    for _, _, _, t in msgs:
        if naive.status(t) != "ok":
            continue
        obj = naive.load(t)
        if obj.get("page") is not None:
            views.append(dict(naive.page_view(obj)))
            displays += [dict(naive.display(obj, e)) for e in obj.get("displays") or [] if e is not None]
            actions += [dict(naive.action(obj, e)) for e in obj.get("actions") or [] if e is not None]
            actions_ts += [dict(naive.action(obj, e, True)) for e in obj.get("actions") or [] if e is not None]
        if obj.get("start") is not None:
            starts.append(dict(naive.start(obj)))
    for job, want in [
        (jobs.page_views, views),
        (jobs.page_displays, displays),
        (jobs.page_actions, actions),
        (jobs.page_actions_with_action_ts, actions_ts),
        (jobs.app_starts, starts),
    ]:
        df = job(spark, folder)
        assert df.columns == list(want[0].keys())
        assert canonical(_collect(df)) == canonical(want), job.__name__


def test_encode_json(spark, sample):
    folder, msgs = sample
    flat = {"DWD_PAGE_LOG_TOPIC", "DWD_PAGE_DISPLAY_TOPIC", "DWD_PAGE_ACTION_TOPIC", "DWD_START_LOG_TOPIC"}
    want = [(d, v, p, o, i) for d, v, _, p, o, i, _ in _split_want(msgs) if d in flat]
    got = [(r["topic"], json.loads(r["value"]), r["src_partition"], r["src_offset"], r["element_index"])
           for r in _collect(jobs.encode_json(spark, folder))]
    assert canonical(got) == canonical(want)


def test_status_slices(spark, sample):
    folder, msgs = sample
    st = [(p, o, naive.status(t), t) for _, p, o, t in msgs]
    errors = _collect(jobs.error_logs(spark, folder))
    assert Counter((r["src_partition"], r["src_offset"], r["value"]) for r in errors) == Counter(
        (p, o, t) for p, o, s, t in st if s == "error")
    rejects = _collect(jobs.reject_quarantine(spark, folder))
    assert Counter((r["src_partition"], r["src_offset"], r["reject_reason"], r["value"]) for r in rejects) == Counter(
        (p, o, s, t) for p, o, s, t in st if s not in ("ok", "error"))
    kept = _collect(jobs.non_error_logs(spark, folder))
    assert Counter((r["partition"], r["offset"], r["status"]) for r in kept) == Counter(
        (p, o, s) for p, o, s, _ in st if s in ("ok", "unrouted"))
    counts = {(r["partition"], r["status"]): r["records"] for r in _collect(jobs.log_status_counts(spark, folder))}
    assert counts == dict(Counter((p, s) for p, _, s, _ in st))


def test_common_fields(spark, sample):
    folder, msgs = sample
    want = []
    for _, p, o, t in msgs:
        if naive.status(t) in ("ok", "unrouted"):
            obj = naive.load(t)
            want.append({"partition": p, "offset": o, **dict(naive._common(obj)), "ts": naive.long_of(obj.get("ts"))})
    assert canonical(_collect(jobs.common_fields(spark, folder))) == canonical(want)


def test_json_fields(spark, sample):
    folder, msgs = sample
    objects, strings, longs, elements = [], [], [], []
    for _, p, o, t in msgs:
        obj = naive.load(t)
        objects.append({"partition": p, "offset": o,
                        **{f"has_{k}": obj is not None and isinstance(obj.get(k), dict)
                           for k in ("common", "page", "start", "err")}})
        if obj is None:
            continue
        if isinstance(obj.get("common"), dict):
            c = obj["common"]
            strings.append({"partition": p, "offset": o,
                            **{k: naive.text_of(c.get(k)) for k in ["ar", "uid", "os", "ch", "is_new", "md", "mid", "vc", "ba"]}})
        if naive.status(t) == "ok":
            page, start = obj.get("page"), obj.get("start")
            longs.append({
                "partition": p, "offset": o, "ts": naive.long_of(obj.get("ts")),
                "during_time": None if page is None else naive.long_of(page.get("during_time")),
                **{k: None if start is None else naive.long_of(start.get(k))
                   for k in ("loading_time", "open_ad_ms", "open_ad_skip_ms")},
            })
        for name in ("displays", "actions"):
            arr = obj.get(name)
            if isinstance(arr, list):
                elements += [{"partition": p, "offset": o, "array": name, "array_size": len(arr), "element_index": i,
                              "is_null": e is None} for i, e in enumerate(arr)]
    assert canonical(_collect(jobs.json_object_fields(spark, folder))) == canonical(objects)
    got_strings = _collect(jobs.json_string_fields(spark, folder))
    assert canonical(got_strings) == canonical(strings)
    assert canonical(_collect(jobs.json_long_fields(spark, folder))) == canonical(longs)
    assert canonical(_collect(jobs.json_array_elements(spark, folder))) == canonical(elements)


def test_log_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = pq.read_table(os.path.join(folder, "raw_log_lines.parquet")).to_pylist()
    msgs = []
    for ln in lines:
        text = ln["line"]
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if text.strip(naive.WS):
            msgs.append((text, ln["file_path"], ln["line_no"]))
    got = _collect(jobs.log_file_ingest(spark, folder))
    assert Counter((r["value"], r["src_file"], r["src_line"]) for r in got) == Counter(msgs)
    assert {r["topic"] for r in got} == {"ODS_BASE_LOG"}
    want = [(d, v, f, n, i, r) for t, f, n in msgs for d, v, i, r in naive.split(t)]
    got_split = [
        (r["topic"], r["value"] if r["topic"] in ("_rejects", "DWD_ERROR_LOG_TOPIC") else json.loads(r["value"]),
         r["src_file"], r["src_line"], r["element_index"], r["reject_reason"])
        for r in _collect(jobs.file_log_split(spark, folder))
    ]
    assert canonical(got_split) == canonical(want)


def test_reject_reasons_by_device(spark, sample):
    folder, _ = sample
    want = {}
    for m in pq.read_table(os.path.join(folder, "ods_base_log.parquet")).to_pylist():
        text = naive.decode(m["value"])
        reason = naive.status(text)
        if reason not in ("empty", "malformed", "missing_common", "unrouted"):
            continue
        device, source = None, None
        if reason == "unrouted":
            device = naive.text_of(naive.load(text)["common"].get("mid"))
            source = "log" if device is not None else None
        if device is None and m["key"] is not None:
            device, source = naive.decode(m["key"]), "key"
        ts = m["timestamp"].replace(tzinfo=None)
        n, first, last = want.get((device, source, reason), (0, ts, ts))
        want[(device, source, reason)] = (n + 1, min(first, ts), max(last, ts))
    got = {
        (r["device_id"], r["device_source"], r["reject_reason"]): (r["rejects"], r["first_seen"], r["last_seen"])
        for r in _collect(jobs.reject_reasons_by_device(spark, folder))
    }
    assert got == want
    assert any(source == "key" for _, source, _ in got) and any(source == "log" for _, source, _ in got)
