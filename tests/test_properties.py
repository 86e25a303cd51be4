"""Generated logs: the split agrees with the naive rules and with the single outputs."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsieve.operators import parse, routes
from tests import naive
from tests.helpers import canonical, topic_df

_leaf = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    # Fractions whose decimal text Spark and Python write alike; larger ones only where read as longs.
    st.sampled_from([0.5, 12.5, -3.25, 2.0, 100.0, 0.001]),
    st.text(alphabet="abc 12.-+中\\\"e", max_size=6),
    st.sampled_from(["12", "12.5", "-3.9", " 7", "1e3", "+4", ""]),
)
_obj = st.dictionaries(
    st.sampled_from(["mid", "uid", "ar", "ba", "item", "ts", "during_time", "loading_time", "open_ad_ms", "order",
                     "page_id", "entry", "action_id", "extra"]),
    st.one_of(_leaf, st.lists(_leaf, max_size=2), st.dictionaries(st.just("k"), _leaf, max_size=1)),
    max_size=5,
)
_field = st.one_of(st.none(), _obj, _leaf, st.lists(st.one_of(st.none(), _obj), max_size=3))
_array = st.one_of(st.none(), st.lists(st.one_of(st.none(), _obj, _leaf), max_size=4), _obj, _leaf)
_log = st.fixed_dictionaries(
    {},
    optional={
        "common": st.one_of(_obj, _field),
        "page": st.one_of(_obj, _field),
        "start": st.one_of(_obj, _field),
        "err": st.one_of(st.none(), _obj, _leaf),
        "displays": _array,
        "actions": _array,
        "ts": st.one_of(_leaf, st.sampled_from([1772640070377.25, 1e20, -2.5e3, 9.3e18])),
        "Common": _obj,
    },
)


def _text(log, mode):
    text = json.dumps(log, ensure_ascii=(mode == 1), separators=(",", ":") if mode == 0 else (", ", ": "))
    return text[: len(text) // 2] if mode == 2 else text


_message = st.one_of(
    st.tuples(_log, st.integers(min_value=0, max_value=2)).map(lambda t: _text(*t)),
    st.sampled_from(["", "  \n", "[1]", "null", "{", '{"common":{}} x']),
    st.none(),
)


def _values(rows):
    return [(r.topic, r.value if r.topic in ("_rejects", "DWD_ERROR_LOG_TOPIC") else json.loads(r.value),
             r.src_offset, r.element_index, r.reject_reason) for r in rows]


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(_message, min_size=1, max_size=80))
def test_split_matches_rules(spark, texts):
    parsed = parse.parse_messages(topic_df(spark, texts)).cache()
    split = routes.split_logs(parsed).collect()
    want = [(dest, value, i, idx, reason) for i, t in enumerate(texts) for dest, value, idx, reason in naive.split(t)]
    assert canonical(_values(split)) == canonical(want)
    by_offset = {}
    for r in split:
        by_offset.setdefault(r.src_offset, []).append(r.topic)
    assert set(by_offset) == set(range(len(texts))), "every message leaves a row"
    for topics in by_offset.values():
        if "DWD_ERROR_LOG_TOPIC" in topics or "_rejects" in topics:
            assert len(topics) == 1, "errors and rejects reach no other topic"
    singles = [
        ("DWD_PAGE_LOG_TOPIC", routes.page_views(parsed)),
        ("DWD_PAGE_DISPLAY_TOPIC", routes.page_displays(parsed)),
        ("DWD_PAGE_ACTION_TOPIC", routes.page_actions(parsed)),
        ("DWD_START_LOG_TOPIC", routes.app_starts(parsed)),
    ]
    for topic, df in singles:
        single = [{k: v for k, v in r.asDict().items() if v is not None} for r in df.collect()]
        assert canonical(single) == canonical(json.loads(r.value) for r in split if r.topic == topic)
    parsed.unpersist()
