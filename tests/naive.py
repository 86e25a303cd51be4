"""A naive, per-message Python version of the routing rules.

It shares no code with the library: it parses with Python's strict ``json``
module and walks each log by hand.  Tests run it over small inputs and over
the sample tables and compare its rows with the Spark jobs' rows.
"""

from __future__ import annotations

import json
import math
import re

WS = " \t\n\r\x0b\x0c"
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

COMMON = [("mid", "mid"), ("user_id", "uid"), ("province_id", "ar"), ("channel", "ch"), ("is_new", "is_new"),
          ("model", "md"), ("brand", "ba"), ("operate_system", "os"), ("version_code", "vc")]
DISPLAY_COMMON = ["mid", "user_id", "province_id", "channel", "is_new", "model", "operate_system", "version_code", "brand"]
PAGE = [("page_id", "page_id"), ("last_page_id", "last_page_id"), ("page_item", "item"),
        ("page_item_type", "item_type"), ("during_time", "during_time"), ("sourceType", "source_type")]


def _no_constants(name):
    raise ValueError(name)


def decode(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return bytes(value).decode("utf-8", "replace")


def load(text):
    """The parsed object, or None when text is not one complete JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def status(text):
    if text is None or text.strip(WS) == "":
        return "empty"
    obj = load(text)
    if obj is None:
        return "malformed"
    err = obj.get("err")
    if isinstance(err, dict):
        return "error"
    if err is not None:
        return "malformed"
    for k in ("common", "page", "start"):
        if obj.get(k) is not None and not isinstance(obj[k], dict):
            return "malformed"
    for k in ("displays", "actions"):
        v = obj.get(k)
        if v is not None and (not isinstance(v, list) or any(e is not None and not isinstance(e, dict) for e in v)):
            return "malformed"
    if obj.get("common") is None:
        return "missing_common"
    if obj.get("page") is None and obj.get("start") is None:
        return "unrouted"
    return "ok"


def text_of(v):
    """A leaf as text: strings as given, numbers and booleans as literals, nested values as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def long_of(v):
    if v is None or isinstance(v, bool):
        return 0
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else 0
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return 0
        t = math.trunc(v)
        return t if LONG_MIN <= t <= LONG_MAX else 0
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        t = int(v.split(".")[0])
        return t if LONG_MIN <= t <= LONG_MAX else 0
    return 0


def _common(obj, order=None):
    c = obj.get("common") or {}
    vals = {out: text_of(c.get(src)) for out, src in COMMON}
    return [(k, vals[k]) for k in (order or [o for o, _ in COMMON])]


def _page(obj):
    p = obj.get("page") or {}
    return [(out, long_of(p.get(src)) if out == "during_time" else text_of(p.get(src))) for out, src in PAGE]


def page_view(obj):
    return _common(obj) + _page(obj) + [("ts", long_of(obj.get("ts")))]


def display(obj, e):
    fields = [("display_type", "display_type"), ("display_item", "item"), ("display_item_type", "item_type"),
              ("display_order", "order"), ("display_pos_id", "pos_id")]
    return (_common(obj, DISPLAY_COMMON) + _page(obj) + [(o, text_of(e.get(s))) for o, s in fields]
            + [("ts", long_of(obj.get("ts")))])


def action(obj, e, with_action_ts=False):
    fields = [("action_id", "action_id"), ("action_item", "item"), ("action_item_type", "item_type")]
    row = _common(obj) + _page(obj) + [(o, text_of(e.get(s))) for o, s in fields] + [("ts", long_of(obj.get("ts")))]
    if with_action_ts:
        row.append(("action_ts", long_of(e.get("ts"))))
    return row


def start(obj):
    s = obj.get("start") or {}
    fields = [("entry", "entry", False), ("open_ad_id", "open_ad_id", False), ("loading_time_ms", "loading_time", True),
              ("open_ad_ms", "open_ad_ms", True), ("open_ad_skip_ms", "open_ad_skip_ms", True)]
    return _common(obj) + [(o, long_of(s.get(src)) if is_long else text_of(s.get(src))) for o, src, is_long in fields] + [
        ("ts", long_of(obj.get("ts")))
    ]


def as_json(row):
    """Output value as the parsed JSON object: nulls left out."""
    return {k: v for k, v in row if v is not None}


def split(text):
    """Output rows of one message: (topic, value, element_index, reject_reason).

    value is a dict for the flat outputs and the original text otherwise.
    """
    st = status(text)
    if st == "error":
        return [("DWD_ERROR_LOG_TOPIC", text, 0, None)]
    if st != "ok":
        return [("_rejects", text, 0, st)]
    obj = load(text)
    out = []
    if obj.get("page") is not None:
        out.append(("DWD_PAGE_LOG_TOPIC", as_json(page_view(obj)), 0, None))
        for i, e in enumerate(obj.get("displays") or []):
            if e is not None:
                out.append(("DWD_PAGE_DISPLAY_TOPIC", as_json(display(obj, e)), i, None))
        for i, e in enumerate(obj.get("actions") or []):
            if e is not None:
                out.append(("DWD_PAGE_ACTION_TOPIC", as_json(action(obj, e)), i, None))
    if obj.get("start") is not None:
        out.append(("DWD_START_LOG_TOPIC", as_json(start(obj)), 0, None))
    return out
