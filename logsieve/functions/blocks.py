"""Column blocks of the flat outputs.

Each flat output is the common block, optionally the page block, the fields
of one array element or of ``start``, and the log's ``ts``.  The blocks are
defined once and shared by the single-output queries and by the one-pass
split, so both always produce the same columns in the same order.

Blocks are SQL expressions over ``p``, the name of the parsed log struct (see
:mod:`logsieve.functions.jsonlog`).  Building the wide projections as SQL text
keeps plan construction to a few calls, whatever the number of columns.
"""

from __future__ import annotations

from logsieve.functions.jsonlog import long_sql

# Output topics of the split.
PAGE_TOPIC = "DWD_PAGE_LOG_TOPIC"
DISPLAY_TOPIC = "DWD_PAGE_DISPLAY_TOPIC"
ACTION_TOPIC = "DWD_PAGE_ACTION_TOPIC"
START_TOPIC = "DWD_START_LOG_TOPIC"
ERROR_TOPIC = "DWD_ERROR_LOG_TOPIC"
REJECT_TOPIC = "_rejects"

# Output column <- field of `common`, in output order.
COMMON_FIELDS = [
    ("mid", "mid"),
    ("user_id", "uid"),
    ("province_id", "ar"),
    ("channel", "ch"),
    ("is_new", "is_new"),
    ("model", "md"),
    ("brand", "ba"),
    ("operate_system", "os"),
    ("version_code", "vc"),
]

# Impressions put `brand` after `version_code`.
DISPLAY_COMMON_ORDER = [
    "mid", "user_id", "province_id", "channel", "is_new", "model",
    "operate_system", "version_code", "brand",
]

# Output column <- field of `page`; during_time is the one long.
PAGE_FIELDS = [
    ("page_id", "page_id"),
    ("last_page_id", "last_page_id"),
    ("page_item", "item"),
    ("page_item_type", "item_type"),
    ("during_time", "during_time"),
    ("sourceType", "source_type"),
]

# Output column <- field of a `displays` element.
DISPLAY_FIELDS = [
    ("display_type", "display_type"),
    ("display_item", "item"),
    ("display_item_type", "item_type"),
    ("display_order", "order"),
    ("display_pos_id", "pos_id"),
]

# Output column <- field of an `actions` element.
ACTION_FIELDS = [
    ("action_id", "action_id"),
    ("action_item", "item"),
    ("action_item_type", "item_type"),
]

# Output column <- field of `start`, with the long ones marked.
START_FIELDS = [
    ("entry", "entry", False),
    ("open_ad_id", "open_ad_id", False),
    ("loading_time_ms", "loading_time", True),
    ("open_ad_ms", "open_ad_ms", True),
    ("open_ad_skip_ms", "open_ad_skip_ms", True),
]


Pair = tuple[str, str]


def _leaf(path: str, field: str) -> str:
    return f"{path}.`{field}`"


def common_block(p: str, order: list[str] | None = None) -> list[Pair]:
    cols = {out: _leaf(f"{p}.common", src) for out, src in COMMON_FIELDS}
    return [(name, cols[name]) for name in (order or [out for out, _ in COMMON_FIELDS])]


def page_block(p: str) -> list[Pair]:
    out = []
    for name, src in PAGE_FIELDS:
        leaf = _leaf(f"{p}.page", src)
        out.append((name, long_sql(leaf) if name == "during_time" else leaf))
    return out


def log_ts(p: str) -> Pair:
    return ("ts", long_sql(f"{p}.ts"))


def page_view_columns(p: str) -> list[Pair]:
    """16 columns: common, page, ts."""
    return common_block(p) + page_block(p) + [log_ts(p)]


def display_columns(p: str, element: str) -> list[Pair]:
    """21 columns: common (brand last), page, the impression, ts."""
    return (
        common_block(p, DISPLAY_COMMON_ORDER)
        + page_block(p)
        + [(name, _leaf(element, src)) for name, src in DISPLAY_FIELDS]
        + [log_ts(p)]
    )


def action_columns(p: str, element: str, with_action_ts: bool = False) -> list[Pair]:
    """19 columns: common, page, the action, and the log's (not the action's) ts.

    ``with_action_ts`` appends the action's own time as ``action_ts``.
    """
    cols = (
        common_block(p)
        + page_block(p)
        + [(name, _leaf(element, src)) for name, src in ACTION_FIELDS]
        + [log_ts(p)]
    )
    if with_action_ts:
        cols.append(("action_ts", long_sql(_leaf(element, "ts"))))
    return cols


def start_columns(p: str) -> list[Pair]:
    """15 columns: common, entry and splash-ad timings, ts."""
    start = [
        (name, long_sql(_leaf(f"{p}.start", src)) if is_long else _leaf(f"{p}.start", src))
        for name, src, is_long in START_FIELDS
    ]
    return common_block(p) + start + [log_ts(p)]


def select_list(cols: list[Pair]) -> list[str]:
    """The columns as ``selectExpr`` items."""
    return [f"{expr} AS `{name}`" for name, expr in cols]


def json_object_sql(cols: list[Pair]) -> str:
    """A JSON object keyed by column name; null columns are left out."""
    return "to_json(named_struct(" + ", ".join(f"'{name}', {expr}" for name, expr in cols) + "))"
