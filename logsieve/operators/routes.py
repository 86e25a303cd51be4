"""Routing of parsed logs into the five outputs, and the one-pass split.

Rules, in order of precedence:

* a log whose ``err`` is an object goes, whole and unflattened, to the error
  topic and nowhere else;
* a valid log (status ``ok``) gives a page view when it has ``page``, one
  impression per non-null ``displays`` element and one action per non-null
  ``actions`` element (both only with ``page``), and an app start when it has
  ``start`` - page and start are independent;
* anything else is set aside under ``_rejects`` with its status as the reason,
  so a bad record never fails the job and every message leaves a row.

The single-output functions take the result of
:func:`logsieve.operators.parse.parse_messages`; :func:`split_logs` builds all
outputs from that same parse in one pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions import blocks as B
from logsieve.functions import jsonlog as J


def _log() -> Column:
    return F.col("log")


def _ok() -> Column:
    return F.col("status") == J.OK


def error_logs(parsed: DataFrame) -> DataFrame:
    """Logs with an err object, forwarded as their original text."""
    return parsed.where(F.col("status") == J.ERROR).select(
        F.lit(B.ERROR_TOPIC).alias("topic"),
        F.col("text").alias("value"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def non_error_logs(parsed: DataFrame) -> DataFrame:
    """Logs without err that carry a common object: the only feed of the flat outputs."""
    return parsed.where(F.col("status").isin(J.OK, J.UNROUTED)).select("partition", "offset", "status")


def common_fields(parsed: DataFrame) -> DataFrame:
    """The renamed common block and the log time of every non-error log."""
    return parsed.where(F.col("status").isin(J.OK, J.UNROUTED)).selectExpr(
        "partition", "offset", *B.select_list(B.common_block("log") + [B.log_ts("log")])
    )


def page_views(parsed: DataFrame) -> DataFrame:
    """One 16-column row per valid log with a page."""
    return parsed.where(_ok() & _log()["page"].isNotNull()).selectExpr(*B.select_list(B.page_view_columns("log")))


def _elements(parsed: DataFrame, array: str) -> DataFrame:
    """Non-null elements of an array of valid page logs, with their position."""
    return (
        parsed.where(_ok() & _log()["page"].isNotNull() & (F.size(_log()[array]) > 0))
        .select("log", F.posexplode(_log()[array]).alias("element_index", "element"))
        .where(F.col("element").isNotNull())
    )


def page_displays(parsed: DataFrame) -> DataFrame:
    """One 21-column row per impression of a valid page log."""
    return _elements(parsed, "displays").selectExpr(*B.select_list(B.display_columns("log", "element")))


def page_actions(parsed: DataFrame, with_action_ts: bool = False) -> DataFrame:
    """One 19-column row per action of a valid page log, stamped with the log's ts.

    ``with_action_ts`` appends the action's own time as ``action_ts``.
    """
    cols = B.action_columns("log", "element", with_action_ts)
    return _elements(parsed, "actions").selectExpr(*B.select_list(cols))


def app_starts(parsed: DataFrame) -> DataFrame:
    """One 15-column row per valid log with a start, page or not."""
    return parsed.where(_ok() & _log()["start"].isNotNull()).selectExpr(*B.select_list(B.start_columns("log")))


def reject_quarantine(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be routed, with the reason and their original text."""
    return parsed.where(F.col("status").isin(*J.REJECT_STATUSES)).select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("status").alias("reject_reason"),
        F.col("text").alias("value"),
    )


# --- the one-pass split -------------------------------------------------------

_ROUTE = "STRUCT<topic:STRING, value:STRING, element_index:INT, reject_reason:STRING>"


def _route_sql(topic: str, value: str, index: str = "0", reason: str = "CAST(NULL AS STRING)") -> str:
    return (
        f"named_struct('topic', '{topic}', 'value', {value}, "
        f"'element_index', CAST({index} AS INT), 'reject_reason', {reason})"
    )


def _element_routes_sql(array: str, topic: str, columns) -> str:
    """Routes of the non-null elements of one array, keeping their positions."""
    value = B.json_object_sql(columns("log", "s.e"))
    return (
        f"transform(filter(transform(log.{array}, (x, i) -> named_struct('e', x, 'i', i)), s -> s.e IS NOT NULL), "
        f"s -> {_route_sql(topic, value, 's.i')})"
    )


def split_routes_sql() -> str:
    """SQL for the array of ``(topic, value, element_index, reject_reason)`` of one parsed log.

    Every branch falls back to an empty array, because ``concat`` of arrays is
    null as soon as one part is null.
    """
    none = f"CAST(array() AS ARRAY<{_ROUTE}>)"
    ok = f"status = '{J.OK}'"
    page = f"{ok} AND log.page IS NOT NULL"
    rejects = ", ".join(f"'{s}'" for s in J.REJECT_STATUSES)
    branches = [
        (f"status = '{J.ERROR}'", f"array({_route_sql(B.ERROR_TOPIC, 'text')})"),
        (f"status IN ({rejects})", f"array({_route_sql(B.REJECT_TOPIC, 'text', '0', 'status')})"),
        (page, f"array({_route_sql(B.PAGE_TOPIC, B.json_object_sql(B.page_view_columns('log')))})"),
        (f"{page} AND size(log.displays) > 0", _element_routes_sql("displays", B.DISPLAY_TOPIC, B.display_columns)),
        (f"{page} AND size(log.actions) > 0", _element_routes_sql("actions", B.ACTION_TOPIC, B.action_columns)),
        (f"{ok} AND log.start IS NOT NULL",
         f"array({_route_sql(B.START_TOPIC, B.json_object_sql(B.start_columns('log')))})"),
    ]
    return "concat(" + ", ".join(f"CASE WHEN {c} THEN {r} ELSE {none} END" for c, r in branches) + ")"


def split_routes() -> Column:
    return F.expr(split_routes_sql())


SPLIT_COLUMNS = ["topic", "value", "src_topic", "src_partition", "src_offset", "element_index", "reject_reason"]
SPLIT_SCHEMA = (
    "topic STRING, value STRING, src_topic STRING, src_partition INT, src_offset BIGINT, "
    "element_index INT, reject_reason STRING"
)


def split_logs(parsed: DataFrame, source: list[tuple[str, str]] | None = None) -> DataFrame:
    """Fan every parsed message out to its output rows in one pass.

    ``source`` maps input columns to the ``src_*`` columns that identify where
    each row came from; by default the topic envelope (topic, partition,
    offset).  Every message gives at least one row.
    """
    source = source or [("topic", "src_topic"), ("partition", "src_partition"), ("offset", "src_offset")]
    src_cols = [F.col(c).alias(alias) for c, alias in source]
    routed = parsed.select(*src_cols, F.inline(split_routes()))
    return routed.select("topic", "value", *[alias for _, alias in source], "element_index", "reject_reason")


def keyed_logs(parsed: DataFrame) -> DataFrame:
    """The split with each log's device id (``common.mid``) as ``key``; set-aside rows have none."""
    device = F.when(~F.col("status").isin(*J.REJECT_STATUSES), _log()["common"]["mid"])
    keyed = parsed.withColumn("device", device.cast("string"))
    return split_logs(keyed, [("topic", "src_topic"), ("partition", "src_partition"), ("offset", "src_offset"), ("device", "key")])


def flat_outputs(parsed: DataFrame) -> DataFrame:
    """The four flat outputs as JSON messages, with the source of each row."""
    return split_logs(parsed).where(
        F.col("topic").isin(B.PAGE_TOPIC, B.DISPLAY_TOPIC, B.ACTION_TOPIC, B.START_TOPIC)
    ).select("topic", "value", "src_partition", "src_offset", "element_index")
