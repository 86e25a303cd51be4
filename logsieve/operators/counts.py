"""Load-validation counts over the parsed topic and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import blocks as B
from logsieve.functions import jsonlog as J


def log_status_counts(parsed: DataFrame) -> DataFrame:
    """Messages per partition and routing status (map-side partial counts)."""
    return parsed.groupBy("partition", "status").agg(F.count(F.lit(1)).alias("records"))


def route_counts(split: DataFrame) -> DataFrame:
    """Rows and contributing source messages per output topic of the split."""
    return split.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src_partition", "src_offset").alias("messages"),
    )


def _kept(array: str) -> str:
    return f"coalesce(size(filter(log.{array}, x -> x IS NOT NULL)), 0)"


def route_counts_from_parse(parsed: DataFrame) -> DataFrame:
    """:func:`route_counts` of the split, computed from the parse without building the rows.

    Each message's row count per topic follows from its status and array
    sizes, exactly as the split emits them.  Rows are summed over every
    delivery; messages are counted once per identity after one shuffle of a
    single small row per message, instead of one per output row.
    """
    ok, page = f"status = '{J.OK}'", f"status = '{J.OK}' AND log.page IS NOT NULL"
    rejects = ", ".join(f"'{s}'" for s in J.REJECT_STATUSES)
    per_topic = [
        (B.PAGE_TOPIC, f"CASE WHEN {page} THEN 1 ELSE 0 END"),
        (B.DISPLAY_TOPIC, f"CASE WHEN {page} THEN {_kept('displays')} ELSE 0 END"),
        (B.ACTION_TOPIC, f"CASE WHEN {page} THEN {_kept('actions')} ELSE 0 END"),
        (B.START_TOPIC, f"CASE WHEN {ok} AND log.start IS NOT NULL THEN 1 ELSE 0 END"),
        (B.ERROR_TOPIC, f"CASE WHEN status = '{J.ERROR}' THEN 1 ELSE 0 END"),
        (B.REJECT_TOPIC, f"CASE WHEN status IN ({rejects}) THEN 1 ELSE 0 END"),
    ]
    cols = [f"n{i}" for i in range(len(per_topic))]
    counted = parsed.selectExpr("topic", "partition", "offset", *[f"{e} AS {c}" for (_, e), c in zip(per_topic, cols)])
    per_message = counted.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("deliveries"), *[F.max(c).alias(c) for c in cols]
    )
    totals = per_message.agg(
        *[F.sum(F.col(c) * F.col("deliveries")).alias(f"rows_{c}") for c in cols],
        *[F.count(F.when(F.col(c) > 0, 1)).alias(f"msgs_{c}") for c in cols],
    )
    stacked = ", ".join(f"'{t}', rows_{c}, msgs_{c}" for (t, _), c in zip(per_topic, cols))
    return totals.selectExpr(f"stack({len(cols)}, {stacked}) AS (topic, rows, messages)").where("rows > 0").selectExpr(
        "topic", "CAST(rows AS BIGINT) AS rows", "CAST(messages AS BIGINT) AS messages"
    )
