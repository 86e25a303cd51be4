"""What devices do: their sessions, their days, the items they meet and the releases they run.

All reports take the result of :func:`logsieve.operators.parse.parse_messages` with
the message identity.  Copies of a message count once: each message is first cut
down to the few small columns a report needs, and those are made distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions import jsonlog as J
from logsieve.operators.delivery import MESSAGE_IDENTITY
from logsieve.operators.joins import measured_table

# A device's views are put in order within ranges of so many ms.
RANGE_MS = 600_000
DAY_MS = 86_400_000
# Last ms of the year 9999.
LAST_TS = 253_402_300_799_999


def _device() -> Column:
    return F.col("log.common.mid")


def _has_page() -> Column:
    return (F.col("status") == J.OK) & F.col("log.page").isNotNull()


def _has_start() -> Column:
    return (F.col("status") == J.OK) & F.col("log.start").isNotNull()


def _elements(array: str) -> Column:
    """Non-null elements of an array of a page log; an empty array for other logs."""
    return F.when(_has_page(), F.filter(F.col(f"log.{array}"), lambda e: e.isNotNull()))


def page_sessions(parsed: DataFrame) -> DataFrame:
    """The sessions of each device, numbered in order.

    A session starts at a device's first view and at every view without a last page.
    Views are ordered by time, then by message.  A busy device is cut into ranges of
    time.  Each range counts its own session starts, and the counts of earlier ranges
    are added to it afterwards, so no task holds all views of a device.
    """
    order = ["ts", *MESSAGE_IDENTITY]
    views = parsed.where(_has_page()).select(
        *MESSAGE_IDENTITY, _device().alias("mid"), J.as_long("log.ts").alias("ts"), F.col("log.page.page_id").alias("page"),
        F.col("log.page.last_page_id").isNull().cast("int").alias("starts"),
    ).where("mid IS NOT NULL AND ts > 0").distinct().withColumn("range", F.expr(f"ts div {RANGE_MS}"))
    so_far = Window.partitionBy("mid", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    place = F.struct(*order)
    parts = views.withColumn("part", F.sum("starts").over(so_far)).groupBy("mid", "range", "part").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("pages"),
        F.min_by("page", place).alias("entry_page"), F.max_by("page", place).alias("exit_page"),
    )
    parts, _ = measured_table(parts)
    ranges = parts.groupBy("mid", "range").agg(F.max("part").alias("starts"), F.min("part").alias("first"))
    by_time = Window.partitionBy("mid").orderBy("range")
    before = F.coalesce(F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A device's first view starts a session even if it has a last page.
    unmarked = (F.first("first").over(by_time.rowsBetween(Window.unboundedPreceding, 0)) == 0).cast("int")
    ranges = ranges.select("mid", "range", (before + unmarked).alias("before"))
    return parts.join(ranges, ["mid", "range"]).groupBy("mid", (F.col("before") + F.col("part")).alias("session_no")).agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), (F.max("end_ts") - F.min("start_ts")).alias("session_ms"),
        F.sum("pages").alias("pages"), F.min_by("entry_page", "range").alias("entry_page"), F.max_by("exit_page", "range").alias("exit_page"),
    )


def device_days(parsed: DataFrame, new: Column | None = None) -> DataFrame:
    """One row per device and UTC day of the logs' own time, with its views, impressions, actions, starts and errors.

    With ``new``, a condition on the messages, only the days of those are summed up, from
    all their messages: a late log changes its own day.
    """
    count = lambda found: F.greatest(found.cast("bigint"), F.lit(0))
    messages = parsed.where(F.col("status").isin(J.OK, J.ERROR)).select(
        *MESSAGE_IDENTITY, _device().alias("mid"), J.as_long("log.ts").alias("ts"), (F.lit(False) if new is None else new).alias("is_new"),
        count(_has_page()).alias("page_views"), count(F.size(_elements("displays"))).alias("displays"), count(F.size(_elements("actions"))).alias("actions"),
        count(_has_start()).alias("starts"), count(F.col("status") == J.ERROR).alias("errors"),
        F.when(_has_page(), J.as_long("log.page.during_time")).otherwise(0).alias("view_ms"),
    ).where(f"mid IS NOT NULL AND ts BETWEEN 1 AND {LAST_TS}").withColumn("log_date", F.date_from_unix_date(F.expr(f"int(ts div {DAY_MS})")))
    if new is not None:
        messages = messages.join(messages.where("is_new").select("log_date").distinct(), "log_date", "left_semi")
    sums = [F.sum(c).alias(c) for c in ("page_views", "displays", "actions", "starts", "errors")]
    return messages.distinct().groupBy("mid", "log_date").agg(
        *sums, F.sum(F.col("view_ms").cast("decimal(20,0)")).cast("decimal(38,0)").alias("view_ms"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def store_days(days: DataFrame, table_path: str, load: int) -> None:
    """Add a load to the daily table.  For the days that it has, it takes the place of earlier loads."""
    days.write.partitionBy("log_date").parquet(f"{table_path}/load={load}")


def read_days(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily table: every day from the last load that has it."""
    stored = spark.read.parquet(table_path)
    last = stored.groupBy("log_date").agg(F.max("load").alias("load"))
    return stored.join(last, ["log_date", "load"]).select(
        "mid", "log_date", "page_views", "displays", "actions", "starts", "errors", "view_ms", "first_ts", "last_ts")


def item_engagement(parsed: DataFrame) -> DataFrame:
    """How often each item was shown, opened and acted on, and by how many devices.

    The items of a message are gathered where it is parsed, from one parse for all three
    kinds.  Counts go by item and device first, so a popular item is spread over its
    devices.
    """
    met = lambda kind, e: F.struct(F.lit(kind).alias("kind"), e["item_type"].alias("item_type"), e["item"].alias("item"))
    kinds = ("impressions", "page_views", "actions")
    none = F.expr("CAST(array() AS ARRAY<STRUCT<kind: STRING, item_type: STRING, item: STRING>>)")
    all_met = F.concat(
        F.coalesce(F.transform(_elements("displays"), lambda e: met("impressions", e)), none),
        F.when(_has_page(), F.array(met("page_views", F.col("log.page")))).otherwise(none),
        F.coalesce(F.transform(_elements("actions"), lambda e: met("actions", e)), none),
    )
    named = F.filter(all_met, lambda m: m["item_type"].isNotNull() & m["item"].isNotNull())
    messages = parsed.where(_has_page()).select(*MESSAGE_IDENTITY, _device().alias("mid"), named.alias("met")).where("size(met) > 0")
    by_device = messages.distinct().select("mid", F.inline("met")).groupBy("item_type", "item", "mid").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    return by_device.groupBy("item_type", "item").agg(*[F.sum(kind).alias(kind) for kind in kinds], F.count("mid").alias("devices"))


def release_health(parsed: DataFrame) -> DataFrame:
    """Logs, errors, devices and start-up time of each app version.

    Counts are exact.  The start-up time below which 95% of the starts lie is one of the
    values, and its rank is off by one in 10,000 at most.
    """
    failed = F.col("status") == J.ERROR
    logs = parsed.where(F.col("status").isin(J.OK, J.ERROR) & F.col("log.common.vc").isNotNull()).select(
        *MESSAGE_IDENTITY, F.col("log.common.vc").alias("version_code"), _device().alias("mid"), "status", _has_start().alias("starts"),
        F.when(_has_start(), J.as_long("log.start.loading_time")).alias("loading_ms"),
    ).distinct()
    return logs.groupBy("version_code").agg(
        F.count("*").alias("logs"), F.count_if(failed).alias("errors"), F.count_distinct("mid").alias("devices"),
        F.count_distinct(F.when(failed, F.col("mid"))).alias("error_devices"), F.count_if("starts").alias("starts"),
        F.percentile_approx(F.when(F.col("loading_ms") > 0, F.col("loading_ms")), 0.95, 10_000).alias("p95_loading_ms"))
