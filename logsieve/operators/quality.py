"""Data-quality reports over the parsed topic.

Device clocks drift: a log's own ``ts`` can lag the time the message reached
the topic by hours, or run ahead of it.  The split copies ``ts`` unchanged and
de-duplicates on the message timestamp, so skew never loses rows here, but
downstream event-time reports need to know how late logs arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import jsonlog as J

# A log is late (or early) when its ts is this far behind (ahead of) the message time.
SKEW_LIMIT_MS = 10 * 60 * 1000


def clock_skew_report(parsed: DataFrame, limit_ms: int = SKEW_LIMIT_MS) -> DataFrame:
    """Per topic partition: valid logs with a time, how many are late or early, and skew quantiles.

    ``skew_ms`` is the message timestamp minus the log's ``ts`` (positive when
    the log is older than its delivery).  Logs without a usable ``ts`` (absent
    or not a number, read as 0) are counted apart.  Quantiles come from a
    mergeable sketch, so the aggregation stays map-side partial even when one
    partition or device sends most of the logs.
    """
    ts = J.as_long("log.ts")
    valid = parsed.where(F.col("status") == J.OK).select(
        "topic", "partition", ts.alias("log_ts"), F.unix_millis(F.col("timestamp")).alias("message_ms")
    )
    skew = F.when(F.col("log_ts") != 0, F.col("message_ms") - F.col("log_ts"))
    limit = F.lit(limit_ms)
    return (
        valid.withColumn("skew_ms", skew)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.count(F.when(F.col("skew_ms").isNull(), 1)).alias("without_ts"),
            F.count(F.when(F.col("skew_ms") > limit, 1)).alias("late"),
            F.count(F.when(F.col("skew_ms") < -limit, 1)).alias("early"),
            F.max("skew_ms").alias("max_late_ms"),
            (-F.min("skew_ms")).alias("max_early_ms"),
            F.percentile_approx("skew_ms", [0.5, 0.99], 10000).alias("q"),
        )
        .select(
            "topic", "partition", "logs", "without_ts", "late", "early", "max_late_ms", "max_early_ms",
            F.col("q")[0].alias("median_skew_ms"), F.col("q")[1].alias("p99_skew_ms"),
        )
    )


def reject_reasons_by_device(parsed: DataFrame) -> DataFrame:
    """Set-aside messages per device and reason, to find producers that send broken logs.

    ``parsed`` must carry ``key`` and ``timestamp`` (see ``parse_messages``'
    ``keep``).  The device is the log's own ``common.mid`` when the log parsed
    cleanly but could not be routed; for empty, malformed or common-less logs
    it is the message key as UTF-8, and null when there is none.
    ``device_source`` says which ("log" or "key").  The grouping is a plain
    count, min and max, partially aggregated where the topic is read, so a
    device (or the unknown device) that sends a third of all rejects costs one
    small row per task in the shuffle.
    """
    from_log = F.when(F.col("status") == J.UNROUTED, F.col("log.common.mid"))
    from_key = J.decode_text(F.col("key"))
    rejects = parsed.where(F.col("status").isin(*J.REJECT_STATUSES)).select(
        F.col("status").alias("reject_reason"),
        F.coalesce(from_log, from_key).alias("device_id"),
        F.when(from_log.isNotNull(), F.lit("log")).when(from_key.isNotNull(), F.lit("key")).alias("device_source"),
        "timestamp",
    )
    return rejects.groupBy("device_id", "device_source", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def late_delivery_report(parsed: DataFrame, limit_ms: int = SKEW_LIMIT_MS) -> DataFrame:
    """Per topic partition and hour of delivery: timed valid messages, and how many exceed the watermark.

    Copies of a message count once; only a few small columns are shuffled for that.
    """
    timed = parsed.where(F.col("status") == J.OK).select("topic", "partition", "offset", "timestamp", J.as_long("log.ts").alias("ts")).where("ts > 0").distinct()
    lag = F.unix_millis("timestamp") - F.col("ts")
    return timed.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("messages"), F.count_if(lag > limit_ms).alias("late_messages"), F.max(lag).alias("max_lag_ms"))


def new_device_starts(parsed: DataFrame) -> DataFrame:
    """Each device's first app start, and whether the client's new-user marker agrees with it.

    The first start has the smallest time, then the smallest message identity.
    Counts and minima are formed where the rows are read, so a device that sends a
    tenth of all messages costs no more than others.
    """
    starts = parsed.where((F.col("status") == J.OK) & F.col("log.start").isNotNull()).select(
        "topic", "partition", "offset", F.col("log.common.mid").alias("mid"), J.as_long("log.ts").alias("ts"), F.col("log.common.is_new").alias("is_new"))
    marked = F.coalesce(F.col("is_new") == "1", F.lit(False))
    devices = starts.where("mid is not null and ts > 0").distinct().groupBy("mid").agg(
        F.min(F.struct("ts", "topic", "partition", "offset", "is_new")).alias("first"), F.count("*").alias("starts"), F.count_if(marked).alias("marked"))
    first_marked = F.coalesce(F.col("first.is_new") == "1", F.lit(False))
    return devices.select("mid", F.col("first.ts").alias("first_start_ts"), "first.is_new", "starts", first_marked.alias("first_marked"),
                          (F.col("marked") - first_marked.cast("bigint")).alias("later_marked"))
