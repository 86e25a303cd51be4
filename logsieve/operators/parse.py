"""Parse raw messages once and give each a routing status.

Every downstream operator starts from :func:`parse_messages`, which decodes the
body, parses it with one ``from_json`` and derives the status.  The parse is
wrapped in a one-element ``inline`` so that Catalyst cannot copy the
``from_json`` call into the filters that later test the status (a predicate
pushed below a projection would otherwise repeat the parse per predicate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions import jsonlog as J

# Envelope columns that stop being useful once the body has been decoded.
_DROPPED = {"key", "value"}


def message_text(df: DataFrame) -> Column:
    """Body of each message as text: UTF-8 for a binary ``value``, else as given."""
    value = df.schema["value"].dataType.simpleString()
    return J.decode_text(F.col("value")) if value == "binary" else F.col("value").cast("string")


def parse_messages(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, ``log`` (the parsed struct) and ``status`` to each message.

    ``keep`` lists the input columns to carry; by default every column except
    the raw ``key`` and ``value``.  One row per input row.
    """
    text = message_text(df)
    carried = keep if keep is not None else [c for c in df.columns if c not in _DROPPED]
    parsed = df.select(
        *carried,
        F.inline(F.array(F.struct(text.alias("text"), J.parse_log(J.spelled_numbers(text)).alias("log")))),
    )
    return parsed.withColumn("status", J.routing_status(F.col("text"), F.col("log")))


def record_values(df: DataFrame) -> DataFrame:
    """Partition, offset and the body as text; the key is ignored."""
    return df.select("partition", "offset", message_text(df).alias("value"))


def parse_logs(df: DataFrame) -> DataFrame:
    """Partition, offset, routing status and decoded text of every message."""
    return parse_messages(df, keep=["partition", "offset"]).select("partition", "offset", "status", "text")


def json_object_fields(df: DataFrame) -> DataFrame:
    """Whether each log's common, page, start and err are JSON objects."""
    parsed = parse_messages(df, keep=["partition", "offset"])
    whole = J.is_json_object(F.col("text"), F.col("log"))
    return parsed.select(
        "partition",
        "offset",
        *[(whole & F.col("log")[name].isNotNull()).alias(f"has_{name}") for name in ("common", "page", "start", "err")],
    )


def json_string_fields(df: DataFrame) -> DataFrame:
    """The nine leaves of ``common`` as text, for every log with a common object."""
    parsed = parse_messages(df, keep=["partition", "offset"])
    whole = J.is_json_object(F.col("text"), F.col("log"))
    return parsed.where(whole & F.col("log.common").isNotNull()).select(
        "partition", "offset", *[F.col("log.common")[leaf].alias(leaf) for leaf in J.COMMON_LEAVES]
    )


def json_long_fields(df: DataFrame) -> DataFrame:
    """Log time and the four durations of each valid log, coerced to longs."""
    parsed = parse_messages(df, keep=["partition", "offset"]).where(F.col("status") == J.OK)

    def from_struct(struct: str, leaf: str) -> str:
        return f"CASE WHEN log.{struct} IS NOT NULL THEN {J.long_sql(f'log.{struct}.{leaf}')} END AS {leaf}"

    return parsed.selectExpr(
        "partition",
        "offset",
        f"{J.long_sql('log.ts')} AS ts",
        from_struct("page", "during_time"),
        from_struct("start", "loading_time"),
        from_struct("start", "open_ad_ms"),
        from_struct("start", "open_ad_skip_ms"),
    )


def json_array_elements(df: DataFrame) -> DataFrame:
    """One row per element of ``displays`` and ``actions`` where they are arrays.

    Elements are read as raw JSON text so that a wrongly typed element still
    counts; the status of the log does not matter.
    """
    text = message_text(df)
    parsed = df.select(
        "partition",
        "offset",
        F.inline(F.array(F.struct(text.alias("text"), J.parse_log(text, J.ARRAY_TEXT_SCHEMA).alias("arrays")))),
    ).where(J.is_json_object(F.col("text"), F.col("arrays")))
    tagged = F.array(
        F.struct(F.lit("displays").alias("array"), F.col("arrays.displays").alias("elements")),
        F.struct(F.lit("actions").alias("array"), F.col("arrays.actions").alias("elements")),
    )
    per_array = parsed.select("partition", "offset", F.inline(tagged)).where(F.size("elements") > 0)
    return per_array.select(
        "partition",
        "offset",
        "array",
        F.size("elements").alias("array_size"),
        F.posexplode("elements").alias("element_index", "element"),
    ).select(
        "partition",
        "offset",
        "array",
        "array_size",
        "element_index",
        F.col("element").isNull().alias("is_null"),
    )
