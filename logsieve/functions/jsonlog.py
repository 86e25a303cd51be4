"""Column expressions that read raw app logs.

A raw log is one JSON object per message: ``common`` (device and user),
``ts`` (client epoch ms), and optional ``page``, ``displays[]``, ``actions[]``,
``start`` and ``err``.  Everything here is a built-in Spark expression, so the
parse runs inside the JVM and the rest of each projection stays in whole-stage
codegen.

Two rules drive the design:

* Every leaf is parsed as text.  Numbers, booleans and nested values become
  their JSON text, so one schema accepts every spelling producers use; longs
  are coerced afterwards with :func:`as_long`.
* The parse is strict about kinds.  ``err`` is typed as an empty struct, so a
  string ``err`` fails the record instead of passing for an object, and a
  wrongly shaped ``common``/``page``/``start``/``displays``/``actions`` sets
  ``_corrupt_record``.  Passing options to ``from_json`` also keeps Catalyst
  from pruning the parse down to single fields, which would hide corrupt rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine device/user leaves of `common`, in the order they are read.
COMMON_LEAVES = ["ar", "uid", "os", "ch", "is_new", "md", "mid", "vc", "ba"]

# Parse schema of a raw log.  All leaves are strings on purpose.
LOG_SCHEMA = (
    "common STRUCT<ar:STRING, uid:STRING, os:STRING, ch:STRING, is_new:STRING, "
    "md:STRING, mid:STRING, vc:STRING, ba:STRING>, "
    "page STRUCT<page_id:STRING, item:STRING, item_type:STRING, during_time:STRING, "
    "last_page_id:STRING, source_type:STRING>, "
    "displays ARRAY<STRUCT<display_type:STRING, item:STRING, item_type:STRING, "
    "pos_id:STRING, `order`:STRING>>, "
    "actions ARRAY<STRUCT<action_id:STRING, item:STRING, item_type:STRING, ts:STRING>>, "
    "start STRUCT<entry:STRING, loading_time:STRING, open_ad_id:STRING, "
    "open_ad_skip_ms:STRING, open_ad_ms:STRING>, "
    "err STRUCT<>, ts STRING, _corrupt_record STRING"
)

# Schema that keeps the array elements as raw JSON text, whatever their kind.
ARRAY_TEXT_SCHEMA = "displays ARRAY<STRING>, actions ARRAY<STRING>, _corrupt_record STRING"

# Strict JSON: no single quotes, no NaN/Infinity, a bad record keeps its text.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A decimal number written as text: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?\\z"
# Leaves that are read as longs; all others are read as text.
LONG_LEAVES = ["ts", "during_time", "loading_time", "open_ad_ms", "open_ad_skip_ms"]
# Tells a number in exponent form from a string that looks like one, in leaves that are read as longs.
_NUMBER_MARK = "\ue000"
_EXPONENT = "[eE][+-]?[0-9]+"

# Routing statuses, in the order they are tested.
EMPTY, MALFORMED, ERROR, MISSING_COMMON, UNROUTED, OK = (
    "empty", "malformed", "error", "missing_common", "unrouted", "ok")
REJECT_STATUSES = [EMPTY, MALFORMED, MISSING_COMMON, UNROUTED]


def decode_text(value: Column) -> Column:
    """Message body as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _member(names: list[str], number: str) -> str:
    """Pattern of a member of an object whose value is such a number.

    In valid JSON, quotes within a string are escaped, so it never matches there.
    """
    return rf'([{{,]\s*"(?:{"|".join(names)})"\s*:\s*)({number})(?=\s*[,}}])'


def spelled_numbers(text: Column) -> Column:
    """Quote the numbers with a fraction or an exponent, which the parser would write in another way.

    So 12.50 is read as it was sent.
    """
    leaves = sorted(set(re.findall(r"(\w+)`?:STRING", LOG_SCHEMA)))
    marked = F.regexp_replace(text, _member(LONG_LEAVES, f"-?[0-9]+(?:[.][0-9]+)?{_EXPONENT}"), f'$1"{_NUMBER_MARK}$2"')
    spelled = F.regexp_replace(marked, _member(leaves, f"-?[0-9]+(?:[.][0-9]+(?:{_EXPONENT})?|{_EXPONENT})"), '$1"$2"')
    # Few logs have such numbers; a short pattern finds them faster.
    return F.when(text.rlike(r":\s*-?[0-9]+[.eE]"), spelled).otherwise(text)


def parse_log(text: Column, schema: str = LOG_SCHEMA) -> Column:
    """Parse text into the log struct (null for null or blank text)."""
    return F.from_json(text, schema, JSON_OPTIONS)


def is_blank(text: Column, parsed: Column) -> Column:
    """True for null text or text made only of white space.

    The parse already returns null for null text and JSON white space, so the
    pattern only runs on the few rows the parse flagged.
    """
    return parsed.isNull() | (parsed["_corrupt_record"].isNotNull() & text.rlike(r"^\s*$"))


def is_whole(text: Column) -> Column:
    """True when text is one complete JSON value, with nothing after it.

    Put into an object before one more member, a whole value makes an object of two
    members.  The other member is named by a hash of the text, so no text can bring it
    along itself.
    """
    end = F.xxhash64(text).cast("string")
    members = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit(',"'), end, F.lit('":0}')))
    return F.coalesce(members == F.array(F.lit("value"), end), F.lit(False))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when text is one complete JSON object.

    The parser stops after the first object, so text that follows it - a second
    log, say - would be lost without notice; see :func:`is_whole`.
    When the parse flagged the record, ``json_object_keys`` tells a complete object
    with a wrongly typed field apart from truncated or non-object text.
    """
    whole = is_whole(text)
    return (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed["_corrupt_record"].isNull(), whole)
        .otherwise(F.json_object_keys(text).isNotNull() & whole)
    )


def routing_status(text: Column, parsed: Column) -> Column:
    """One status per message; the first rule that applies wins."""
    return (
        F.when(is_blank(text, parsed), F.lit(EMPTY))
        .when(~is_json_object(text, parsed), F.lit(MALFORMED))
        .when(parsed["err"].isNotNull(), F.lit(ERROR))
        .when(parsed["_corrupt_record"].isNotNull(), F.lit(MALFORMED))
        .when(parsed["common"].isNull(), F.lit(MISSING_COMMON))
        .when(parsed["page"].isNull() & parsed["start"].isNull(), F.lit(UNROUTED))
        .otherwise(F.lit(OK))
    )


def long_sql(x: str) -> str:
    """SQL that coerces the text leaf ``x`` to a long, 0 when missing or not a number.

    Decimal text (sign, digits, optional fraction) is truncated toward zero
    from its own digits.  Numbers in exponent form (see :func:`spelled_numbers`) go
    through a wide decimal and are truncated the same way.  Anything else, strings in
    exponent form included, and values outside the long range give 0.
    """
    return (
        f"CAST(coalesce(CASE WHEN {x} RLIKE '{_DECIMAL_TEXT}' "
        f"THEN try_cast(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS BIGINT) "
        f"WHEN startswith({x}, '{_NUMBER_MARK}') THEN try_cast(try_cast(substring({x}, 2) AS DECIMAL(38,18)) AS BIGINT) END, 0) AS BIGINT)"
    )


def as_long(x: str) -> Column:
    """:func:`long_sql` as a column."""
    return F.expr(long_sql(x))
