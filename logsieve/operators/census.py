"""Every field that occurs in raw logs, at any depth, with the kinds of its values.

Each message is read once and leaves the digest of its fields: what occurs in it, and
how often.  Copies of a message are found by these small rows, so no text is ever
shuffled.  What a digest stands for is noted when a task first meets it.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import jsonlog as J
from logsieve.llm.tables import written
from logsieve.operators.delivery import MESSAGE_IDENTITY
from logsieve.operators.parse import message_text

# Fields that the split reads, by the path of the object that holds them.
READ_FIELDS = {
    "": "common page start err ts displays actions displays[] actions[]",
    "common.": "ar uid os ch is_new md mid vc ba",
    "page.": "page_id item item_type during_time last_page_id source_type",
    "displays[].": "display_type item item_type pos_id order",
    "actions[].": "action_id item item_type ts",
    "start.": "entry loading_time open_ad_id open_ad_ms open_ad_skip_ms",
}
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
FIELDS = "array<struct<path:string,kind:string,times:bigint>>"
FIELDS_TYPE = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("times", pa.int64())]))
# Digests that a task remembers; it notes the fields of those that it has forgotten again.
REMEMBERED = 100_000


def fields_of(log: dict) -> Counter:
    """How often each path and kind occurs in a log."""
    found, open_values = [], [("", log)]
    for path, value in open_values:
        if type(value) is dict:
            prefix = path and path + "."
            inner = [(prefix + name, v) for name, v in value.items()]
        else:
            path += "[]"
            inner = [(path, v) for v in value]
        for pair in inner:
            kind = type(pair[1])
            found.append((pair[0], kind))
            if kind is dict or kind is list:
                open_values.append(pair)
    return Counter(found)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of each message by its digest, with the fields if the digest is new."""
    known: dict[frozenset, bytes] = {}
    # Only the kind of a number counts, and a float has no limit of digits.
    load = json.JSONDecoder(parse_int=float).decode
    for batch in batches:
        digests, fields = [], []
        for text in batch.column("text").to_pylist():
            counted = frozenset(fields_of(load(text)).items())
            digest, new = known.get(counted), None
            if digest is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                times = Counter()
                for (path, kind), n in counted:
                    # Half of a surrogate pair is no character.
                    times[path.encode("utf-8", "replace").decode(), KINDS.get(kind, "number")] += n
                new = [{"path": path, "kind": kind, "times": n} for (path, kind), n in sorted(times.items())]
                digest = known[counted] = blake2b(json.dumps(new).encode(), digest_size=16).digest()
            digests.append(digest)
            fields.append(new)
        columns = [batch.column(c) for c in MESSAGE_IDENTITY] + [pa.array(digests, pa.binary()), pa.array(fields, FIELDS_TYPE)]
        yield pa.RecordBatch.from_arrays(columns, [*MESSAGE_IDENTITY, "digest", "fields"])


def field_census(topic_df: DataFrame) -> DataFrame:
    """Paths and kinds of all logs that are one complete JSON object, copies of a message counted once.

    Names are joined with ``.``, and ``[]`` stands for the elements of an array.  If an
    object repeats a name, its last value counts.
    """
    text = F.col("text")
    messages = topic_df.select(*MESSAGE_IDENTITY, message_text(topic_df).alias("text"))
    whole = messages.where(J.is_whole(text) & F.json_object_keys(text).isNotNull())
    identity = ", ".join(f"{c} {topic_df.schema[c].dataType.simpleString()}" for c in MESSAGE_IDENTITY)
    read = written(whole.mapInArrow(_digests, f"{identity}, digest binary, fields {FIELDS}"), "census")
    held = read.groupBy(*MESSAGE_IDENTITY).agg(F.min("digest").alias("digest")).groupBy("digest").agg(F.count("*").alias("messages"))
    noted = read.where("fields IS NOT NULL").select("digest", "fields").dropDuplicates(["digest"])
    fields = held.join(noted, "digest").select("messages", F.inline("fields"))
    is_read = [prefix + name for prefix, names in READ_FIELDS.items() for name in names.split()]
    return fields.groupBy("path", "kind").agg(
        F.sum(F.col("times") * F.col("messages")).alias("occurrences"), F.sum("messages").alias("messages")
    ).withColumn("is_read", F.col("path").isin(is_read))
