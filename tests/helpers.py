"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import json

from logsieve.sources.topics import TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def topic_rows(texts, topic="ODS_BASE_LOG", partitions=1):
    """Topic records in Kafka's layout, one per text, offsets counting per partition."""
    rows = []
    for i, t in enumerate(texts):
        value = None if t is None else bytearray(t.encode("utf-8") if isinstance(t, str) else t)
        p = i % partitions
        rows.append((None, value, topic, p, i // partitions, T0 + dt.timedelta(seconds=i), 0))
    return rows


def topic_df(spark, texts, **kw):
    return spark.createDataFrame(topic_rows(texts, **kw), TOPIC_SCHEMA)


def parsed_value(topic, value):
    """Flat outputs compare as parsed JSON; error and reject rows keep their text."""
    if topic in ("_rejects", "DWD_ERROR_LOG_TOPIC"):
        return value
    return json.loads(value)


def canonical(rows):
    """Order-free multiset view of rows of plain values."""
    return sorted((json.dumps(r, sort_keys=True, default=str) for r in rows))
