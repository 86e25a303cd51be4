"""Remove passages that the corpus has had before, by spans of sentences.

Every run of several consecutive sentences that reaches a number of words is
hashed: the shortest such run from each sentence on, and the shortest that ends
with each sentence, so that a repeated passage is covered up to both its ends.
Long sentences are cut into several at words that the words around them choose,
so a passage is cut alike wherever it stands, with or without marks in it.
The hashes are joined over the whole corpus.  A sentence is removed if a span
that is not the first with its hash covers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.tables import written

# A sentence ends after closing marks or at a line break; commas and the like end one too, so that
# long sentences are several.  A capital after a space begins one: a passage pasted into running
# text then starts a sentence of its own.
SENTENCE = re.compile(r"(?<=[.!?,;:|])\s+|\n+|(?<=\s)(?=[^\W\d_a-zà-öø-ÿ])")
WORD = re.compile(r"\S+")
# Shorter sentences in a row are one; a list of names is not many sentences.
SHORT = 6
# Sentences of more words are cut.  Of so many words in a row, one at least begins a piece: 50 words then
# hold a whole span, also where the words beside them change the cuts near their ends.
LONG, WINDOW = 10, 10
# Start and stop are characters, so both fit into one long: every span is shuffled, and this is a fifth less.
SPANS = "doc_id long, copy int, hash long, place long"
PLACE_BITS = 31


def pieces(text: str, start: int, stop: int) -> list[tuple[int, int, list[str]]]:
    """A long sentence, cut before the word with the smallest hash of every ``WINDOW`` words."""
    found = [(m.start(), m.end(), m.group()) for m in WORD.finditer(text, start, stop)]
    hashes = [(crc32(word.encode()), i) for i, (_, _, word) in enumerate(found)]
    cuts = sorted({0, len(found)} | {min(hashes[i:i + WINDOW])[1] for i in range(len(found) - WINDOW + 1)})
    return [(found[a][0], found[b - 1][1], [word for _, _, word in found[a:b]]) for a, b in zip(cuts, cuts[1:])]


def sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, stop and words of each sentence that has a word, and of each piece of the long ones."""
    cuts, at = [], 0
    for m in SENTENCE.finditer(text):
        cuts.append((at, m.start()))
        at = m.end()
    cuts.append((at, len(text)))
    own = [(a, b, words) for a, b in cuts if (words := text[a:b].split())]
    found = []
    for short, several in groupby(own, lambda part: len(part[2]) < SHORT):
        several = list(several)
        if short:
            several = [(several[0][0], several[-1][1], [word for _, _, words in several for word in words])]
        for a, b, words in several:
            found += pieces(text, a, b) if len(words) > LONG else [(a, b, words)]
    return found


def spans_of(parts: list[tuple[int, int, list[str]]], least: int = 2, words: int = 20) -> set[tuple[int, int]]:
    """First and last (exclusive) of the shortest runs of at least ``least`` sentences and ``words`` words from and up to each sentence."""
    found, upto = set(), [0]
    for _, _, own in parts:
        upto.append(upto[-1] + len(own))
    last = 0
    for first in range(len(parts)):  # from each sentence on
        last = max(last, first + least)
        while last <= len(parts) and upto[last] - upto[first] < words:
            last += 1
        if last > len(parts):
            break
        found.add((first, last))
    first = len(parts)
    for last in range(len(parts), 0, -1):  # up to each sentence
        first = min(first, last - least)
        while first >= 0 and upto[last] - upto[first] < words:
            first -= 1
        if first < 0:
            break
        found.add((first, last))
    return found


def sentence_spans(docs: DataFrame, least: int = 2, words: int = 20) -> DataFrame:
    """Hashes of all spans: ``doc_id, copy, hash, place``.

    ``copy`` tells equal ids apart by their text; ``place`` has the start above ``PLACE_BITS`` bits of the stop.
    """
    from xxhash import xxh64_intdigest

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                hashes, places, counts = [], [], []
                for text in part["text"]:
                    parts = sentences(text)
                    plain = [" ".join(own).encode() for _, _, own in parts]  # white space between words does not matter
                    joined, starts = b" ".join(plain), [0, *accumulate(len(s) + 1 for s in plain)]
                    found = spans_of(parts, least, words)
                    hashes += [xxh64_intdigest(joined[starts[a]:starts[b] - 1], 42) for a, b in found]
                    places += [parts[a][0] << PLACE_BITS | parts[b - 1][1] for a, b in found]
                    counts.append(len(found))
                own = part[["doc_id", "copy"]].astype({"doc_id": "Int64"})
                yield own.loc[own.index.repeat(counts)].assign(hash=np.array(hashes, np.uint64).view(np.int64), place=np.array(places, np.int64))

    return docs.where("text is not null").select(F.col("doc_id").cast("long"), F.hash("text").alias("copy"), "text").mapInPandas(emit, SPANS)


def repeated_spans(docs: DataFrame, least: int = 2, words: int = 20) -> DataFrame:
    """Spans that are not the first with their hash, with the document that has the first.

    The first is the one with the smallest ``doc_id``, null last, and start.
    """
    spans = written(sentence_spans(docs, least, words), "spans")
    # Counting needs the hashes alone; where and whose they are matters for the few that repeat.
    # Both joins are with written tables, since Spark splits a crowded hash only where no grouping is part of the join.
    repeated = written(spans.groupBy(F.col("hash").alias("again")).count().where("count > 1").select("again"), "repeated-hashes")
    shared = written(spans.join(repeated.hint("merge"), F.col("hash") == F.col("again"), "left_semi"), "repeated-spans")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "copy", "place")
    first = written(shared.groupBy("hash").agg(F.min(order).alias("first")), "first-spans")
    later = shared.join(first.hint("merge"), "hash").where(order != F.col("first"))
    start, stop = F.shiftright("place", PLACE_BITS), F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    return later.select("doc_id", "copy", start.alias("start"), stop.alias("stop"), F.col("first.doc_id").alias("first_id"))


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the given ranges, which may overlap."""
    kept, at = [], 0
    for start, stop in sorted(spans):
        if start > at:
            kept.append(text[at:start])
        at = max(at, stop)
    return "".join([*kept, text[at:]])


def drop_repeated_spans(docs: DataFrame, least: int = 2, words: int = 20) -> DataFrame:
    """The documents without repeated passages, all columns and rows kept.

    Two columns are added: ``removed_chars``, and ``first_ids``, the documents that
    had the passages first.  Null and empty texts stay as they are; equal rows are
    one document.  A document that only repeats others keeps an empty text.
    """
    ranges = repeated_spans(docs, least, words).groupBy("doc_id", "copy").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"), F.sort_array(F.collect_set("first_id")).alias("first_ids"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([t if a is None else cut(t, list(zip(a, b))) for t, a, b in zip(texts, starts, stops)], dtype=object)

    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("sum"))
    joined = whole.join(ranges, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sum") == F.col("copy")), "left")
    cleaned = joined.select("row", "first_ids", without("row.text", "spans.start", "spans.stop").alias("clean"))
    columns = [F.col("clean" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c not in ("removed_chars", "first_ids")]
    removed = F.coalesce(F.length("row.text") - F.length("clean"), F.lit(0)).alias("removed_chars")
    return cleaned.select(*columns, removed, F.coalesce("first_ids", F.expr("array()").cast("array<long>")).alias("first_ids"))
