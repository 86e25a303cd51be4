"""Remove every byte that lies in a long string which the corpus has in another place too.

Strings of 200 bytes are compared by a suffix sort.  Of every such string, the
100 bytes with the smallest hash in it are its anchor: equal strings have equal
anchors at equal places, so text around anchors that occur once needs no sorting.
Around all others, the text that any string with this anchor can reach is a
region, and regions with one anchor go to one shard.  Equal regions are sorted
once and keep the number of their places.

A shard is sorted by induction: the order of its suffixes at one byte follows
from the order at the next byte, by taking the suffixes in that order and queueing
them by the byte before.  Each carries the length of the prefix it shares with the
suffix before it.  Text, queues and results lie in files, so that a shard may be far
larger than memory.  An anchor with a crowd of different regions, such as a common
passage that goes on differently everywhere, would be one task; its strings are
counted by their hashes, which Spark spreads.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from tempfile import TemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.tables import written

LENGTH, ANCHOR = 200, 100
# Strings with a given anchor start up to so many bytes before it.
BEFORE = LENGTH - ANCHOR
REGION = BEFORE + LENGTH
# Stands for bytes beyond the ends of a text; UTF-8 never has it.
OUTSIDE = 0xFF
# Bytes of a text that are hashed at once, suffixes that are taken from a queue at once, and
# different regions with one anchor beyond which their strings are counted by hashes.
SLICE, BLOCK, CROWD = 1 << 20, 1 << 20, 1 << 17

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(SLICE + LENGTH, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(SLICE + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))
_BYTES = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 64, 256, np.uint64)


def _over(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:reach - width], values[width - reach:]) if reach < width else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of a text, ascending, and their hashes."""
    places, hashes = [], []
    for at in range(0, max(len(text) - LENGTH + 1, 0), SLICE):
        part = np.frombuffer(text, np.uint8, min(len(text) - at, SLICE + LENGTH - 1), at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[:len(part)])])
        grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSES[:len(part) - ANCHOR + 1]
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        least = _over(grams, BEFORE + 1, np.minimum)
        # An anchor is the least of some string that holds it, so it equals the greatest of their least ones.
        around = _over(np.concatenate([np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)]), BEFORE + 1, np.maximum)
        chosen = np.flatnonzero(grams == around)
        places.append(chosen + at)
        hashes.append(grams[chosen])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first].view(np.int64)


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [anchors(text.encode()) for text in batch["text"]]
        yield pd.DataFrame({"text_id": batch["text_id"], "places": [p for p, _ in found], "anchors": [a for _, a in found]})


def _region_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edge = bytes([OUTSIDE]) * LENGTH
    for batch in batches:
        rows = []
        for text_id, text, at in zip(batch["text_id"], batch["text"], batch["at"]):
            text = edge + text.encode() + edge
            same: dict[bytes, tuple[int, list[int]]] = {}
            for place, anchor in ((a["place"], a["anchor"]) for a in at):
                start = place + LENGTH - BEFORE
                same.setdefault(text[start:start + REGION], (anchor, []))[1].append(place)
            rows += [(text_id, md5(region).digest(), anchor, region, at) for region, (anchor, at) in same.items()]
        yield pd.DataFrame(rows, columns=["text_id", "region_id", "anchor", "region", "places"])


class ByteQueue:
    """A priority queue by one byte, first in, first out among equals, that keeps its items in a file."""

    ITEM = np.dtype([("row", np.int64), ("shared", np.uint8)])

    def __init__(self):
        self.file, self.runs = TemporaryFile(), []

    def push(self, keys: np.ndarray, rows: np.ndarray, shared: np.ndarray) -> None:
        """Add items in their order; each call adds one sorted run to the file."""
        order = np.argsort(keys, kind="stable")
        items = np.empty(len(order), self.ITEM)
        items["row"], items["shared"] = rows[order], shared[order]
        self.runs.append((self.file.seek(0, 2), np.searchsorted(keys[order], np.arange(257)).tolist()))
        self.file.write(items)

    def _sections(self) -> Iterator[tuple[int, int]]:
        """Where the items lie in the file, in the order in which they leave."""
        step = 256 if len(self.runs) == 1 else 1
        for key in range(0, 256, step):
            for start, bounds in self.runs:
                yield start + bounds[key] * self.ITEM.itemsize, bounds[key + step] - bounds[key]

    def pop_all(self, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All items in order, in blocks of up to so many, or little more."""
        held, count = [], 0
        with self.file:
            for start, length in self._sections():
                if count and count + length > block:
                    items = np.concatenate(held)
                    yield items["row"], items["shared"]
                    held, count = [], 0
                for at in range(0, length, block):
                    self.file.seek(start + at * self.ITEM.itemsize)
                    held.append(np.frombuffer(self.file.read(min(block, length - at) * self.ITEM.itemsize), self.ITEM))
                    count += len(held[-1])
            if held:
                items = np.concatenate(held)
                yield items["row"], items["shared"]


def _least_since(shared: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The least value from each start to the value's own place, both included."""
    levels = [shared]
    while (1 << len(levels)) <= len(shared):
        reach = 1 << (len(levels) - 1)
        levels.append(np.concatenate([np.minimum(levels[-1][:-reach], levels[-1][reach:]), levels[-1][-reach:]]))
    at = np.arange(len(shared))
    level = np.frexp((at - start + 1).astype(np.float64))[1] - 1
    table = np.stack(levels)
    return np.minimum(table[level, start], table[level, at - (1 << level) + 1])


def _induce(items: Iterator[tuple[np.ndarray, np.ndarray]], column: np.ndarray) -> ByteQueue:
    """Queue suffixes one byte longer, in the order of those one byte shorter."""
    queue = ByteQueue()
    # Of each byte, the least prefix shared since the last suffix queued under it; none before the first.
    since = np.full(256, OUTSIDE, np.uint8)
    seen = np.zeros(256, bool)
    for rows, shared in items:
        keys = column[rows]
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
        again = np.concatenate([[False], sorted_keys[1:] == sorted_keys[:-1]])
        start = np.zeros(len(rows), np.int64)
        start[order[1:]] = np.where(again[1:], order[:-1] + 1, 0)
        least = _least_since(shared, start)
        first = order[~again]
        least[first] = np.where(seen[keys[first]], np.minimum(least[first], since[keys[first]]), OUTSIDE)
        longer = np.where(least == OUTSIDE, 0, np.minimum(least, LENGTH - 1) + 1).astype(np.uint8)
        queue.push(keys, rows, longer)
        # From behind each byte's last suffix to the end of the block.
        tails = np.minimum.accumulate(np.append(shared, np.uint8(OUTSIDE - 1))[::-1])[::-1]
        since = np.minimum(since, tails[0])
        last = order[np.append(~again[1:], True)]
        since[keys[last]] = tails[last + 1]
        seen[keys[last]] = True
    return queue


def _marked(items: Iterator[tuple[np.ndarray, np.ndarray]], found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pass suffixes on, and mark neighbours that share a whole string."""
    before = 0
    for rows, shared in items:
        same = shared == LENGTH
        found[rows[same]] = True
        found[np.append(before, rows[:-1])[same]] = True
        before = rows[-1]
        yield rows, shared


def repeated_starts(text: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """Where strings start that another region has at the same place.

    ``text`` has a row for each byte of a region and a column for each region; the
    result has a row of flags for each place where a string can start.
    """
    count = text.shape[1]
    found = np.memmap(TemporaryFile(), np.bool_, "w+", shape=(BEFORE + 1, count))
    # Beyond their ends, all regions are alike and share nothing.
    items = ((np.arange(at, min(at + block, count)), np.zeros(min(block, count - at), np.uint8)) for at in range(0, count, block))
    for byte in range(REGION - 1, -1, -1):
        items = _induce(items, text[byte]).pop_all(block)
        if byte <= BEFORE:
            items = _marked(items, found[byte])
    for _ in items:
        pass
    return found


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _sorted_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort all regions of a partition, and name the strings of each that occur elsewhere."""
    with TemporaryFile() as rows, TemporaryFile() as names:
        count = 0
        for batch in batches:
            rows.write(b"".join(batch["region"]))
            names.write(b"".join(batch["region_id"]))
            count += len(batch)
        if not count:
            return
        rows.flush()
        names.seek(0)
        regions = np.memmap(rows, np.uint8, "r", shape=(count, REGION))
        text = np.memmap(TemporaryFile(), np.uint8, "w+", shape=(REGION, count))
        step = 1 << 14
        for at in range(0, count, step):
            text[:, at:at + step] = regions[at:at + step].T
        found = repeated_starts(text)
        for at in range(0, count, step):
            part = np.array(found[:, at:at + step].T)
            ids = [names.read(16) for _ in part]
            yield pd.DataFrame([(i, _runs(flags)) for i, flags in zip(ids, part) if flags.any()], columns=["region_id", "starts"])


def _kept(text: str, starts: list | None) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed and bytes left of a text, by the places where repeated strings start."""
    data = text.encode()
    kept, done, removed, runs = [], 0, 0, 0
    for first, last in sorted((max(s["first"], 0), min(s["last"], len(data) - LENGTH)) for s in (() if starts is None else starts)):
        if last < first:
            continue
        stop = last + LENGTH
        if first > done or not runs:
            kept.append(data[done:first])
            runs += 1
            removed += stop - first
        else:
            removed += max(stop - done, 0)
        done = max(done, stop)
    return removed, runs, b"".join(kept) + data[done:]


def _cut(text: Column, starts: Column) -> Column:
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_kept(t, s) for t, s in zip(texts, starts)], columns=["n_removed", "n_spans", "kept"])

    return cut(text, starts)


def _crowded_starts(regions: DataFrame) -> DataFrame:
    """Repeated strings of regions with a crowded anchor, by the hashes of all their strings."""
    start = F.explode(F.sequence(F.lit(0), F.lit(BEFORE))).alias("start")
    strings = regions.select("region_id", "anchor", "region", "copies", start)
    strings = strings.select("region_id", "anchor", "start", "copies", F.xxhash64(F.expr(f"substring(region, start + 1, {LENGTH})")).alias("string"))
    repeated = written(strings.groupBy("anchor", "start", "string").agg(F.sum("copies").alias("n")).where("n > 1").drop("n"), "strings")
    found = strings.join(repeated, ["anchor", "start", "string"], "left_semi")
    return found.groupBy("region_id").agg(F.collect_list(F.struct(F.col("start").alias("first"), F.col("start").alias("last"))).alias("starts"))


def cut_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The documents with ``n_bytes, n_removed, n_spans`` and ``kept``, the bytes left of their text.

    A byte is removed if a string of 200 bytes over it also starts anywhere else in
    the corpus, in the same text too.  Strings are judged on the texts as they came
    and never cross texts.  ``n_spans`` counts the removed runs.  Null texts are
    empty; repeated rows are places of their own, so both lose what they share.  A cut
    may part the bytes of one character.  Other columns of ``docs`` stay, whatever
    their names, but for the four that are added.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.unhex(F.md5(text)).alias("text_id"), text.alias("text")).where(F.octet_length("text") >= LENGTH)
    anchored = written(texts.mapInPandas(_anchor_rows, "text_id binary, places array<int>, anchors array<long>"), "anchors")
    each = anchored.select("text_id", F.explode(F.arrays_zip(F.col("places").alias("place"), F.col("anchors").alias("anchor"))).alias("at")).select("text_id", "at.*")
    repeated = written(each.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    places = each.join(repeated, "anchor", "left_semi").groupBy("text_id").agg(F.collect_set(F.struct("place", "anchor")).alias("at"))
    cut = texts.join(written(places, "places"), "text_id").select("text_id", "text", "at")
    regions = written(cut.mapInPandas(_region_rows, "text_id binary, region_id binary, anchor long, region binary, places array<int>"), "regions")

    different = regions.groupBy("region_id").agg(F.any_value("anchor").alias("anchor"), F.any_value("region").alias("region"), F.sum(F.size("places")).alias("copies"))
    different = written(different, "different-regions")
    crowded = written(different.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    # Two of equal regions are enough to show that all their strings are repeated.
    twice = F.explode(F.array_repeat(F.lit(1), F.least(F.col("copies"), F.lit(2)).cast("int")))
    shards = different.join(crowded, "anchor", "left_anti").select("region_id", "anchor", "region", twice).repartition("anchor")
    found = shards.select("region_id", "region").mapInPandas(_sorted_shard, "region_id binary, starts array<struct<first: int, last: int>>").dropDuplicates(["region_id"])
    if not crowded.isEmpty():
        found = found.union(_crowded_starts(different.join(crowded, "anchor", "left_semi")))

    at = regions.select("text_id", "region_id", "places").join(written(found, "repeated-strings"), "region_id")
    at = at.select("text_id", F.explode("places").alias("place"), "starts").select("text_id", "place", F.inline("starts"))
    moved = F.struct((F.col("place") - BEFORE + F.col("first")).alias("first"), (F.col("place") - BEFORE + F.col("last")).alias("last"))
    starts = written(at.groupBy("text_id").agg(F.collect_set(moved).alias("starts")), "starts")

    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text)).alias("text_id"), text.alias("text")).join(starts, "text_id", "left")
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    result = rows.select("row", F.octet_length("text").cast("long").alias("n_bytes"), _cut(F.col("text"), F.col("starts")).alias("cut"))
    return result.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], "n_bytes", "cut.*")
