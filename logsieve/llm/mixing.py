"""Mix the sources of a corpus to target weights.

Every source gets a share of a budget in words.  A source whose share is above
its size is repeated: all of it is taken once, twice and so on, and the rest of
the share comes from the documents whose hash lies below a threshold.  The
thresholds are nested, so a larger share keeps what a smaller one had.

To find a threshold, words are summed by source and hash bucket.  The bucket in
which the share runs out is split into finer buckets, again and again, until
the cut is exact; all other buckets are left as they are.  No documents are
sorted, and each sum has a bounded number of rows for each source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.tables import word_count, written

BUCKET_BITS = 12
HASH_BITS = 60


def share_budget(sizes: dict[str | None, int], weights: dict[str | None, float], budget: float, most: float = 2.0) -> dict[str | None, float]:
    """Split a budget by weight; no source gets over ``most`` times its size, and the excess goes to the others."""
    open_, targets, left = {s for s in sizes if sizes[s] and weights[s] > 0}, dict.fromkeys(sizes, 0.0), budget
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Repeating weights for the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _boundary(rows: DataFrame, wanted: DataFrame, level: int) -> DataFrame:
    """Per source, the bucket of this level in which the words still wanted run out."""
    shift = HASH_BITS - BUCKET_BITS * (level + 1)
    inside = rows.join(F.broadcast(wanted), F.col("source").eqNullSafe(F.col("of"))).where(F.shiftright("hash", shift + BUCKET_BITS) == F.col("prefix"))
    sums = inside.groupBy("of", "room", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"), (F.min("hash") < F.max("hash")).alias("splits"))
    w = Window.partitionBy("of").orderBy("bucket")
    upto = sums.withColumn("upto", F.sum("words").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cut = upto.where(F.col("upto") > F.col("room")).groupBy("of").agg(F.min_by(F.struct("bucket", (F.col("room") - F.col("upto") + F.col("words")).alias("room"), "words", "splits"), "bucket").alias("cut"))
    return cut.select("of", F.col("cut.bucket").alias("prefix"), "cut.room", "cut.words", "cut.splits")


def sized(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id, source, hash, size`` of every document, written once for all passes."""
    return written(docs.select("doc_id", "source", document_hash(seed).alias("hash"), word_count(F.col("text")).alias("size")), "sizes")


def source_thresholds(rows: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]], budget_ratio: float, most: float) -> DataFrame:
    """Per source ``of``: its size and target, how often it is taken whole, and the hash below which once more."""
    spark = rows.sparkSession
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = share_budget(sizes, weigh(list(sizes)), budget_ratio * sum(sizes.values()), most)
    whole = {s: int(targets[s] // n) if n else 0 for s, n in sizes.items()}
    below = dict.fromkeys(sizes, 0)
    ask = [(s, 0, targets[s] - whole[s] * n) for s, n in sizes.items() if targets[s] > whole[s] * n]
    for level in range(HASH_BITS // BUCKET_BITS):
        if not ask:
            break
        wanted = spark.createDataFrame(ask, "of string, prefix long, room double")
        shift, found, ask = HASH_BITS - BUCKET_BITS * (level + 1), _boundary(rows, wanted, level).collect(), []
        for r in found:
            # The boundary bucket itself is taken if that brings the words nearer to the target.
            below[r["of"]] = (r["prefix"] + (2 * r["room"] > r["words"])) << shift
            if r["splits"]:
                ask.append((r["of"], r["prefix"], r["room"]))
    plan = [(s, n, targets[s], whole[s], below[s]) for s, n in sizes.items()]
    return spark.createDataFrame(plan, "of string, source_size long, target double, whole int, below long")


def times() -> Column:
    """How often a document is taken, from its hash and its source's thresholds."""
    return F.col("whole") + (F.col("hash") < F.col("below")).cast("int")


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]] = cycled_weights, budget_ratio: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How many times each document is taken.

    Returns ``doc_id, source, size, source_size, target, times``.  Sizes are in
    words; null and empty texts have size 0 and are taken as often as their hash
    says.  Rows that are equal in id and text share their hash and so their fate,
    and a rerun decides alike.  A null source is a source of its own.  The sources
    themselves are few - each has a weight - and are listed on the driver.
    """
    rows = sized(docs, seed)
    joined = rows.join(F.broadcast(source_thresholds(rows, weigh, budget_ratio, most)), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "source", "size", "source_size", "target", times().alias("times"))


def document_hash(seed: int = 17) -> Column:
    """The place of a document on the line that the thresholds cut, from 0 to 2^60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 64 - HASH_BITS)


def repeat_to_mix(docs: DataFrame, budget_ratio: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The documents, each row as often as the mix takes it, with their own columns."""
    thresholds = source_thresholds(sized(docs, seed), cycled_weights, budget_ratio, most)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("own"), document_hash(seed).alias("hash"))
    joined = rows.join(F.broadcast(thresholds), F.col("own").eqNullSafe(F.col("of")))
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times()))).select("row.*")
