"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within four bits of each other differ by at most two bits in
one of their 32-bit halves.  Every fingerprint therefore emits, for each half,
all variants of that half within half of those two bits: itself and its 32
neighbours.  Any linked pair meets at a common variant, and pairs that meet are
checked on all 64 bits.

Equal fingerprints are merged before that, and pairs are not listed within a
group.  First, all members of a variant are checked against its smallest one,
which joins most of what belongs together.  Only members that are still in
different components are then compared with each other.  Where even these are a
crowd, they emit variants of the other half as well: all that meet again are
certain to be linked, and each is linked to the smallest of them.  The components
are those of all links.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.components import connected_components, named_components
from logsieve.llm.tables import written

HALF = 32
# Members of a variant up to which those that are still apart are compared with each other.
CROWD = 4096


def fingerprint_of(text: str | None, words_each: int = 4) -> int:
    """Signed 64-bit SimHash of the word shingles of a text; 0 if it has no word."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    each = min(words_each, len(words))
    starts = [0, *ends]
    hashes = np.fromiter((xxh64_intdigest(joined[s:e - 1], 42) for s, e in zip(starts, ends[each - 1:])), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, words_each: int = 4) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words_each) for t in texts], dtype="int64")

    return fingerprint(text)


def _masks(bits: int) -> list[int]:
    """All 32-bit masks with up to so many bits set."""
    return [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(HALF), n)]


def _variants(half: Column, bits: int) -> Column:
    return F.transform(F.lit(_masks(bits)).cast("array<long>"), lambda mask: half.bitwiseXOR(mask))


def near_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within four bits, directly or over others.

    ``prints`` has one long column ``fingerprint`` without repeats or nulls.
    """
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", HALF)
    parts = F.array(F.struct(F.lit(0).alias("part"), low.alias("half"), high.alias("rest")), F.struct(F.lit(1).alias("part"), high.alias("half"), low.alias("rest")))
    halves = prints.select("fingerprint", F.explode(parts).alias("of")).select("fingerprint", "of.*")
    # The part goes above the 32 bits of the half, so one long is the whole key.
    met = halves.select("fingerprint", F.explode(_variants(F.col("half"), 1)).alias("variant"), "part")
    met = met.select("fingerprint", (F.col("variant") + F.shiftleft(F.col("part").cast("long"), HALF)).alias("variant"))
    shared = written(met.withColumn("members", F.count("*").over(Window.partitionBy("variant"))).where("members > 1"), "variants")

    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= 4
    least = shared.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("variant")).alias("least"))
    stars = written(least.where((F.col("least") < F.col("fingerprint")) & near("least", "fingerprint")).select(F.col("least").alias("a"), F.col("fingerprint").alias("b")).distinct(), "stars")

    roots = connected_components(stars).withColumnRenamed("node", "fingerprint")
    rooted = shared.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    inside = Window.partitionBy("variant")
    apart = written(rooted.withColumn("split", F.min("root").over(inside) < F.max("root").over(inside)).where("split").drop("split"), "apart")

    members = apart.where(F.col("members") <= crowd).select("variant", "fingerprint", "root")
    other = members.select("variant", F.col("fingerprint").alias("b"), F.col("root").alias("other"))
    missing = members.withColumnRenamed("fingerprint", "a").join(other, "variant").where((F.col("root") < F.col("other")) & near("a", "b")).select("a", "b")

    own = F.when(F.col("variant") < (1 << HALF), low).otherwise(high)
    rest = F.when(F.col("variant") < (1 << HALF), high).otherwise(low)
    exact = own == F.col("variant").bitwiseAND(0xFFFFFFFF)
    crowded = apart.where(F.col("members") > crowd)
    # One bit is already spent on a variant that is not the half itself; two are allowed in all.
    full = crowded.where(exact).select("variant", "fingerprint", F.explode(_variants(rest, 2)).alias("second")).union(
        crowded.where(~exact).select("variant", "fingerprint", F.explode(_variants(rest, 1)).alias("second")))
    met = full.withColumn("least", F.min("fingerprint").over(Window.partitionBy("variant", "second")))
    certain = met.where("least < fingerprint").select(F.col("least").alias("a"), F.col("fingerprint").alias("b"))
    return stars.union(missing).union(certain).distinct()


def near_duplicates(docs: DataFrame, words_each: int = 4) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id, fingerprint, component_id``.

    Documents link at four or fewer differing bits; the component is the smallest
    ``doc_id`` that links lead to, the document's own included.  Null, empty and
    blank texts have fingerprint 0 and link like any other.  Each row gives one
    row, repeated rows and rows with a null id too; a null id names no component
    unless all its members are null.
    """
    prints = written(docs.select("doc_id", simhash(F.col("text"), words_each).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(first.select("fingerprint")))
    named = named_components(first, roots.withColumnRenamed("node", "fingerprint"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words_each: int = 4) -> DataFrame:
    """The documents without near duplicates: of each component, that with the smallest id stays.

    A null id comes after all others.  Rows with equal ids are told apart by their
    text, and of equal rows one stays.
    """
    own = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("sum"))
    chosen = near_duplicates(docs.select(own.alias("doc_id"), "text"), words_each).select(F.col("component_id").alias("own")).distinct()
    # The null id within the key compares as a value of its own.
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"))
    return rows.join(chosen, rows["own"].eqNullSafe(chosen["own"]), "left_semi").dropDuplicates(["own"]).select("row.*")
