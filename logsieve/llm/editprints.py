"""Fingerprints that keep texts a few edits apart close, and near copies by them.

A text is cut into chunks where its own characters say so.  Over each chunk goes
a random walk: at every step the pointer stays or moves on, by a random bit that
all walks share for this step and this character.  After an edit, two walks meet
again within a few steps and then read the same, so a small edit distance becomes
a small number of differing positions.  Bits are sampled from what the walks
read; each bit of the fingerprint is the majority of its samples over the text.

For the search, bands of randomly chosen bits bring near fingerprints together,
and the differing bits of the whole fingerprints verify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.components import connected_components, named_components
from logsieve.llm.tables import written

BITS = 256
CHUNK, LONGEST = 512, 2048  # usual and greatest characters of a chunk
CROWD = 8  # others that a member of a bucket is compared with, on average, before more bits part them
PAIR_WORK = 4  # keys of bands that cost as much as a comparison: a pair carries two fingerprints
SAMPLED = 4  # every so many steps of a walk give a bit
_RANDOM = np.random.default_rng(2021)
MOVES = _RANDOM.integers(0, 2, (3 * LONGEST, 256), dtype=np.int32)
SIGNS = _RANDOM.integers(0, 1 << 31, 3 * LONGEST, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def chunks_of(text: str) -> list[tuple[bytes, int]]:
    """The characters of a text, eight bits each, cut at places that the characters themselves choose.

    With each chunk comes the bit that its walk votes on first.  A short text is
    walked over several times, in other codes, so that every bit gets votes.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    small = ((codes ^ (codes >> 8)) & 255).astype(np.uint8)
    if len(text) < CHUNK:
        walks = -(-CHUNK // len(text))
        return [((small ^ np.uint8(r & 255)).tobytes(), r * BITS // walks) for r in range(walks)]
    mixed = codes[:-3] * np.uint32(2654435761) ^ codes[1:-2] * np.uint32(2246822519) ^ codes[2:-1] * np.uint32(3266489917) ^ codes[3:] * np.uint32(668265263)
    cuts = [0, *(np.flatnonzero((mixed * np.uint32(2654435769)) >> 23 == 0) + 4).tolist(), len(codes)]
    whole = small.tobytes()
    return [(whole[at:min(at + LONGEST, b)], 0) for a, b in zip(cuts, cuts[1:]) for at in range(a, b, LONGEST)]


def walked(chunks: list[bytes]) -> np.ndarray:
    """Votes for each bit by the walks over the chunks, which share their random moves."""
    votes = np.zeros((len(chunks), BITS), np.int16)
    order = np.argsort([-len(c) for c in chunks], kind="stable")
    for at in range(0, len(chunks), 4096):
        own = order[at:at + 4096]
        lengths = np.array([len(chunks[i]) for i in own])
        width = int(lengths[0]) + 3  # grams reach back over three characters, never into another chunk
        text = np.frombuffer(b"".join(chunks[i].ljust(width, b"\0") for i in own), np.uint8)
        grams = text.astype(np.uint32)
        for back in (1, 2, 3):
            grams[back:] |= text[:-back].astype(np.uint32) << np.uint32(8 * back)
        starts = np.arange(len(own)) * width
        pointer, ends = starts.copy(), starts + lengths
        tally, row = np.zeros((BITS, len(own)), np.int16), np.arange(len(own))
        for step in range(3 * LONGEST):
            if step % SAMPLED == 0:
                vote = ((grams[pointer] * SIGNS[step]) >> np.uint32(30)).astype(np.int16)
                vote = np.where(pointer < ends, (vote & 2) - 1, 0)
                tally[step // SAMPLED % BITS, row] += vote
            pointer += MOVES[step][text[pointer]]
            np.minimum(pointer, ends, out=pointer)
            if step % 64 == 63:
                going = pointer < ends
                if not going.any():
                    break
                pointer, ends, row = pointer[going], ends[going], row[going]
        votes[own] = tally.T
    return votes


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``BITS`` / 8 bytes for each text; equal texts have equal rows, empty ones only zeros."""
    numbers: dict[bytes, int] = {}
    parts, of, shifts = [], [], []
    for i, text in enumerate(texts):
        for chunk, shift in chunks_of(text) if text else ():
            parts.append(numbers.setdefault(chunk, len(numbers)))
            of.append(i)
            shifts.append(shift)
    total = np.zeros((len(texts), BITS), np.int64)
    if parts:
        votes, rows = walked(list(numbers))[parts], np.array(of)
        moved = np.flatnonzero(shifts)
        votes[moved] = np.take_along_axis(votes[moved], (np.arange(BITS) - np.array(shifts)[moved, None]) % BITS, axis=1)
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        total[rows[starts]] = np.add.reduceat(votes, starts, axis=0, dtype=np.int64)
    return np.packbits(total > 0, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of fingerprints, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text in hexadecimal; null texts count as empty."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        found = [r.tobytes().hex() for at in range(0, len(texts), 1000) for r in fingerprints([t or "" for t in texts[at:at + 1000]])]
        return pd.Series(found, dtype=object)

    return of(text)


def bands_for(bits: int, least: float, recall: float, meets: float = 1.0) -> int:
    """Bands of ``bits`` sampled bits that bring a pair with ``least`` equal bits together with chance ``recall``.

    ``meets`` is the chance that a pair in one bucket is compared there.
    """
    same = math.ceil(least * BITS)
    chance = meets * math.prod(max(0, same - i) / (BITS - i) for i in range(bits))
    return 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log(1 - chance))


def _band_keys(bits: int, bands: int, seed: int) -> Callable[[str], Column]:
    """A function that gives the key of a fingerprint in each band."""
    chosen = np.random.default_rng(seed).permuted(np.tile(np.arange(BITS), (bands, 1)), axis=1)[:, :bits]

    @F.pandas_udf("array<long>")
    def keys(found: pd.Series) -> pd.Series:
        raw = np.frombuffer(bytes.fromhex("".join(found)), np.uint8).reshape(-1, BITS // 8)
        bare = np.stack([np.unpackbits(raw, axis=1)[:, own].astype(np.int64) @ (1 << np.arange(bits)) for own in chosen], axis=1)
        return pd.Series(list(bare + (np.arange(bands) << bits)))

    return keys


def near_links(prints: DataFrame, least: float = 0.8, recall: float = 0.95, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints with at least ``least`` equal bits.

    Each such pair is linked, directly or over others, with chance ``recall`` or
    more.  Members of a bucket are compared with its smallest one first, and then
    all that are still in different components with each other.  Where a member
    would meet more than ``crowd`` others on average, all members go into new bands
    of more bits instead, in enough of them to keep the recall, unless to compare
    them is less work.  So comparisons do not grow with the square of a large group.
    """
    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, BITS // 8) for x in (a, b)]
        return pd.Series(likeness(*rows))

    inside = Window.partitionBy("key")

    def buckets(left: DataFrame, bits: int, bands: int, seed: int) -> DataFrame:
        # Most are alone in their buckets, so hashes stand for the fingerprints until that is known.
        banded = left.select(F.xxhash64("fingerprint").alias("id"), F.explode(_band_keys(bits, bands, seed)("fingerprint")).alias("key"))
        met = written(banded.withColumn("members", F.count("*").over(inside)).where("members > 1").drop("members"), "met")
        return met.join(left.withColumn("id", F.xxhash64("fingerprint")), "id").drop("id")

    # Few meet by chance if the bits grow with the logarithm of the fingerprints.
    bits, seed, missed = max(8, prints.count().bit_length() + 4), 5, 1 - recall
    shared = written(buckets(prints, bits, bands_for(bits, least, recall, meets=recall), seed).withColumn("least", F.min("fingerprint").over(inside)), "buckets")
    stars = written(shared.where("least < fingerprint").select(F.col("least").alias("a"), F.col("fingerprint").alias("b")).distinct().where(alike("a", "b") >= least), "stars")
    roots = connected_components(stars).withColumnRenamed("node", "fingerprint")
    rooted = shared.select("key", "fingerprint").join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    links, again = stars, True
    while again:
        others = F.count("*").over(inside) - F.count("*").over(Window.partitionBy("key", "root"))
        apart = written(rooted.withColumn("others", others).where("others > 0").withColumn("crowding", F.avg("others").over(inside)), "apart")
        # The next bands may miss an eighth of what these may, so that all together keep the recall.
        bits, seed, missed = bits + 8, seed + 1, missed / 8
        bands = bands_for(bits, least, 1 - missed)
        crowded = F.col("crowding") > crowd
        meetings, members = apart.where(crowded).agg(F.coalesce(F.sum("others"), F.lit(0)), F.countDistinct("fingerprint")).first()
        # Keys are longs: the number of the band stands above its bits.
        again = members * bands < meetings // 2 * PAIR_WORK and bits + bands.bit_length() < 64
        near = apart.where(~crowded) if again else apart
        other = near.select("key", F.col("fingerprint").alias("b"), F.col("root").alias("other"))
        pairs = near.select("key", F.col("fingerprint").alias("a"), "root").join(other, "key").where("root < other").select("a", "b").distinct()
        links = links.union(pairs.where(alike("a", "b") >= least))
        if again:
            links = written(links, "links")
            rooted = buckets(written(apart.where(crowded).select("fingerprint", "root").distinct(), "crowded"), bits, bands, seed)
    return links


def near_copies(docs: DataFrame, least: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Documents with the smallest id that their near copies lead to: ``doc_id, fingerprint, component_id``.

    Equal fingerprints are merged first.  Pairs with at least ``least`` of their
    bits in common are linked, each with chance ``recall`` or more.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    return near_components(prints, least, recall).select("doc_id", "fingerprint", "component_id")


def near_components(prints: DataFrame, least: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Add ``component_id`` to a written table with ``doc_id`` and ``fingerprint``, as ``near_copies`` finds it.

    Every row stays, repeated ones too.  A null id names a component only if all its members are null.
    """
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(first.select("fingerprint"), least, recall)).withColumnRenamed("node", "fingerprint")
    return prints.join(named_components(first, roots), "fingerprint")
