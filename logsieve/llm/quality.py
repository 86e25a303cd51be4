"""Reject documents by repetition and by the perplexity of their characters.

An n-gram model with modified Kneser-Ney smoothing is counted over the whole
corpus, one for each language.  It is a table that grows with the corpus and never
leaves the cluster.  Texts are scored in blocks: each gets the part of the model
that its texts need as sorted arrays of 64-bit hashes, which are looked up by
binary search.  A gram that occurs once is scored as if the model had not seen it,
so noise does not become usual by being counted.  A document is rejected if the
perplexity of its text lies outside the band that is usual for its language: above
it is noise, below it is text that says the same over and over.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.tables import written

ORDER = 3  # characters of a gram
BLOCK = 40_000_000  # characters of texts that are scored together
TOGETHER = 1 << 22  # characters whose grams are sorted at once
SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"
# Random odd factors: sums over a window are equal only for equal windows, but for a chance of 2^-64.
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    sums = np.zeros(n, np.uint64)
    for j in range(window):
        sums += codes[j:j + n] * _FACTORS[j]
    ordered = np.sort(sums)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(sums, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def grams(text: str, order: int) -> np.ndarray:
    """Hashes of the grams that end at each character; line breaks stand before the text."""
    codes = np.frombuffer(("\n" * (order - 1) + text).encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = np.zeros(len(text), np.uint64)
    for j in range(order):
        hashes += (codes[j:j + len(text)] + np.uint64(1)) * _FACTORS[j]
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def counted_grams(texts: Iterable[str], order: int) -> pd.DataFrame:
    """The different grams of some texts, as ``hash, gram, n``; long texts are taken in parts."""
    found: dict[int, list] = {}
    parts, size = [], 0

    def count() -> None:
        hashes, at, n = np.unique(np.concatenate([grams(text, order)[from_:] for text, from_ in parts]), return_index=True, return_counts=True)
        ends = np.cumsum([len(text) - from_ for text, from_ in parts])
        of = np.searchsorted(ends, at, side="right")
        for h, i, end, k in zip(hashes.tolist(), of.tolist(), (ends[of] - at).tolist(), n.tolist()):
            if h in found:
                found[h][1] += k
            else:
                stop = len(parts[i][0]) - end + 1
                found[h] = [("\n" * (order - 1) + parts[i][0][max(0, stop - order):stop])[-order:], k]

    for text in texts:
        for start in range(0, len(text), TOGETHER):
            before = min(start, order - 1)  # grams reach back over the cut
            parts.append((text[start - before:start + TOGETHER], before))
            size += len(parts[-1][0])
            if size >= TOGETHER:
                count()
                parts, size = [], 0
    if parts:
        count()
    return pd.DataFrame([(h, gram, n) for h, (gram, n) in found.items()], columns=["hash", "gram", "n"])


def gram_hash(gram: Column) -> Column:
    """The hash of a gram, as ``grams`` gives it."""
    @F.pandas_udf("long")
    def of(found: pd.Series) -> pd.Series:
        return pd.Series([grams(g, len(g))[-1] for g in found], dtype="int64")

    return of(gram)


def smoothed(counted: DataFrame, order: int) -> DataFrame:
    """Modified Kneser-Ney log probabilities of each gram's last character after the others.

    ``counted`` has ``lang, gram, n``, a row for each gram of ``order`` characters;
    the result has ``lang, gram, log_p, log_p_elsewhere``.  The second is what the
    model would give a gram that occurs only once if it had not seen that one.
    """
    levels = [counted]
    for _ in range(order - 1):  # below the top, a gram counts once for each character before it
        levels.append(levels[-1].groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n")))
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        those = [F.greatest(F.lit(1), F.count_if(F.col("n") == k)).alias(f"n{k}") for k in (1, 2, 3, 4)]
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        less = [F.least(F.lit(k - 0.1), F.greatest(F.lit(0.1), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"))) for k in (1, 2, 3)]
        discounts = level.groupBy(F.col("lang").alias("of")).agg(*those, F.count("*").alias("distinct")).select("of", F.array(*less).alias("less"), "distinct")
        context = Window.partitionBy("lang", F.substring("gram", 1, size - 1)) if size > 1 else Window.partitionBy("lang")
        known = level.join(discounts, F.col("lang").eqNullSafe(F.col("of"))).drop("of")
        known = known.withColumn("taken", F.get("less", F.least("n", F.lit(3)).cast("int") - 1))
        known = known.withColumn("total", F.sum("n").over(context)).withColumn("rest", F.sum("taken").over(context) / F.col("total"))
        if lower is None:
            known = known.withColumn("below", 1 / F.col("distinct"))
        else:
            shorter = lower.select(F.col("lang").alias("of"), F.col("gram").alias("end"), F.col("p").alias("below"))
            known = known.join(shorter, F.col("lang").eqNullSafe(F.col("of")) & (F.expr("substring(gram, 2)") == F.col("end")))
        p = (F.col("n") - F.col("taken")) / F.col("total") + F.col("rest") * F.col("below")
        elsewhere = F.when(F.col("total") == F.col("n"), F.col("below")).otherwise(F.col("rest") * F.col("below"))
        lower = known.select("lang", "gram", "n", p.alias("p"), F.when(F.col("n") == 1, elsewhere).otherwise(p).alias("elsewhere"))
        if size < order:
            lower = written(lower, "model")
    return lower.select("lang", "gram", F.log("p").alias("log_p"), F.log("elsewhere").alias("log_p_elsewhere"))


def text_measures(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts and mean log perplexity of every text; null texts have no words and no perplexity.

    The documents are dealt into blocks of about ``BLOCK`` characters.  A block asks
    for the probabilities of its own different grams, so the model stays spread over
    the cluster, and what travels is small beside the texts.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK + 1)).alias("block")
    dealt = docs.select(block, "doc_id", "lang", "text")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found = [counted_grams(texts, order).assign(lang=None if pd.isna(lang) else lang) for lang, texts in group.groupby("lang", dropna=False)["text"]]
        return pd.concat(found).assign(block=group["block"].iloc[0])[["block", "lang", "gram", "n"]]

    asked = written(dealt.where("text > ''").groupBy("block").applyInPandas(count, "block long, lang string, gram string, n long"), "grams")
    log_p = F.round("log_p_elsewhere", 2).cast("float").alias("log_p")  # few different values take little room
    model = written(smoothed(asked.groupBy("lang", "gram").agg(F.sum("n").alias("n")), order).select("lang", "gram", gram_hash(F.col("gram")).alias("hash"), log_p), "model")
    wanted = asked.select("block", F.col("lang").alias("of"), F.col("gram").alias("own"))
    answers = wanted.join(model, F.col("lang").eqNullSafe(F.col("of")) & (F.col("gram") == F.col("own"))).select("block", "lang", "hash", "log_p")
    answers = written(answers, "answers")

    def measure(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        rows = []
        models = {None if pd.isna(lang) else lang: own.sort_values("hash") for lang, own in known.groupby("lang", dropna=False)}
        arrays = {lang: (own["hash"].to_numpy(), own["log_p"].to_numpy(np.float64)) for lang, own in models.items()}
        for doc_id, lang, text in group[["doc_id", "lang", "text"]].itertuples(index=False):
            lang, text, loss = None if pd.isna(lang) else lang, text or "", None
            if text:
                hashes, log_p = arrays[lang]
                loss = -float(log_p[np.searchsorted(hashes, grams(text, order))].mean())
            words = text.encode().split()
            rows.append((doc_id, lang, len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words), loss))
        out = pd.DataFrame(rows, columns=[x.split()[0] for x in MEASURES.split(", ")])
        return out.assign(doc_id=out["doc_id"].astype("Int64"))

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(measure, MEASURES)


def judge_quality(docs: DataFrame, least_words: int = 20, repeat_percent: int = 30, width: float = 5.0, noise: float = 1.0) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``repeat_percent`` of them repeated.  The others are kept if their log
    perplexity is within ``width`` times the usual deviation (a quartile's distance
    from the median) of their language's median, or if their language has no
    band.  Short texts vary more, so the band is wider by ``noise`` over the square
    root of their characters.  Null and empty texts fail the base rules.  Every row gives one row.
    """
    measured = written(text_measures(docs), "measures")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    bands = judged.where("not base_failed").groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10000).alias("q"))
    low = F.col("q")[1] - width * (F.col("q")[1] - F.col("q")[0])
    high = F.col("q")[1] + width * (F.col("q")[2] - F.col("q")[1])
    joined = judged.join(bands.select("of", low.alias("low"), high.alias("high")), F.col("lang").eqNullSafe(F.col("of")), "left")
    slack = noise / F.sqrt(F.greatest("word_chars", F.lit(1)))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low") - slack, F.col("high") + slack), F.lit(True))
    return joined.drop("of").withColumn("kept", ~F.col("base_failed") & inside)
