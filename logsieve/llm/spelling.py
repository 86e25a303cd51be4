"""Group the spelling variants of the words of a corpus.

Every word gets an end mark and is written in all its rotations.  Two words that
differ in one letter have rotations that are equal but for their last letter; a
word with a letter more has, without its last letter, a whole rotation of the
other.  Words are therefore near each other exactly if rotations of theirs meet,
once the letter at the end is set aside.  Rotations are sorted by what remains, and
each group holds at most one word for each letter of the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.tables import written

# Latin letters, with the accented ones of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"
# Rotations of longer words are kept as hashes of their two parts.
LONG = 64


def words_in(docs: DataFrame, letters: int = 7) -> DataFrame:
    """All runs of at least so many letters in the whole texts, with A to Z in lower case, as ``word`` after the other columns."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))
    others = [c for c in docs.columns if c not in ("text", "word")]
    # The outer form keeps Spark from matching each text again to see whether it has runs at all.
    return docs.select(*others, F.explode_outer(runs).alias("word")).where("word IS NOT NULL").withColumn("word", F.translate("word", CAPITALS, SMALL))


def count_words(words: DataFrame, letters: int = 7, times: int = 2) -> DataFrame:
    """Words of at least so many letters that occur at least so often, as ``word, n``."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation as ``rest, letter``: whole ones with an empty letter, and those without their last letter."""
    at = words.withColumn("at", F.explode(F.expr("sequence(-length(word), length(word))")))
    # Places above 0 set the letter before them aside.
    tail = F.expr("substring(word, abs(at) + 1)")
    head = F.expr("substring(word, 1, abs(at) - int(at > 0))")
    letter = F.when(F.col("at") > 0, F.expr("substring(word, at, 1)")).otherwise("")
    long = F.length("word") > LONG
    rest = F.when(long, F.concat_ws(END, F.hex(F.xxhash64(tail)), F.hex(F.xxhash64(head)))).otherwise(F.concat(tail, F.lit(END), head))
    # A letter taken out of a run of equal ones leaves the same word at each place; the first one counts.
    first = (F.col("at") > 0) & (F.right(head, F.lit(1)) != letter)
    return at.select(rest.alias("rest"), letter.alias("letter"), first.alias("first"), F.when(long, F.col("word")).alias("word"), "n")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones, how many they are and the most frequent: ``word, n_near, form, form_n``.

    Words are near each other if one letter is put in, left out or replaced.  Of
    equally frequent words, the one with the smallest code points is named.
    """
    # Most rotations meet no other, and are gone before the groups are sorted.
    group = Window.partitionBy("rest")
    met = _rotations(words).withColumn("met", F.count("*").over(group)).where("met > 1")
    word = F.coalesce("word", F.concat(F.substring_index("rest", END, -1), "letter", F.substring_index("rest", END, 1)))
    met = met.select("rest", "first", (F.col("letter") == "").alias("whole"), F.struct((-F.col("n")).alias("less"), word.alias("word")).alias("own"))
    # Of the words with a letter set aside, the two that are most frequent: one of them is the best for each other one.
    order, every = group.orderBy("whole", "own"), (Window.unboundedPreceding, Window.unboundedFollowing)
    over = lambda found: found.over(order.rowsBetween(*every))
    scanned = met.select(
        "own", "first", "whole",
        over(F.first(F.when(~F.col("whole"), F.col("own")))).alias("best"),
        over(F.nth_value(F.when(~F.col("whole"), F.col("own")), 2)).alias("second"),
        over(F.count_if(~F.col("whole"))).alias("others"),
        # The whole rotation meets the words that have a letter more, once each.
        over(F.max(F.when(F.col("whole"), F.col("own")))).alias("shorter"),
        over(F.min(F.when(F.col("first"), F.col("own")))).alias("longer"),
        over(F.count_if("first")).alias("n_longer"),
    )
    shorter = F.when(F.col("first"), F.col("shorter"))
    other = F.when(F.col("own") == F.col("best"), F.col("second")).otherwise(F.col("best"))
    near = F.when(F.col("whole"), F.col("n_longer")).otherwise(F.col("others") - 1 + shorter.isNotNull().cast("int"))
    each = scanned.select("own.word", near.alias("near"), F.when(F.col("whole"), F.col("longer")).otherwise(F.least(other, shorter)).alias("best"))
    found = each.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to, from ``word, root`` with the first ones."""
    while True:
        step = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = written(forms.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has each word once, with its number of occurrences ``n``.  The form is
    the most frequent near word if it is at least so many times as frequent, else
    null; the root is where the forms lead to in the end, which is the word itself
    if it has none.  Rows without a word or number are left out.  The work for a word
    grows with the square of its length.
    """
    words = written(words.select("word", "n").dropna(), "words")
    near = words.join(near_words(words), "word", "left")
    own = F.col("form_n") >= times * F.col("n")
    formed = written(near.select("word", F.when(own, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(own, F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
