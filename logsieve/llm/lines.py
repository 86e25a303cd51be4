"""Remove runs of lines that the corpus has had before.

A run counts if it has ``min_lines`` lines or ``min_words`` words.  Runs of one or
two lines that have the words are hashed and compared as they are.  For the
others, the lines of a document are hashed, and so is every pair of neighbouring
lines.  Of each window of neighbouring pairs the smallest hash is selected.  Wherever
the same run of at least ``min_lines`` lines stands, a window lies within it and
selects the same pair, so no such run is missed although only a part of the
positions is compared.

Selected pairs that stand more than once are taken together with their
neighbours, in every way that makes ``min_lines`` lines, and each such run is
joined with its first position in the corpus.  The match is extended both ways
over the neighbouring lines, as far as the next selected pair can be; longer runs
are covered by the matches of several pairs.  The lines of the later run are
deleted.  Every run has one partner at most, so the work follows the number of
lines however often a passage is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.tables import word_count, written

SPACE = " \t\n\r\x0b\x0c"


def _key(docs: DataFrame) -> list[Column]:
    """What tells documents apart: id and text.  Equal rows are one document."""
    return [F.col("doc_id").cast("string").alias("id"), F.xxhash64("text").alias("sum")]


def _place(at: str) -> Column:
    """Orders the places of the corpus: by ``doc_id``, null last, then within the document."""
    return F.struct(F.col("id").isNull().alias("last"), F.col("id").cast("decimal(38,0)").alias("nr"), "id", "sum", at)


def _solid_lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that are not blank, without white space at their ends, and their numbers."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(F.btrim(line, F.lit(SPACE)).alias("line"), i.alias("at")))
    return docs.where("text is not null").select(*_key(docs), F.filter(lines, lambda x: x["line"] != "").alias("solid"))


def selected_pairs(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """The selected pairs of lines of each document, with the lines around them.

    ``min_lines`` is at least 3.  Blank lines are passed over, and white space at
    the ends of a line does not matter.
    """
    width = min_lines - 1  # pairs in a window
    solid = _solid_lines(docs).where(F.size("solid") >= min_lines)
    hashed = solid.select("id", "sum", F.transform("solid", lambda x: F.xxhash64(x["line"])).alias("lines"), F.transform("solid", lambda x: x["at"]).alias("at"))
    pairs = hashed.withColumn("pairs", F.transform(F.sequence(F.lit(1), F.size("lines") - 1), lambda i: F.struct(F.xxhash64(F.element_at("lines", i), F.element_at("lines", i + 1)).alias("pair"), i.alias("first"))))
    minima = F.transform(F.sequence(F.lit(1), F.size("pairs") - (width - 1)), lambda i: F.array_min(F.slice("pairs", i, width)))
    chosen = pairs.select("id", "sum", "lines", "at", F.explode(F.array_distinct(minima)).alias("of")).select("id", "sum", "lines", "at", "of.*")
    start = F.greatest(F.lit(1), F.col("first") - width)
    return chosen.select(
        "pair", "id", "sum", "first",
        F.reverse(F.slice("lines", start, F.col("first") - start)).alias("before"),
        F.slice("lines", F.col("first") + 2, width).alias("after"),
        F.slice("at", start, 2 * width + 2).alias("at"), (F.col("first") - start).alias("back"),
    )


def _equal_from_start(a: str, b: str) -> Column:
    """How many elements two arrays share before they differ."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.when(F.array_position(same, F.lit(False)) > 0, F.array_position(same, F.lit(False)) - 1).otherwise(F.size(same)).cast("int")


def _runs_around(min_lines: int) -> Column:
    """Hashes of all runs of ``min_lines`` lines that hold the pair."""
    def run(back: int) -> Column:
        on = min_lines - 2 - back
        there = (F.size("before") >= back) & (F.size("after") >= on)
        return F.when(there, F.xxhash64(F.lit(back), "pair", F.slice("before", 1, back), F.slice("after", 1, on)))

    return F.array_compact(F.array(*[run(back) for back in range(min_lines - 1)]))


def repeated_long_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Ranges of one or two lines with at least ``min_words`` words that stood earlier, as ``repeated_runs`` gives them."""
    counted = _solid_lines(docs).select("id", "sum", F.transform("solid", lambda x: F.struct(F.xxhash64(x["line"]).alias("line"), word_count(x["line"]).alias("words"), x["at"].alias("at"))).alias("lines"))

    def runs_from(x: Column, i: Column) -> Column:
        after = F.get("lines", i + 1)  # null after the last line, and so are the words of both
        one = F.struct(x["line"].alias("run"), x["words"].alias("words"), x["at"].alias("start"), (x["at"] + 1).alias("stop"))
        two = F.struct(F.xxhash64(x["line"], after["line"]).alias("run"), (x["words"] + after["words"]).alias("words"), x["at"].alias("start"), (after["at"] + 1).alias("stop"))
        return F.array(one, two)

    found = counted.select("id", "sum", F.explode(F.filter(F.flatten(F.transform("lines", runs_from)), lambda x: x["words"] >= min_words)).alias("of"))
    runs = written(found.select("id", "sum", "of.run", "of.start", "of.stop"), "long-lines")
    # Spark splits a crowded run only where no grouping is part of the join.
    first = written(runs.groupBy("run").agg(F.count("*").alias("n"), F.min(_place("start")).alias("origin")).where("n > 1").select("run", "origin"), "first-long-lines")
    return runs.join(first, "run").where(_place("start") != F.col("origin")).select("id", "sum", "start", "stop", F.col("origin.id").alias("first_id"))


def repeated_runs(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """Line ranges ``[start, stop)`` that stood earlier in the corpus, as ``id, sum, start, stop, first_id``.

    Earlier means a smaller ``doc_id``, null last, or an earlier line of the same document.
    """
    found = selected_pairs(docs, min_lines)
    # Counting needs the pairs alone; the lines around them matter for those that repeat.
    repeated = found.groupBy(F.col("pair").alias("again")).count().where("count > 1").select("again")
    shared = written(found.join(repeated, F.col("pair") == F.col("again"), "left_semi"), "repeated-pairs")
    runs = shared.withColumn("run", F.explode(_runs_around(min_lines)))
    place = _place("first")
    earliest = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct(place.alias("place"), "before", "after")).alias("of")).where("n > 1")
    # Written first, for the same reason as the places of long lines.
    earliest = written(earliest.select("run", F.col("of.place").alias("origin"), F.col("of.before").alias("was_before"), F.col("of.after").alias("was_after")), "first-runs")
    later = runs.join(earliest, "run").where(place != F.col("origin"))
    grown = later.withColumn("left", _equal_from_start("before", "was_before")).withColumn("right", _equal_from_start("after", "was_after"))
    many = grown.where(F.col("left") + F.col("right") + 2 >= min_lines).select(
        "id", "sum",
        F.element_at("at", F.col("back") - F.col("left") + 1).alias("start"),
        (F.element_at("at", F.col("back") + F.col("right") + 2) + 1).alias("stop"),
        F.col("origin.id").alias("first_id"),
    )
    return many.union(repeated_long_lines(docs, min_words))


def drop_repeated_runs(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """The documents without the lines of later repeated runs; all columns and rows stay.

    A document that only repeats others keeps its row with an empty text.  Null
    and empty texts stay as they are.  Equal rows are one document, so they do
    not count as repeats of each other.
    """
    runs = repeated_runs(docs, min_lines, min_words)
    upto = F.coalesce(F.max("stop").over(Window.partitionBy("id", "sum").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    gaps = runs.select("id", "sum", "start", "stop").distinct().withColumn("from", upto)
    kept = gaps.groupBy("id", "sum").agg(
        F.sort_array(F.collect_list(F.when(F.col("start") > F.col("from"), F.struct("from", "start")))).alias("kept"), F.max("stop").alias("end"))
    lines = F.split("row.text", "\n")
    rest = F.when(F.size(lines) > F.col("end"), F.array(F.struct(F.col("end").alias("from"), F.size(lines).alias("start")))).otherwise(F.expr("array()"))
    parts = F.transform(F.concat("kept", rest), lambda x: F.array_join(F.slice(lines, x["from"] + 1, x["start"] - x["from"]), "\n"))
    whole = docs.select(F.struct("*").alias("row"), *_key(docs))
    joined = whole.join(kept.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of")) & (whole["sum"] == kept["sum"]), "left")
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join(parts, "\n"))
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])
