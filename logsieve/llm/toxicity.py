"""Score texts for toxicity with a weighted finite-state grammar.

A lexical transducer reads the words of a clause as letters: ``i`` insult, ``h``
threat, ``t`` target, ``n`` negation, ``r`` reported speech and ``.`` for any
other word.  Three small machines then read the letters and weigh each insult or
threat by what stands around it: a target nearby raises it, a negation lowers
it, and so does reported speech.  They are composed into one machine that reads
a clause once.  A text is scored by its matched clauses, never by lone words.

The insults are learned from labelled texts: words, and the beginnings of words,
that toxic texts hold far more often than others, beside a short built-in list.
A logistic model turns the clause scores into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.simhash import near_duplicates
from logsieve.llm.tables import written

# Labelled texts used for learning, at most; they are chosen by the hash of their id.
MAX_LABELLED = 12_000
# Learned words and beginnings kept, at most: those with the strongest evidence.
MAX_ENTRIES = 20_000
STEMS = range(5, 10)

# Words in English, French, German and Spanish that the grammar knows without labels.
LETTERS = {
    "i": "idiot idiots moron morons stupid scum loser losers worthless pathetic disgusting trash imbécile crétin connard dumm arschloch abschaum idiota estúpido imbécil basura",
    "h": "kill hurt destroy murder stab shoot tuer frapper umbringen töten schlagen matar golpear",
    "t": "you your yours he she they them him her these those people tu vous toi ils elles du dich ihr euch sie tú usted ustedes ellos ellas",
    "n": "not no never nobody don't isn't aren't ne pas jamais nicht kein keine nie nunca jamás",
    "r": "said says claimed wrote called quoted reported dit écrit sagte schrieb berichtete dijo escribió",
}
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSES = re.compile(r"[.!?;:,\n|]+")


class Machine(NamedTuple):
    """Weights by (state, letter), with the state that follows; 0 is the start."""

    arcs: dict[tuple, tuple]


def scope(opens: str, length: int, weights: dict[str, tuple[float, float]]) -> Machine:
    """A machine that weighs letters by whether ``opens`` stood among the last ``length``: (inside, outside)."""
    arcs = {}
    for state in range(length + 1):
        for letter in "ihtnr.":
            inside, outside = weights.get(letter, (1.0, 1.0))
            arcs[state, letter] = (length if letter == opens else max(0, state - 1), inside if state else outside)
    return Machine(arcs)


def compose(a: Machine, b: Machine) -> Machine:
    """Both machines read the same letters; their weights multiply."""
    arcs = {}
    for (p, letter), (p2, x) in a.arcs.items():
        for (q, other), (q2, y) in b.arcs.items():
            if letter == other:
                arcs[(p, q), letter] = ((p2, q2), x * y)
    return Machine(arcs)


TARGET = scope("t", 4, {"i": (1.5, 1.0), "h": (1.0, 0.1)})
NEGATION = scope("n", 3, {"i": (0.3, 1.0), "h": (0.2, 1.0)})
REPORTED = scope("r", 8, {"i": (0.5, 1.0), "h": (0.4, 1.0)})
GRAMMAR = reduce(compose, (TARGET, NEGATION, REPORTED))
START = ((0, 0), 0)


class Lexicon:
    """Letters and strengths of words, with the beginnings of words that count as insults."""

    def __init__(self, learned: dict[str, float]):
        self.words = {w: (letter, float(letter in "ih")) for letter, words in LETTERS.items() for w in words.split()}
        self.words |= {w: ("i", x) for w, x in learned.items() if not w.endswith("*")}
        self.stems = {w[:-1]: x for w, x in learned.items() if w.endswith("*")}
        self.seen: dict[str, tuple[str, float]] = {}

    def read(self, word: str) -> tuple[str, float]:
        found = self.seen.get(word)
        if found is None:
            found = self.words.get(word)
            if found is None:
                stem = next((self.stems[word[:n]] for n in reversed(STEMS) if n < len(word) and word[:n] in self.stems), None)
                found = (".", 0.0) if stem is None else ("i", stem)
            if len(self.seen) > 100_000:
                self.seen.clear()
            self.seen[word] = found
        return found


def clause_score(words: Iterable[tuple[str, float]]) -> float:
    """Sum of the insults and threats of a clause, weighed by the grammar."""
    state, total = START, 0.0
    for letter, strength in words:
        state, weight = GRAMMAR.arcs[state, letter]
        total += weight * strength
    return total


def features(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    """Of the matched clauses: log sum, log largest, share of words; and the log of the words."""
    low = (text or "").lower()
    words = WORDS.findall(low)
    scores = [0.0]
    if any(lexicon.read(w)[0] in "ih" for w in set(words)):
        scores += [clause_score(map(lexicon.read, WORDS.findall(clause))) for clause in CLAUSES.split(low)]
    total = sum(scores)
    return (math.log1p(total), math.log1p(max(scores)), math.sqrt(total / (len(words) + 10)), math.log1p(len(words)) / 10)


class Model(NamedTuple):
    learned: dict[str, float]
    weights: np.ndarray


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the first one is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with their strength.

    ``labelled`` has ``text`` and ``toxic``.  An entry counts once for each text,
    and needs evidence (a likelihood ratio) that chance does not give among
    millions of words.  Near copies with the same label count once.
    """
    copies = near_duplicates(labelled.select(F.xxhash64("text").alias("doc_id"), "text")).select(F.col("doc_id").alias("sum"), "component_id").distinct()
    grouped = labelled.join(copies, F.xxhash64("text") == F.col("sum")).groupBy("component_id", "toxic")
    once = written(grouped.agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text")).select("text", "toxic"), "labelled-once")
    totals = once.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    entries = F.array_union(words, F.flatten(F.transform(F.lit(list(STEMS)), lambda n: F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, F.lit(1), n), F.lit("*"))))))
    counted = once.select("toxic", F.explode(entries).alias("entry")).groupBy("entry").agg(F.sum("toxic").alias("t"), (F.count("*") - F.sum("toxic")).alias("c"))
    p, q = (F.col("t") + 0.5) / (toxic + 1), (F.col("c") + 0.5) / (clean + 1)
    all_ = (F.col("t") + F.col("c")) / (toxic + clean)
    part = lambda n, of: F.when(n > 0, n * F.log(n / (of * all_))).otherwise(0.0)
    rated = counted.where("t >= 3").select("entry", F.log(p / q).alias("ratio"), (part(F.col("t"), toxic) + part(F.col("c"), clean)).alias("evidence"))
    best = rated.where("ratio > 1.5 and evidence > 11").orderBy(F.desc("evidence"), "entry").limit(MAX_ENTRIES).collect()
    return {r["entry"]: r["ratio"] / 4 for r in best}


def fit(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> Model:
    """Learn from at most ``limit`` labelled texts; rows without a label or text are left out.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0 or 1).
    Without labels of both kinds the model knows only the built-in words.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    known = written(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")), "labelled").repartition(64)
    learned = learn_insults(known)
    rows = known.select("toxic", clause_features(F.col("text"), learned).alias("x")).collect()
    if len({r["toxic"] for r in rows}) < 2:
        return Model(learned, np.array([-3.0, 4.0, 1.0, 2.0, 0.0]))
    return Model(learned, fit_logistic(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])))


def clause_features(text: Column, learned: dict[str, float]) -> Column:
    lexicon = Lexicon(learned)

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, lexicon) for t in texts], dtype=object)

    return of(text)


def toxicity(text: Column, model: Model) -> Column:
    """Probability that a text is toxic; null and empty texts get the one that no clause gives."""
    lexicon, weights = Lexicon(model.learned), model.weights

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([features(t, lexicon) for t in texts]).reshape(-1, len(weights) - 1)
        return pd.Series(1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30))))

    return score(text)
