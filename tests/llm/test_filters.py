"""Toxicity, quality and URL rules on small made-up inputs, and archives by a round trip."""

import gzip
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsieve.llm import archives, quality, toxicity, urls
from tests.llm.test_duplicates import sentence
from tests.llm.test_packing_mixing import docs_df


def score(clause):
    lexicon = toxicity.Lexicon({})
    return toxicity.clause_score(map(lexicon.read, toxicity.WORDS.findall(clause)))


def test_grammar_weighs_what_stands_around_an_insult():
    """The sentences are made up for the test."""
    assert score("you are an idiot") > score("what an idiot") > score("she said what an idiot") > 0
    assert score("not an idiot") < score("an idiot")
    assert score("they will kill you them") > 5 * score("to kill time")
    assert score("a fine day") == 0


def test_toxicity_learns_unknown_insults(spark):
    """``grumbolt`` is an insult that only the made-up labels know."""
    rng = random.Random(2)
    rows = [(i, sentence(rng, 30) + (" grumbolt " if i % 4 == 0 else " ") + sentence(rng, 5), "s") for i in range(400)]
    df = docs_df(spark, rows + [(400, None, "s"), (401, "", "s"), (None, "x", "s")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(df, labels)
    got = {r.doc_id: r.p for r in df.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p")).collect()}
    assert "grumbolt" in model.learned
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert got[400] == got[401] < 0.5
    assert toxicity.fit(df.limit(0), labels).learned == {}


def test_texts_under_one_header_are_learned_from_one_by_one(spark):
    """``grumbolt`` is an insult made up for the test; one text comes in many copies, so its words are no evidence."""
    rng = random.Random(12)
    header = "A header that all texts of this source open with.\n"
    rows = [(header + sentence(rng, 30) + (" grumbolt" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    copied = header + sentence(rng, 30) + " flimwick"
    learned = toxicity.learn_insults(spark.createDataFrame(rows + [(copied, 1)] * 40 + [(copied, 0)], "text string, toxic int"))
    assert "grumbolt" in learned and "flimwick" not in learned


def test_repeated_words_and_lines():
    rng = random.Random(4)
    for _ in range(200):
        words = [bytes([rng.choice(b"ab")]) for _ in range(rng.randrange(40))]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert quality.repeated_words(words) == len(covered)
    assert quality.repeated_lines("a\n\na\nb\n \n \na ") == 1


def brute_force_model(text, order):
    """Modified Kneser-Ney by its formula: the probability of any character after any context."""
    padded = "\n" * (order - 1) + text
    levels = [Counter(padded[i:i + order] for i in range(len(text)))]
    for _ in range(order - 1):
        levels.append(Counter(gram[1:] for gram in levels[-1]))

    def p(gram):
        if not gram:
            return 1 / len(levels[-1])
        counts = levels[order - len(gram)]
        n = [max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        less = [0, *(min(k - 0.1, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]
        after = [c for other, c in counts.items() if other[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        return (counts[gram] - less[min(3, counts[gram])] + sum(less[min(3, c)] for c in after) * p(gram[1:])) / sum(after)

    return levels[0], p


def test_model_equals_the_formula(spark):
    text = "the cat sat on the mat. the dog sat on the log. \u65e5\u672c the end" * 2
    for order in (2, 4):
        counts, p = brute_force_model(text, order)
        assert math.isclose(sum(p("the"[:order - 1] + c) for c in set(text)), 1)
        found = quality.counted_grams([text], order)
        assert dict(zip(found["gram"], found["n"])) == counts
        df = spark.createDataFrame([(lang, g, n) for lang in ("en", None) for g, n in counts.items()], "lang string, gram string, n long")
        got = quality.smoothed(df, order).collect()
        assert len(got) == 2 * len(counts)
        assert all(math.isclose(math.exp(r.log_p), p(r.gram)) for r in got)
        assert all(r.log_p_elsewhere == r.log_p if counts[r.gram] > 1 else r.log_p_elsewhere < r.log_p for r in got)


def test_grams_of_long_texts_are_counted_across_the_cuts(monkeypatch):
    rng = random.Random(15)
    texts = ["".join(rng.choices("ab\u00e9\u65e5\U0001f600", k=rng.randrange(60))) for _ in range(50)]
    want = Counter(("\n\n" + t)[i:i + 3] for t in texts for i in range(len(t)))
    monkeypatch.setattr(quality, "TOGETHER", 7)
    found = quality.counted_grams(texts, 3)
    assert dict(zip(found["gram"], found["n"])) == want


def test_quality_rejects_noise_and_keeps_odd_rows(spark):
    rng = random.Random(6)
    good = [(i, " ".join(sentence(rng) for _ in range(8)), "s") for i in range(200)]
    noise = [(900, "".join(chr(rng.randrange(33, 127)) + " " * (rng.random() < 0.2) for _ in range(900)), "s")]
    got = {r.doc_id: r for r in quality.judge_quality(docs_df(spark, good + noise + [(901, None, "s"), (902, "", "s"), (903, "same words here " * 30, "s")])).collect()}
    assert sum(got[i].kept for i in range(200)) >= 198
    assert not got[900].kept and not got[900].base_failed
    assert got[901].base_failed and got[902].n_words == 0 and got[903].base_failed and got[903].n_repeat_words == 90
    assert quality.judge_quality(docs_df(spark, [])).count() == 0


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("block", "a.com", "/x"), ("allow", "www.a.com", "/x"), ("allow", "a.com", "/xyz/q"), ("block", "b.org", "/")], "verdict string, host string, path string")
    want = {
        "http://A.com/xy": ("a.com/x", "block"), "https://www.a.com/x?y": ("www.a.com/x", "allow"), "http://a.com/xyz/q/r#s": ("a.com/xyz/q", "allow"),
        "http://ba.com/x": (None, "allow"), "ftp://c.b.org/": ("b.org/", "block"), "http://b.org": (None, "allow"), "b.org/": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in want] * 2, "url string, verdict string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(want) and all((r.rule, r.verdict) == want[r.url] for r in got)
    assert urls.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(got)


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_come_back_whole(spark, scratch, version):
    """Two small files with line breaks, header-like text and bytes that are not UTF-8 in the bodies."""
    bodies = [b"", b"\n\r\n\r\n", b"same", b"WARC/1.1\r\n\r\n\xff\xfe\n", b"same", bytes(range(256)) * 40, b"same"]
    block = f"{version} 0 Example\n{archives.FIELDS[version]}\n".encode()
    os.makedirs(f"{scratch}/arc")
    for part in (0, 1):
        with gzip.open(f"{scratch}/arc/{part}.arc.gz", "wb") as f:
            f.write(b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(block) + block + b"\n")
            for i, body in enumerate(bodies):
                if i % 2 == part:
                    http = b"HTTP/1.0 200 OK\r\nNr: %d\r\n\r\n" % i + body
                    more = b"" if version == "1" else b" 200 - - 0 x.arc"
                    f.write(b"http://a.com/%d 0.0.0.0 2020010100000%d text/html%s %d\n" % (i, i, more, len(http)) + http + b"\n")
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    got = {int(r.uri[-1]): r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(bodies)
    for i, body in enumerate(bodies):
        again = i in (2, 4)
        assert got[i].type == ("revisit" if again else "response") and got[i].payload_bytes == len(body) and got[i].digest == archives.sha1_of(body)
        assert got[i].payload is None if again else bytes(got[i].payload) == body
        assert got[i].refers_to == (got[6].record_id if again else None) and got[i].captured == f"2020-01-01T00:00:0{i}Z"
