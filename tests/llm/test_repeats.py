"""Removing repeated strings, compared with a search for every string of the length."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logsieve.llm import repeats


def by_force(texts):
    """Bytes removed, runs and bytes left of each text."""
    data = [(t or "").encode() for t in texts]
    n, seen = repeats.LENGTH, {}
    for text in data:
        for i in range(len(text) - n + 1):
            seen[text[i:i + n]] = seen.get(text[i:i + n], 0) + 1
    out = []
    for text in data:
        gone = [False] * len(text)
        for i in range(len(text) - n + 1):
            if seen[text[i:i + n]] > 1:
                gone[i:i + n] = [True] * n
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def made_up_texts(seed=3):
    """Texts made up for the test: copies, shared passages of many lengths, runs of one letter and accents."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéüñ ") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(n) for n in (20, 35, 60, 150)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(shared) + prose(rng.randint(0, 60)) for _ in range(60)]
    texts += [texts[0]] * 3 + [texts[1][7:]] + ["-" * 450, "=" * 199, "ab" * 110, None, "", None, "x" * 200, "x" * 201]
    return texts + [prose(30) + texts[2][100:320] + prose(30)]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_all_repeated_strings_go(spark, crowd):
    texts = made_up_texts()
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_id string, kept int")
    got = repeats.cut_repeats(docs, crowd)
    assert got.columns == ["doc_id", "text", "text_id", "n_bytes", "n_removed", "n_spans", "kept"]
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got.collect()}
    assert found == dict(enumerate(by_force(texts)))


def test_blocks_do_not_change_the_order():
    rng = np.random.default_rng(5)
    text = rng.integers(97, 99, (repeats.REGION, 400), np.uint8)
    text[60:280, 1::2] = text[60:280, ::2]
    text[:, 7] = text[:, 300]
    whole = np.array(repeats.repeated_starts(text))
    for start in range(repeats.BEFORE + 1):
        strings = [text[start:start + repeats.LENGTH, i].tobytes() for i in range(400)]
        assert [strings.count(x) > 1 for x in strings] == whole[start].tolist()
    assert (whole == repeats.repeated_starts(text, block=37)).all()


def test_long_text_is_read_in_slices(monkeypatch):
    text = "".join(made_up_texts()[i] or "" for i in range(60)).encode()
    places, hashes = repeats.anchors(text)
    monkeypatch.setattr(repeats, "SLICE", 1000)
    again, same = repeats.anchors(text)
    assert (places == again).all() and (hashes == same).all()


def test_empty_table(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
