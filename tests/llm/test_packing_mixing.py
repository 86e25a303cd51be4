"""Packing and mixing against what can be counted by hand."""

import os
import random

import numpy as np
import pytest

from logsieve.llm import mixing, packing
from logsieve.llm.jobs import tokenizer_definition

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, offset string, row string"


def docs_df(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, 0, "size", "offset", "row") for i, t, s in rows], DOCS)


@pytest.mark.parametrize("seed", range(6))
def test_runs_fill_sequences_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 97, 300])
    counts = {n: rng.randrange(1, 30) for n in rng.sample(range(1, capacity + 1), min(capacity, 40))}
    filled, placed = {}, dict.fromkeys(counts, 0)
    for run in sorted(packing.plan_runs(counts, capacity), key=lambda r: (r.length, r.first)):
        assert run.first == placed[run.length]
        last = min((r.first for r in packing.plan_runs(counts, capacity) if r.length == run.length and r.first > run.first), default=counts[run.length])
        for nth in range(last - run.first):
            filled.setdefault(run.sequence + nth // run.each, []).append((run.offset + nth % run.each * run.length, run.length))
        placed[run.length] = last
    assert placed == counts
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(3 * length > capacity for pieces in filled.values() for _, length in pieces) <= 2 * len(filled)
    least = -(-sum(n * c for n, c in counts.items()) // capacity)
    assert least <= len(filled) <= 1.3 * least + 2


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    texts = ["Hello, WORLD! don't stop... 3rd", None, "", "É è «à» x_y 　 日本語。", "word " * 50, "word " * 50, "á é, ½² <|endoftext|>"]
    df = docs_df(spark, [(i if i < 6 else None, t, "s") for i, t in enumerate(texts)])
    got = packing.pack_pieces(packing.tokenized_pieces(df, definition, capacity=20), capacity=20).collect()
    tokenizer = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        own = sorted((r for r in got if r.doc_id == (i if i < 6 else None)), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.length == 20 for r in own[:-1]) and [r.start for r in own] == list(range(0, len(ids), 20))
    spans = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (a, x, n), (b, y, _) in zip(spans, spans[1:]):
        assert y == (x + n if a == b else 0)


def test_words_have_the_tokenizers_ids_whatever_they_are_made_of():
    """Short made-up texts of letters, marks, punctuation, spaces and special tokens in any case."""
    from tokenizers import Tokenizer

    rng = random.Random(16)
    parts = ["J\u030c", "h\u0331", "T\u0308", "\u0130", ";", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "'", "'s", "É", "ß", "ẞ", "Σ", "ς", "\u0301", "\u00a0", "\u3000", "日", "½", "7", "42", "...", ",", "!", "a", "B", "The", "word", " ", " ", "\n", "\t", "\x1c", "\x85", "_", "-", "😀", "\u200d", "|"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(10_000)]
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    for text, ids in zip(texts, packing.WordEncoder(tokenizer_definition()).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_budget_is_shared_up_to_twice_the_size():
    sizes = {"a": 100, "b": 1000, "c": 0, None: 400}
    targets = mixing.share_budget(sizes, mixing.cycled_weights(list(sizes)), 1.5 * 1500)
    assert targets["a"] == 200 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(2250) and all(targets[s] <= 2 * n for s, n in sizes.items())
    assert targets["b"] == pytest.approx(2250 - 200 - 800)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    df = docs_df(spark, rows + [(None, None, "a"), (7, "", "b")])
    mix = mixing.mix_sources(df).collect()
    assert len(mix) == 3002 and sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(df.repartition(7)).collect()))
    for source in ("a", "b", "c", None):
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.size * r.times for r in own) - own[0].target) <= 60
        assert max(r.times for r in own) <= 2
    repeated = mixing.repeat_to_mix(df)
    assert repeated.columns == df.columns and repeated.count() == sum(r.times for r in mix)


def test_empty_tables(spark):
    empty = docs_df(spark, [])
    assert mixing.mix_sources(empty).count() == mixing.repeat_to_mix(empty).count() == 0
    assert packing.pack_pieces(packing.tokenized_pieces(empty, tokenizer_definition())).count() == 0
    assert os.environ["TOKENIZER_DIR"]
