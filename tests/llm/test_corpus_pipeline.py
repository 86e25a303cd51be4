"""The stages of the corpus pipeline on made-up documents, one run with every stage's output looked at."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_duplicates import sentence
from tests.llm.test_packing_mixing import DOCS, docs_df

CLEAN, TOXIC = range(1, 300, 2), range(0, 300, 2)
COPY, PASSAGE = (1000, 1001), (1002, 1003)
ODD = {2000: None, 2001: "", 2002: " \n\t", 2003: "word " * 20_000}


def _texts():
    """``grumbolt`` is an insult that only the made-up labels know."""
    rng = random.Random(6)
    texts = {i: sentence(rng, 30) + (" grumbolt " if i in TOXIC else " ") + sentence(rng, 5) for i in [*CLEAN, *TOXIC]}
    # Too short for the line stage, so the near-duplicate stage has to find it.
    texts |= dict.fromkeys(COPY, sentence(rng, 40))
    shared = "\n".join(sentence(rng, 20) for _ in range(4))
    texts |= {i: f"{sentence(rng, 40)}\n{shared}\n{sentence(rng, 40)}" for i in PASSAGE}
    return texts | ODD, shared


def _tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture
def run(spark, scratch, monkeypatch):
    """Runs the pipeline and returns the output of each stage."""

    def stages(docs, labels):
        _tables(spark, scratch, docs, labels)
        monkeypatch.setattr(corpus_pipeline, "run_dir", lambda *_: f"{scratch}/stages")
        last = corpus_pipeline.run(spark, scratch)
        outputs = [spark.read.parquet(f"{scratch}/stages/{i}") for i in range(len(corpus_pipeline.STAGES))]
        assert last.count() == outputs[-1].count()
        for output in outputs[:-1]:
            assert output.columns == docs.columns
        return outputs

    return stages


def test_each_stage_works_on_what_the_one_before_it_kept(spark, run):
    texts, shared = _texts()
    docs = docs_df(spark, [(i, t, "ab"[i % 3 == 0]) for i, t in texts.items()])
    clean, lines, distinct, mixed, packed = run(docs, [(i, int(i in TOXIC)) for i in [*CLEAN, *TOXIC]])

    assert {r.doc_id for r in clean.collect()} == texts.keys() - set(TOXIC)
    kept = {r.doc_id: r.text for r in lines.collect()}
    assert kept.keys() == texts.keys() - set(TOXIC)
    assert shared in kept[PASSAGE[0]] and not set(shared.split("\n")) & set(kept[PASSAGE[1]].split("\n"))
    assert all(kept[i] == texts[i] for i in CLEAN)

    ids = Counter(r.doc_id for r in distinct.collect())
    assert set(ids.values()) == {1} and set(CLEAN) <= ids.keys()
    assert len(ids.keys() & set(COPY)) == 1 and set(PASSAGE) <= ids.keys()
    assert len(ids.keys() & {2000, 2001, 2002}) == 1

    taken = Counter(r.doc_id for r in mixed.collect())
    assert taken.keys() <= ids.keys() and max(taken.values()) == 2
    pieces = packed.collect()
    assert Counter(r.doc_id for r in pieces if r.piece == 0) == taken
    for sequence in {r.sequence_id for r in pieces}:
        at = 0
        for r in sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_no_documents(spark, run):
    assert [d.count() for d in run(spark.createDataFrame([], DOCS), [])] == [0] * 5
