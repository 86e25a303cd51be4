"""De-duplication by fingerprints, lines and passages against brute force on small texts."""

import random

import numpy as np

from logsieve.llm import editprints, lines, simhash, spans
from logsieve.llm.components import connected_components
from tests.llm.test_packing_mixing import docs_df

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def sentence(rng, n=12):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n)).capitalize() + "."


def groups(rows):
    found = {}
    for node, root in rows:
        found.setdefault(root, {root}).add(node)
    return {frozenset(g) for g in found.values() if len(g) > 1}


def linked(prints):
    """Components of all pairs within four bits."""
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                root[top(a)] = top(b)
    return groups((p, top(p)) for p in prints)


def test_near_links_join_all_that_are_four_bits_apart(spark):
    rng, prints = random.Random(3), {0, -1, -2}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            x = centre
            for bit in rng.sample(range(64), rng.randrange(7)):
                x ^= 1 << bit
            prints.add(x - (x >> 63 << 64))
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for crowd in (simhash.CROWD, 3):
        assert groups(connected_components(simhash.near_links(df, crowd)).collect()) == linked(sorted(prints))


def test_components_of_long_chains(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (5, 5), (7, 6), (None, 3)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert groups(got) == {frozenset(range(41)), frozenset({100, 101, 102})}


def test_near_duplicates_handle_odd_rows(spark):
    rng = random.Random(5)
    text = " ".join(sentence(rng) for _ in range(40))
    df = docs_df(spark, [(4, text, "s"), (9, text.upper(), None), (9, text, "s"), (1, None, "s"), (2, " \n", "s"), (None, "", "s"), (3, sentence(rng), "s")])
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == [(-1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (9, 4), (9, 4)]
    kept = simhash.one_of_each(df.union(df))
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_later_runs_of_lines_go(spark):
    rng = random.Random(7)
    shared, own = [sentence(rng) for _ in range(9)], [[sentence(rng) for _ in range(5)] for _ in range(4)]
    texts = {
        1: own[0] + shared, 2: own[1][:2] + shared + own[1][2:], 3: [shared[0], *own[2], shared[4], shared[5]],
        4: shared[2:6] + [""] + own[3], 5: own[0] + shared,
    }
    want = {1: texts[1], 2: own[1], 3: texts[3], 4: ["", *own[3]], 5: []}
    df = docs_df(spark, [(i, "\n".join(t), "s") for i, t in texts.items()] + [(6, None, "s"), (7, "", "s"), (None, "x\n\n\ny\n", "s")])
    out = lines.drop_repeated_runs(df)
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == df.columns
    assert got == {i: "\n".join(t) for i, t in want.items()} | {6: None, 7: "", None: "x\n\n\ny\n"}
    assert lines.drop_repeated_runs(df.limit(0)).count() == 0


def test_no_repeated_run_of_lines_is_missed(spark):
    """Few different lines, so that pairs of lines have several surroundings."""
    rng = random.Random(8)
    texts = [[rng.choice("abcdefgh") for _ in range(rng.randrange(1, 14))] for _ in range(60)]
    for least in (3, 4):
        seen, want = set(), []
        for text in texts:
            gone = set()
            for i in range(len(text) - least + 1):
                run = tuple(text[i:i + least])
                gone |= set(range(i, i + least)) if run in seen else set()
                seen.add(run)
            want.append("\n".join(x for i, x in enumerate(text) if i not in gone))
        df = docs_df(spark, [(i, "\n".join(t), "s") for i, t in enumerate(texts)])
        # Equal rows are one document, and these ids differ, so every text counts.
        assert [r.text for r in lines.drop_repeated_runs(df, least).orderBy("doc_id").collect()] == want


def test_long_passages_on_one_or_two_lines_go(spark):
    rng = random.Random(10)
    long, half, rest, short = sentence(rng, 60), sentence(rng, 30), sentence(rng, 30), sentence(rng, 20)
    own = [sentence(rng) for _ in range(4)]
    texts = [f"{long}\n{own[0]}\n{half}\n\n{rest}\n{short}", long, f"{own[1]}\n {long}\n{own[2]}", f"{half}\n{rest}", f"{half}\n{own[3]}\n{short}"]
    got = [r.text for r in lines.drop_repeated_runs(docs_df(spark, [(i, t, "s") for i, t in enumerate(texts)])).orderBy("doc_id").collect()]
    assert got == [texts[0], "", f"{own[1]}\n{own[2]}", "", texts[4]]


def test_later_passages_go(spark):
    rng = random.Random(9)
    passage = " ".join(sentence(rng) for _ in range(5))
    texts = [" ".join(sentence(rng) for _ in range(4)) for _ in range(3)]
    rows = [(1, f"{texts[0]} {passage}", "s"), (2, f"{texts[1]} and so {passage} {texts[2]}", "s"), (3, None, "s"), (4, "", "s"), (None, passage, "s")]
    got = {r.doc_id: r for r in spans.drop_repeated_spans(docs_df(spark, rows)).collect()}
    assert got[1].text == rows[0][1] and got[1].first_ids == []
    assert got[2].text == f"{texts[1]} and so  {texts[2]}" and got[2].first_ids == [1] and got[2].removed_chars == len(passage)
    assert got[3].text is None and got[4].text == "" and got[None].text == ""


def test_passages_without_marks_go_wherever_they_stand(spark):
    rng = random.Random(13)
    plain = lambda n: sentence(rng, n).lower().rstrip(".")
    shared = [plain(50) for _ in range(30)]
    rows = [(i, f"{plain(15 + i % 7)} {p} {plain(20)}", "s") for i, p in enumerate(shared + shared)]
    got = {r.doc_id: r for r in spans.drop_repeated_spans(docs_df(spark, rows)).collect()}
    assert all(got[i].text == rows[i][1] and got[30 + i].first_ids == [i] for i in range(30))
    assert all(len(rows[30 + i][1].split()) - len(got[30 + i].text.split()) in range(20, 51) for i in range(30))


def test_edit_fingerprints_stay_near_after_edits(spark):
    rng = random.Random(11)
    texts = [" ".join(sentence(rng) for _ in range(rng.randrange(1, 60))) for _ in range(200)]
    edited = [t[:len(t) // 2] + "an edit" + t[len(t) // 2 + 9:] for t in texts]
    a, b = editprints.fingerprints(texts), editprints.fingerprints(edited)
    near, far = editprints.likeness(a, b), editprints.likeness(a, np.roll(a, 1, axis=0))
    assert np.mean(near > far.max()) > 0.9 and abs(far.mean() - 0.5) < 0.05
    assert (editprints.fingerprints(texts[::-1])[::-1] == a).all() and not editprints.fingerprints([""]).any()
    df = docs_df(spark, [(i, t, "s") for i, t in enumerate(texts + texts[:20] + edited[:100])] + [(None, None, "s")])
    got = {r.doc_id: r.component_id for r in editprints.near_copies(df).collect()}
    assert all(got[200 + i] == got[i] for i in range(20))
    wanted = [i for i in range(100) if near[i] >= 0.8]
    assert np.mean([got[220 + i] == got[i] for i in wanted]) >= 0.9
    assert all(got[i] == i for i in range(200))


def test_near_copies_are_found_at_the_threshold(spark, monkeypatch):
    """Made-up fingerprints stand for the texts: pairs with 51 of 256 bits changed, which is just within 0.8."""
    rng, rows = random.Random(14), []
    for i in range(200):
        a = rng.getrandbits(256)
        b = a ^ sum(1 << bit for bit in rng.sample(range(256), 51))
        rows += [(i, f"{a:064x}", "s"), (1000 + i, f"{b:064x}", "s")]
    monkeypatch.setattr(editprints, "fingerprint", lambda text: text)
    df = docs_df(spark, rows)
    got = {r.doc_id: r.component_id for r in editprints.near_copies(df).collect()}
    assert sum(got[1000 + i] == i for i in range(200)) >= 180 and all(got[i] == i for i in range(200))
    crowded = groups(connected_components(editprints.near_links(df.select(df.text.alias("fingerprint")), crowd=2)).collect())
    assert len(crowded) >= 180 and all(len(g) == 2 for g in crowded)


def test_comparisons_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    """Made-up fingerprints of one large group: most are too far from each other for a link, 100 have a near copy."""
    def counted(a, b, plain=editprints.likeness, compared=spark.sparkContext.accumulator(0)):
        compared.add(len(a))
        return plain(a, b)

    monkeypatch.setattr(editprints, "likeness", counted)
    compared, rng, counts = counted.__defaults__[1], random.Random(15), []
    changed = lambda x, n: x ^ sum(1 << bit for bit in rng.sample(range(256), n))
    for size in (1000, 4000):
        centre, before = rng.getrandbits(256), compared.value
        group = [changed(centre, 35) for _ in range(size)]
        near = [(f"{x:064x}", f"{changed(x, 25):064x}") for x in group[:100]]
        df = spark.createDataFrame([(f"{x:064x}",) for x in group] + [(b,) for _, b in near], "fingerprint string")
        root = dict(connected_components(editprints.near_links(df, least=0.9)).collect())
        assert sum(root.get(a, a) == root.get(b, b) for a, b in near) >= 90
        counts.append(compared.value - before)
    assert counts[1] < 8 * counts[0], counts
