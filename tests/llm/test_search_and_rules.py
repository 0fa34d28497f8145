"""Search, near duplicates, repeats, personal data and quality rules against
brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest

from orderwatch.llm import components, jaccard, personal, quality, repeats, topk


def test_top_k_equals_brute_force(spark):
    chance = random.Random(1)
    rows = [(i, [chance.randint(-9, 9) for _ in range(6)]) for i in range(300)] + [(300, None), (301, [1, None]), (302, []), (None, [1])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {}
    for r in topk.exact_top_k(df, df.where("id % 20 = 0"), 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    whole = {i: np.array(v + [0] * (6 - len(v))) for i, v in rows if i is not None and v is not None and None not in v}
    for q in range(0, 300, 20):
        scores = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        assert sorted(found[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert topk.exact_top_k(df.where("id < 3"), df.where("id = 0"), 5).count() == 2
    assert topk.exact_top_k(df.where("false"), df, 5).count() == 0


def test_repeated_blocks_are_never_broadcast(spark):
    df = spark.range(50).selectExpr("id", "array(id, 1L) AS vector")
    found = topk.exact_top_k(df, df, 3)
    assert found.count() == 150
    assert not re.search(r"BroadcastHashJoin \[[rq]#", found._jdf.queryExecution().toString())


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 100), (200, 100)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 90 for i in (95, 100, 200)}


@pytest.fixture(scope="module")
def family():
    """Texts made up for the test: copies with more and more words changed, and odd ones."""
    chance = random.Random(2)
    texts = ["", None, " \n", "One", "one ", "a b c", "A B c", "a b c d", "word " * 500]
    for size in (8, 30, 200, 900):
        base = [f"w{chance.randrange(10**6)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, size // 60, size // 40, size // 30, size // 10):
            words = list(base)
            for _ in range(changes):
                words[chance.randrange(size)] = f"x{chance.randrange(10**6)}"
            texts.append(" ".join(words))
    return list(enumerate(texts))


def test_near_duplicates_equal_brute_force(spark, family):
    sets = {}
    for i, text in family:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    df = spark.createDataFrame(family, "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in jaccard.near_duplicates(df).collect()} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard.near_duplicates(df.where("false")).count() == 0


def test_similar_sets_always_share_a_key():
    chance = np.random.default_rng(4)
    for size in [*range(1, 60), 150, 700, 3000]:
        for _ in range(20 if size < 60 else 5):
            elements = chance.integers(0, 2**64, size + size // 5 + 2, np.uint64)
            gone = chance.integers(0, size * 15 // 100 + 1)
            a, b = np.sort(elements[:size]), np.sort(elements[gone:size])
            if jaccard.similar(a, b, 85):
                assert len(np.intersect1d(jaccard.segment_keys(a)[0], jaccard.segment_keys(b)[0]))


def test_repeats_equal_brute_force(spark):
    chance = random.Random(6)
    pool = [[f"w{chance.randrange(50)}" for _ in range(n)] for n in (9, 10, 11, 40)]
    rows = [(i, " \n".join(" ".join(chance.choice(pool)) for _ in range(chance.randrange(5)))) for i in range(60)] + [(60, None)]
    seen, expected = {}, {}
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for j in range(len(words) - 9):
            if seen.setdefault(tuple(words[j:j + 10]), i) < i:
                gone.update(range(j, j + 10))
        expected[i] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.cut_repeats(df, bytes.decode, "rest", passage=10).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.rest.split()) for r in found} == expected
    assert repeats.cut_repeats(df.where("false"), bytes.decode, "rest").count() == 0


def test_rows_with_null_or_repeated_ids_are_kept_once(spark):
    first, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    texts = [(None, first), (None, other), (7, first), (7, first), (7, third), (8, f"{third} {' '.join(f'd{i}' for i in range(60))}"), (None, None)]
    df = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts], "doc_id long, text string, n_chars long")

    def rows(found):
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    assert rows(jaccard.without_near_duplicates(df)) == sorted(
        [(None, other), (7, first), (7, third), texts[5], (None, None)], key=str)
    cut = [(None, ""), (None, other), (7, first), (7, ""), (7, third), (8, texts[5][1][len(third) + 1:]), (None, None)]
    assert rows(repeats.without_repeats(df)) == sorted(cut, key=str)


def test_personal_data_spans_and_masks(spark):
    # All addresses and numbers are made up for the test.
    rows = [(1, "é😀 a@b.c_d@e.f, 1.2.3.4.5 999.1.1.1 +1 (2) 3456789(", 50), (2, None, None), (3, "", 0),
            (4, "4111 1111-1111 1111 and 4111 1111 1111 1112", 43), (5, "a@b.co " * 600, 4200), (6, "1" * 50000, 50000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r.doc_id: [(personal.KINDS[s.kind].name, s.start, s.end) for s in r.spans if s.strict] for r in personal.find_personal_data(df).collect()}
    assert found[1] == [("email", 3, 8), ("email", 8, 14), ("ip", 16, 23), ("phone", 36, 50)]
    assert found[2] == found[3] == found[6] == [] and found[4] == [("card", 0, 19)]
    assert found[5] == [("email", 7 * i, 7 * i + 6) for i in range(600)]
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(df).collect()}
    assert masked[4] == "[CARD] and 4111 1111 1111 1112" and masked[2] is None and masked[5] == "[EMAIL] " * 600
    assert personal.find_personal_data(df.where("false")).count() == 0


def test_reliable_labelers_outweigh_a_random_one():
    counts = [((0, 1, 1, c), 300) for c in (1, -1)] + [((0, -1, -1, c), 300) for c in (1, -1)] + [((0, 1, -1, 1), 3)]
    real = personal.estimate(counts)
    assert min(real[:2]) > 0.9 and max(real[2:4]) < 0.1


def test_quality_statistics_and_rules(spark):
    passage = "a b c d e f g h"
    texts = {1: f"{passage} x {passage} y", 2: None, 3: "", 4: "one\n\none\n two\none", 5: "#a é* |", 6: "w " * 40}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: tuple(r[c] for c in quality.STATISTICS) for r in quality.with_statistics(df).collect()}
    assert found == {1: (18, 18, 0, 0, 16), 2: (0,) * 5, 3: (0,) * 5, 4: (4, 12, 0, 2, 0), 5: (3, 5, 3, 0, 0), 6: (40, 40, 0, 0, 40)}
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id for r in quality.judge_documents(df, none).where("kept").collect()} == set()


def test_learned_rules_hold_on_unseen_examples():
    chance = np.random.default_rng(8)
    values = chance.random((3000, len(quality.FEATURES)))
    bad = (values[:, 1] > 0.8) | ((values[:, 3] > 0.7) & (values[:, 0] < 0.3))
    rules = quality.learn_rules(values[:2000], bad[:2000])
    found = np.any([quality._covers(rule, values[2000:]) for rule in rules], axis=0)
    assert (found == bad[2000:]).mean() > 0.95
    assert quality.learn_rules(values[:0], bad[:0]) == []
