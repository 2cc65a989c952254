"""Similar documents against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from tests.llm.texts import lower_words
from tripyard.llm import components, jaccard
from tripyard.llm.components import connected_components


def grams(text, n):
    words = lower_words(text)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())


def expected(rows, n, least):
    sets = {i: grams(t, n) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def near_copies(random_, base, count, edits):
    for _ in range(count):
        words = base.split()
        for _ in range(random_.randint(0, edits)):
            at = random_.randrange(len(words))
            words[at : at + random_.randint(0, 1)] = [f"w{random_.randrange(10**6)}"]
        yield " ".join(words)


@pytest.mark.parametrize(("words", "least"), [(3, 90), (5, 80), (2, 50)])
def test_groups_equal_brute_force(spark, monkeypatch, words, least):
    monkeypatch.setattr(jaccard, "BLOCK", 16)  # so that groups are cut into several blocks
    random_ = random.Random(words)
    texts = [None, "", "  \n", "one", "One ", "a b", "a b c", "A b\tc", "a a a a a a a a"]
    for size in (8, 12, 20, 60, 200):
        base = " ".join(f"v{random_.randrange(300)}" for _ in range(size))
        texts += list(near_copies(random_, base, 45, max(1, size // 15)))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    random_.shuffle(rows)
    data = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.similar_components(data, "doc_id", "text", words=words, least=least).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, words, least)


def test_odd_rows(spark):
    rows = [(1, "x y z", "k"), (1, "x y z", "k"), (None, "x y z", None), (2, None, "k")]
    data = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = sorted(map(tuple, jaccard.similar_components(data, "doc_id", "text").collect()), key=str)
    assert found == sorted([(1, 1, 1), (1, 1, 1), (None, 1, None), (2, 0, 2)], key=str)
    assert jaccard.similar_components(data.limit(0), "doc_id", "text").count() == 0


def test_block_product_equals_set_overlap():
    random_ = np.random.default_rng(1)
    sets = [np.unique(random_.integers(0, 40, n).astype(np.uint64)) for n in (1, 30, 60, 90, 200, 200)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    got = jaccard.similar_in_block(np.concatenate(sets), first, 70)
    want = [[100 * len({*a} & {*b}) >= 70 * len({*a} | {*b}) for b in sets] for a in sets]
    assert got.tolist() == want


@pytest.mark.parametrize("one_task", [0, 1000])
def test_components_of_a_long_chain(spark, monkeypatch, one_task):
    monkeypatch.setattr(components, "ONE_TASK", one_task)
    chain = [(i, i + 1) for i in range(5, 60)] + [(100, 101), (101, 100)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 5 for i in range(5, 61)}, 100: 100, 101: 100}


def test_texts_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    random_ = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"w{random_.randrange(10**9)}" for _ in range(90)) for _ in range(60)]
    rows = [*enumerate(texts), (60, texts[7] + " end")]
    compared = []
    link = jaccard._grid, jaccard._stars

    def seen(placing):
        def place(*args):
            compared.append(placing(*args).checkpoint())
            return compared[-1]

        return place

    monkeypatch.setattr(jaccard, "_grid", seen(link[0]))
    monkeypatch.setattr(jaccard, "_stars", seen(link[1]))
    found = jaccard.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(60)} | {60: 7}
    assert {r.id for placed in compared for r in placed.collect()} == {7, 60}
