"""Local alignment against a plain version, and benchmark passages under repeated ids."""

import numpy as np

from tripyard.llm import contamination


def plain_score(item, window):
    """Smith-Waterman score, cell by cell."""
    table = np.zeros((len(item) + 1, len(window) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(window, 1):
            step = contamination.MATCH if a == b else contamination.MISMATCH
            gap = max(table[i - 1, j], table[i, j - 1]) + contamination.GAP
            table[i, j] = max(0, table[i - 1, j - 1] + step, gap)
    return table.max()


def test_alignment_equals_plain_smith_waterman():
    random = np.random.default_rng(3)
    lengths = random.integers(1, 13, (60, 2))
    items, windows = np.zeros((60, 12), np.uint64), np.zeros((60, 20), np.uint64)
    for row, (n, m) in enumerate(lengths):
        items[row, :n] = random.integers(1, 5, n)
        windows[row, :m] = random.integers(1, 5, m)
    want = [plain_score(i[:n], w[:m]) for i, w, (n, m) in zip(items, windows, lengths)]
    assert contamination.align(items, windows).tolist() == want


def test_repeated_ids_and_long_texts(spark):
    passage = [f"p{i}" for i in range(12)]
    filler = [f"f{i}" for i in range(5000)]
    long = " ".join(filler + passage + filler)
    texts = [(1, long), (1, long), (1, " ".join(passage[:9])), (2, " ".join(passage)), (None, " ".join(passage)), (3, " ".join(filler))]
    items = [(7, " ".join(passage)), (7, " ".join(passage)), (8, " ".join(passage).upper()), (7, "unlike all others")]
    found = contamination.find_contamination(
        spark.createDataFrame(texts, "id long, text string"), "id", "text", spark.createDataFrame(items, "item long, text string"), "item", "text"
    )
    assert {tuple(r) for r in found.collect()} == {(i, k, 1.0) for i in (1, 2, None) for k in (7, 8)}
    assert found.count() == 6
