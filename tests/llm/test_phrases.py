"""Collocations against a plain count of every phrase."""

import re
import tracemalloc
from collections import Counter
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest

from tripyard.llm.phrases import _count, collocations


def plain(rows, least, longest, top, share):
    """All collocations of some (text, language) rows, counted without Spark."""
    counts, words = {}, Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count = counts.setdefault(lang or "und", Counter())
            for size in range(1, longest + 1):
                count.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        kept = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in kept.items():
            holding = (f for q, f in kept.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q))))
            if any(100 * f >= share * a for f in holding):
                continue
            score, _, l, r = min(
                (1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))
            )
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, longest, top", [(10, 3, 2000), (3, 3, 7), (4, 4, 50), (5, 2, 2000)])
def test_equals_plain_count(spark, least, longest, top):
    random = np.random.default_rng(7)
    vocabulary = ["The", "the", "of", "é", "É", "x-1", "ab", "abc", *[f"w{i}" for i in range(30)]]
    chance = 1 / np.arange(1, len(vocabulary) + 1)
    rows = []
    for i in range(400):  # made-up texts with odd breaks, some of them repeated
        words = random.choice(vocabulary, random.integers(0, 40), p=chance / chance.sum())
        text = "".join(word + random.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r", ":"]) for word in words)
        rows += [(text, ["en", "de", None][i % 3])] * (1 + 3 * (i % 7 == 0))
    rows += [(None, "en"), ("", None), ("a b " * 3000, "de"), ("... \n", "fr"), ("one word", "xx")]
    texts = spark.createDataFrame([(*row, "x", 1) for row in rows], "body string, lang string, phrase string, n int").repartition(3)
    got = collocations(texts, "body", "lang", least, longest, top).collect()
    assert sorted(map(tuple, got)) == plain(rows, least, longest, top, 50)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(empty, "text", "lang").collect() == []


def test_counting_holds_few_phrases_in_memory(spark):
    texts = MagicMock()
    _count(texts, range(4), np.full(1 << 21, 2**64 - 1, np.uint64), None)
    count = texts.mapInArrow.call_args[0][0]
    text = " ".join(f"w{i}" for i in range(10_000))
    batch = pa.RecordBatch.from_arrays([pa.array([text] * 100), pa.array(np.ones(100, np.int64))], ["text", "language"])
    tracemalloc.start()
    try:
        total = sum(sum(part.column("n").to_pylist()) for part in count([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 100 * (10_000 + 10_000 + 9_999 + 9_998)
    assert peak < 110e6
