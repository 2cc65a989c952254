"""Removal of repeated byte strings against a plain version that looks up every string."""

import numpy as np
import pytest

from tripyard.llm import repeats
from tripyard.llm.repeats import fragments, merge, remove_repeats, transform


def plain(rows, length):
    """Removed runs and kept bytes of every (id, text), looking each string up in a dictionary."""
    texts = sorted({(id, (text or "").encode()) for id, text in rows})
    first = {}
    for id, data in texts:
        for at in range(len(data) - length + 1):
            first.setdefault(data[at : at + length], (id, at))
    out = {}
    for id, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] != (id, at):
                gone[at : at + length] = True
        edges = np.flatnonzero(np.diff(np.append(False, gone).astype(int)))
        out[id] = (len(data), [tuple(run) for run in edges.reshape(-1, 2).tolist()], bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]))
    return out


def made_up_texts():
    """Texts with shared passages in different surroundings, copies, periodic text and odd characters, made up for the test."""
    random = np.random.default_rng(3)
    letters = list("abcdefgh é€\n")
    passages = ["".join(random.choice(letters, size)) for size in (12, 20, 30, 45, 60, 200)]
    rows = []
    for i in range(150):
        parts = [passages[random.integers(len(passages))] if random.random() < 0.4 else "".join(random.choice(letters, random.integers(0, 40))) for _ in range(random.integers(0, 8))]
        rows.append((i * 3 - 100, "".join(parts)))
    rows += [(1000 + i, passages[5]) for i in range(5)] + [(2000, None), (2001, ""), (2002, "a" * 90_000), (2003, "ab" * 500 + "a" * 300), (2004, "€" * 100)]
    return rows + rows[10:14]


@pytest.mark.parametrize("length, group", [(20, 4096), (33, 7), (2, 4096)])
def test_equals_plain_version(spark, monkeypatch, length, group):
    # Small groups spread frequent keys over several of them.
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "SHARD", 5)
    rows = made_up_texts()
    if length == 2:
        rows = [(id, text and text[:300]) for id, text in rows]
    texts = spark.createDataFrame([(*row, "x", 1) for row in rows], "key long, body string, doc string, start int").repartition(5)
    got = remove_repeats(texts, "key", "body", length).collect()
    want = plain(rows, length)
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_bytes, [tuple(run) for run in row.removed], bytes(row.kept)) == want[row.key], row.key


def test_keys_spread_evenly_over_bitmaps():
    data = np.random.default_rng(8).integers(97, 123, 200_000).astype(np.uint8)
    share = np.histogram(fragments(data, np.array([0, len(data)]), 100)[2] >> np.uint64(61), 8, (0, 8))[0]
    assert share.min() > 0.9 * share.mean()


def test_later_copies_survive_a_full_bitmap(spark, monkeypatch):
    monkeypatch.setattr(repeats, "holds", lambda bits, keys: np.ones(len(keys), bool))
    rows = made_up_texts()[:60] + [(5000, "x" * 50), (5001, "x" * 50)]
    got = remove_repeats(spark.createDataFrame(rows, "id long, text string"), "id", "text", 20).collect()
    want = plain(rows, 20)
    assert all((row.n_bytes, [tuple(run) for run in row.removed], bytes(row.kept)) == want[row.id] for row in got)


def test_merged_transforms_equal_sorted_strings():
    strings = [b"banana", b"bandana", b"ananas", b"nab", b"banana"]
    depth, shards, asked = 3, [], []
    for part in (strings[:2], strings[2:]):
        before, place, start = transform(part)
        shards.append((before, np.concatenate([place[at + depth : at + len(one) + 1] for at, one in zip(start, part)])))
        asked += [one[i : i + depth] for one in part for i in range(len(one) - depth + 1)]
    order, interval = merge(shards, depth)
    assert [asked[i] for i in order] == sorted(asked)
    distinct = sorted(set(asked))
    assert [distinct[i] for i in interval] == sorted(asked)


def test_repeated_ids_and_no_texts(spark):
    long = "0123456789" * 3
    texts = spark.createDataFrame([(1, long + "a"), (1, long + "b"), (None, long), (None, None)], "id long, text string")
    got = remove_repeats(texts, "id", "text", 30).collect()
    assert sorted((row.n_bytes, bytes(row.kept)) for row in got) == [(0, b""), (30, long.encode()), (31, b"a"), (31, b"b")]
    assert remove_repeats(texts.limit(0), "id", "text").collect() == []
