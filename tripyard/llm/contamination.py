"""Benchmark passages in training texts, found by rare seeds and local alignment.

Word triples of the benchmark items are counted over the whole corpus. Those
that are no common phrases are seeds: texts and items that share one are joined
on it, and the item is aligned with the words around the seed by the
Smith-Waterman method, so copies with changed, added or missing words still
score high. Items and texts stay in Spark tables throughout; workers get only a
bitmap of the seeds, which has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.membership import bitmap, holds
from tripyard.llm.words import hash_runs, shingles, slices, split_words
from tripyard.operators.joins import BROADCAST_ROW_LIMIT, broadcast_bounded

SEED_WORDS = 3
#: Times the upper quartile of its item's triples from which a triple is a common phrase.
COMMON = 10
#: Cells of the alignment tables that are worked on together.
CELLS = 1 << 20
MATCH, MISMATCH, GAP = 2, -1, -1


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item its id, a hash of all its words, the hashes of its words and those of its triples."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            seeds, first = shingles(words, SEED_WORDS)
            item = hash_runs(words.hash, words.first[:-1], words.first[1:]).view(np.int64)
            columns = [part.column("id"), pa.array(item), _lists(words.hash, words.first), _lists(seeds, first)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item", "words", "seeds"])


def _frequencies(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How often the corpus holds each triple of a bitmap: ``seed``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                value, _ = shingles(split_words(part.column("text")), SEED_WORDS)
                seed, n = np.unique(value[holds(wanted, value)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(n)], ["seed", "n"])

    return texts.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))


def _rare(seeds: DataFrame, frequencies: DataFrame) -> DataFrame:
    """The seeds of each item that the corpus holds, without common phrases.

    Copies of an item raise the counts of all triples that they keep, so a triple is a
    common phrase only if it is far more frequent than the item's upper quartile.
    """
    counted = seeds.join(frequencies, "seed")
    ordered = counted.groupBy("item").agg(F.sort_array(F.collect_list("n")).alias("n"))
    usual = ordered.select("item", F.expr("n[cast(size(n) * 3 div 4 as int)]").alias("usual"))
    return counted.join(usual, "item").where(F.col("n") <= COMMON * F.col("usual")).drop("n", "usual")


def _seeded_texts(texts: DataFrame, kind: str, wanted: np.ndarray) -> DataFrame:
    """Texts that hold a triple of a bitmap: the hashes of their words, and these triples with their places."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                value, first = shingles(words, SEED_WORDS)
                hit = np.flatnonzero(holds(wanted, value))
                text = np.searchsorted(first, hit, side="right") - 1
                own = np.unique(text)
                if not len(own):
                    continue
                size = words.count[own]
                ends = np.concatenate([[0], np.cumsum(size)])
                every = np.repeat(words.first[own] - ends[:-1], size) + np.arange(ends[-1])
                edges = np.append(np.searchsorted(text, own), len(text))
                key = hash_runs(words.hash, words.first[own], words.first[own + 1]).view(np.int64)
                columns = [part.column("id").take(pa.array(own)), pa.array(key), _lists(words.hash[every], ends)]
                columns += [_lists(value[hit], edges), _lists(hit - first[text], edges)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "words", "seeds", "places"])

    return texts.mapInArrow(scan, f"id {kind}, key long, words array<long>, seeds array<long>, places array<long>")


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of each row of ``items`` with the same row of ``windows``; 0 marks no word."""
    score = np.zeros((len(items), windows.shape[1] + 1), np.float32)
    best = np.zeros(len(items), np.float32)
    drift = -GAP * np.arange(windows.shape[1] + 1, dtype=np.float32)
    for word in items.T:
        same = (windows == word[:, None]) & (word != 0)[:, None]
        step = np.maximum(score + GAP, 0)
        np.maximum(step[:, 1:], score[:, :-1] + np.where(same, np.float32(MATCH), np.float32(MISMATCH)), out=step[:, 1:])
        # Gaps in the item: the best score further left, less one gap for each word between.
        score = np.maximum.accumulate(step + drift, axis=1) - drift
        score[word == 0] = 0
        np.maximum(best, score.max(1), out=best)
    return best


def _padded(rows: np.ndarray, size: np.ndarray, first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Lists of word hashes as rows of equal length, filled up with 0."""
    place = np.arange(size[rows].max(initial=1))
    at = np.minimum(first[rows][:, None] + place, max(len(values) - 1, 0))
    return np.where(place < size[rows][:, None], values[at], np.uint64(0))


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the words of each row's item with those of its window."""
    for batch in batches:
        sides = []
        for name in ("item_words", "window"):
            column = batch.column(name)
            size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sides.append((size, np.cumsum(size) - size, column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)))
        (length, *item), (width, *window) = sides
        similarity = np.zeros(batch.num_rows)
        order = np.argsort(length, kind="stable")
        at = 0
        while at < len(order):
            widest = int(length[order[min(at + 4096, len(order)) - 1]])
            some = order[at : at + max(1, min(4096, CELLS // (3 * widest)))]
            similarity[some] = align(_padded(some, length, *item), _padded(some, width, *window)) / (MATCH * length[some])
            at += len(some)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(similarity)], ["id", "item", "similarity"])


def find_contamination(
    texts: DataFrame, id: str, text: str, items: DataFrame, item_id: str, item_text: str, least: float = 0.5
) -> DataFrame:
    """Pairs of a text and a benchmark item that it holds: ``id``, ``item_id``, similarity.

    Similarity is the best local alignment of the item's words with the text's,
    as a share of the score of a full copy; pairs of at least ``least`` are
    returned. White space and the case of A-Z do not count. Null texts are
    empty. Items of fewer than three words, null ones included, are no passages
    and take no part, nor do items without an id. Repeated ids, of texts or items,
    give one pair with the highest similarity. Other columns are ignored; without
    texts or items there are no pairs.
    """
    prepare(texts.sparkSession)
    kind = texts.schema[id].dataType.simpleString()
    rows = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).dropna()
    known = asked.mapInArrow(_item_words, "id long, item long, words array<long>, seeds array<long>")
    known = known.where(F.size("words") >= SEED_WORDS).checkpoint()
    distinct = known.groupBy("item").agg(F.min_by("words", "id").alias("words"), F.min_by("seeds", "id").alias("seeds"))
    length = F.size("words").alias("length")
    seeds = distinct.select("item", length, F.posexplode("seeds").alias("at", "seed"))
    rare = _rare(seeds, _frequencies(rows, bitmap(seeds, "seed"))).checkpoint()
    found = _seeded_texts(rows, kind, bitmap(rare, "seed")).checkpoint()

    # Windows of twice the item's length and a half, by the place where the item would begin.
    hits = found.select("id", "key", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("id", "key", "hit.*")
    hits = hits.withColumnRenamed("seeds", "seed").join(broadcast_bounded(rare, rare.count(), BROADCAST_ROW_LIMIT), "seed")
    block = F.expr("(places - at + length) div length").alias("block")
    windows = hits.select("id", "key", "item", "length", block).distinct()
    begin = F.expr("(block - 1) * length - length div 4")
    end = F.least(begin + F.expr("length * 5 div 2 + 1"), F.size("words"))
    begin = F.greatest(begin, F.lit(0))
    same = F.col("t.id").eqNullSafe(F.col("w.id")) & (F.col("t.key") == F.col("w.key"))
    window = F.slice("words", (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int")).alias("window")
    cut = windows.alias("w").join(found.select("id", "key", "words").alias("t"), same).select("w.id", "item", window)
    item_words = distinct.select("item", F.col("words").alias("item_words"))
    aligned = cut.join(item_words, "item").mapInArrow(_similarities, f"id {kind}, item long, similarity double")
    best = aligned.where(F.col("similarity") >= least).groupBy("id", "item").agg(F.max("similarity").alias("similarity"))
    named = best.join(known.select("item", F.col("id").alias("item_id")).distinct(), "item")
    pairs = named.groupBy("id", "item_id").agg(F.max("similarity").alias("similarity"))
    return pairs.select(F.col("id").alias(id), F.col("item_id").alias(item_id), "similarity")
