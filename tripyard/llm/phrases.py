"""Collocations: phrases whose words occur together far more often than apart.

Phrases are mined as Toivonen proposed. A sample names the phrases that seem frequent.
One pass over all texts then counts, exactly, those phrases and their negative
border: every phrase that is not among them though its two longest parts are. A border
phrase that turns out frequent may be part of longer phrases that were not counted,
so the border moves outward and another pass counts what is new, until nothing new is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.membership import bitmap, empty_bitmap, holds
from tripyard.llm.words import hash_spans, mix, slices, text_bytes

#: One text in this many is in the sample that proposes phrases.
SAMPLE = 4
#: Phrases that a task counts together before it hands on their counts.
TOGETHER = 1 << 19

_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP[[0x20, 0x09]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

COUNTED = "size int, first long, last long, n long"


def _join(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases by the keys of their parts without the last and without the first word."""
    return mix(first * _STEP + last)


class _Phrases:
    """Words of some texts by piece, and the keys of all phrases of any size."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("text"))
        breaks = _BREAK[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~(breaks | _GAP[self.data])
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edge = offsets[(offsets > 0) & (offsets < len(self.data))]
        both = edge[inside[edge] & inside[edge + 1]]
        begins[both] = ends[both] = True
        self.start, self.end = np.flatnonzero(begins[:-1]), np.flatnonzero(ends)
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        self.language = batch.column("language").to_numpy().view(np.uint64)[self.text]
        piece = np.searchsorted(np.flatnonzero(breaks), self.start)
        self.next = np.zeros(len(self.start), bool)  # the following word belongs to the same piece
        self.next[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.words = mix(hash_spans(self.data, self.start, self.end) ^ self.language)

    def sizes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Size, place of the first word, keys of both parts and own key of all phrases, by size.

        The parts of a word are its language and itself; size 0 has the language alone, once a word.
        """
        yield 0, np.arange(len(self.words)), self.language, np.zeros(len(self.words), np.uint64), self.language
        at, key = np.arange(len(self.words)), self.words
        yield 1, at, self.language, key, key
        for size in range(2, longest + 1):
            more = np.flatnonzero(self.next[at + size - 2])
            follows = np.searchsorted(at, at[more] + 1)
            first, last = key[more], key[follows]
            at, key = at[more], _join(first, last)
            yield size, at, first, last, key


def _count(texts: DataFrame, sizes: range, known: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Counts of phrases whose parts are both in ``known``, but for those with both parts in ``before``.

    Size 1 is all words, and size 0 the number of words of each language.
    """

    def handed_on(size: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """Counts of the phrases in ``parts``, which is emptied."""
        first, last = (np.concatenate(column) for column in zip(*parts))
        parts.clear()
        key = (first, last)[size] if size < 2 else _join(first, last)
        order = np.argsort(key, kind="stable")
        key = key[order]
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
        own, n = order[begins], np.diff(np.append(begins, len(key)))
        columns = [np.full(len(own), size, np.int32), first[own].view(np.int64), last[own].view(np.int64), n]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["size", "first", "last", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {size: [] for size in sizes}
        for batch in batches:
            for part in slices(batch, "text"):
                for size, _, first, last, _ in _Phrases(part).sizes(sizes[-1]):
                    if size not in held:
                        continue
                    if size > 1:
                        kept = holds(known, first) & holds(known, last)
                        if before is not None:
                            kept &= ~(holds(before, first) & holds(before, last))
                        first, last = first[kept], last[kept]
                    held[size].append((first, last))
                    if sum(len(one[0]) for one in held[size]) > TOGETHER:
                        yield handed_on(size, held[size])
        for size in sizes:
            if held[size]:
                yield handed_on(size, held[size])

    return texts.mapInArrow(count, COUNTED).groupBy("size", "first", "last").agg(F.sum("n").alias("n"))


def _keyed(phrases: DataFrame) -> DataFrame:
    """Counted phrases with their own ``key``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, first, last = (batch.column(name).to_numpy() for name in ("size", "first", "last"))
            own = np.where(size < 2, last.view(np.uint64), _join(first.view(np.uint64), last.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.view(np.int64))], [*batch.schema.names, "key"])

    return phrases.mapInArrow(add, f"{COUNTED}, key long")


def _mine(rows: DataFrame, least: int, longest: int) -> DataFrame:
    """All phrases of at least ``least`` occurrences with exact counts; as size 0, each language with its number of words."""
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    # Lower than the expected count, since a phrase that the sample misses may cost another pass.
    enough = max(2, round(0.6 * least / SAMPLE))
    known = empty_bitmap()
    for size in range(1, longest):
        known |= bitmap(_keyed(_count(sample, range(size, size + 1), known, None).where(F.col("n") >= enough)))
    frequent = found = _keyed(_count(rows, range(longest + 1), known, None).where((F.col("n") >= least) | (F.col("size") == 0))).checkpoint()
    while True:
        wider = known | bitmap(found.where(F.col("size").between(1, longest - 1)))
        if (wider == known).all():
            return frequent
        found = _keyed(_count(rows, range(2, longest + 1), wider, known).where(F.col("n") >= least)).checkpoint()
        frequent, known = frequent.unionByName(found), wider


def _cut(size: int, k: int) -> Column:
    """Score of a phrase cut after ``k`` words, and the counts of both parts; products may pass 64 bits."""
    n, l, r = (f"CAST({count} AS DECIMAL(15,0))" for count in ("n", f"heads[{k - 1}]", f"tails[{size - k - 1}]"))
    return F.expr(f"struct((1000000BD * {n} * {n}) div ({l} * {r}) AS score, {k} AS cut, heads[{k - 1}] AS l, tails[{size - k - 1}] AS r)")


def _scored(frequent: DataFrame, longest: int, share: int) -> DataFrame:
    """Scores of the phrases that no longer one replaces: language, key, a, l, r, score."""
    own = frequent.where("size = 1").select("key", F.col("first").alias("language"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    levels = []
    for size in range(2, longest + 1):
        # The counts of all beginnings and all ends of a phrase come from its two parts.
        heads, tails = own.select(F.col("key").alias("first"), "language", "heads"), own.select(F.col("key").alias("last"), "tails")
        met = frequent.where(F.col("size") == size).join(heads, "first").join(tails, "last")
        counts = [F.array_append(name, F.col("n")).alias(name) for name in ("heads", "tails")]
        own = met.select("key", "first", "last", "language", "n", *counts).checkpoint()
        levels.append(own)
    scored = []
    for size, own in enumerate(levels, 2):
        if size < longest:
            # If any longer phrase replaces this one, so does one that is one word longer.
            longer = levels[size - 1].select(F.explode(F.array("first", "last")).alias("key"), F.col("n").alias("longer"))
            own = own.join(longer.groupBy("key").agg(F.max("longer").alias("longer")), "key", "left")
            own = own.where(F.coalesce("longer", F.lit(0)) * 100 < F.col("n") * share)
        lowest = F.array_min(F.array(*[_cut(size, k) for k in range(1, size)]))
        scored.append(own.select("language", "key", F.col("n").alias("a"), lowest.alias("best")))
    return reduce(DataFrame.unionByName, scored).select("language", "key", "a", "best.l", "best.r", "best.score")


def _names(texts: DataFrame, wanted: np.ndarray, longest: int) -> DataFrame:
    """Language and words of the phrases in a bitmap: key, lang, phrase."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                words, found = _Phrases(part), []
                raw = memoryview(words.data)
                for size, at, _, _, key in words.sizes(longest):
                    hit = np.flatnonzero(holds(wanted, key)) if size > 1 else np.zeros(0, np.int64)
                    key, first = np.unique(key[hit], return_index=True)
                    for own, word in zip(key.view(np.int64).tolist(), at[hit[first]].tolist()):
                        if own not in seen:
                            seen.add(own)
                            spans = zip(words.start[word : word + size].tolist(), words.end[word : word + size].tolist())
                            found.append((own, words.text[word], b" ".join(bytes(raw[a:b]) for a, b in spans).lower()))
                if found:
                    own, text, phrase = zip(*found)
                    columns = [pa.array(own, pa.int64()), part.column("lang").take(pa.array(text)), pa.array(phrase, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "phrase"])

    return texts.mapInArrow(find, "key long, lang string, phrase string").groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))


def collocations(
    texts: DataFrame, text: str, lang: str, least: int = 10, longest: int = 3, top: int = 2000, share: int = 50
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: lang, rank, phrase, a, l, r, n, score.

    The letters A-Z count as lower case. Texts are cut into pieces at line ends and at ``. , ; : ! ?``, and
    pieces into words at spaces and tabs. Phrases are runs of 2 to ``longest`` words within a piece that
    occur ``a`` times, at least ``least``, overlaps included. A phrase that is cut in two scores 1,000,000 * a * a / (l * r),
    rounded down, where l and r count its parts; the lowest score of all cuts is its own, with the
    earliest cut if equal. Phrases are left out if a longer one that holds them occurs at least
    ``share`` percent as often. ``n`` counts the words of the language. Order is by score, then a, then phrase.

    A null text is empty, and a null language is ``und``. Repeated rows count each time. Other columns are
    ignored; without words there are no rows. Phrases are told apart by 64-bit hashes.
    """
    prepare(texts.sparkSession)
    named = F.coalesce(F.col(lang), F.lit("und"))
    rows = texts.where(F.col(text) != "").select(F.col(text).alias("text"), named.alias("lang"), F.xxhash64(named).alias("language"))
    frequent = _mine(rows, least, longest)
    order = [F.desc("score"), F.desc("a")]
    # All that share the last place stay until their words are known.
    near_top = F.rank().over(Window.partitionBy("language").orderBy(*order))
    leaders = _scored(frequent, longest, share).withColumn("rank", near_top).where(F.col("rank") <= top).drop("rank").checkpoint()
    words = frequent.where("size = 0").select(F.col("first").alias("language"), F.col("n"))
    listed = leaders.join(_names(rows, bitmap(leaders), longest), "key").join(words, "language")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return listed.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
