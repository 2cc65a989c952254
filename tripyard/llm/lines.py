"""Removal of lines that repeat, exactly or nearly, across a corpus.

Two lines are near copies if one word was changed, added or left out. Such
lines share a variant: the line with that word deleted. Variants are joined as
hashed keys, so no pair of lines is ever compared, and the earliest line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.words import RunHashes, Words, slices, split_words
from tripyard.operators.joins import broadcast_checked

NEWLINE = 0x0A


def _lines(words: Words, least: int) -> tuple[np.ndarray, ...]:
    """Text, number in the text (from 0), first and last word of every line with at least ``least`` words."""
    breaks = np.flatnonzero(words.data == NEWLINE)
    starts = np.unique(np.concatenate([breaks + 1, words.text_start[:-1]]))
    first = np.searchsorted(words.start, starts)
    end = np.append(first[1:], len(words.start))
    kept = np.flatnonzero(end - first >= least)
    text = np.searchsorted(words.text_start, starts[kept], side="right") - 1
    number = np.searchsorted(breaks, starts[kept]) - np.searchsorted(breaks, words.text_start[text])
    return text, number, first[kept], end[kept]


def _halves(runs: RunHashes, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Keys of which two lines that are one word apart share at least one.

    The changed word lies in one half of the shorter line, so the other half is
    equal. A line can be the shorter or the longer of a pair, which gives two
    places to cut it.
    """
    out = []
    for shorter in (0, 1):
        size = end - start - shorter
        half = size // 2
        salt = (size * 2).astype(np.uint64)
        out.append(runs.whole(start, start + half) + salt)
        out.append(runs.whole(end - (size - half), end) + salt + np.uint64(1))
    return out


def _scan(texts: DataFrame, least: int, near: int, variants: bool) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                text, number, start, end = _lines(words, near if variants else least)
                runs = RunHashes(words.hash)
                line = runs.whole(start, end)
                if variants:
                    size = end - start
                    ends = np.cumsum(size)
                    at = np.arange(size.sum()) - np.repeat(ends - size - start, size)
                    keys = runs.without(np.repeat(start, size), np.repeat(end, size), at)
                else:
                    keys = np.stack(_halves(runs, start, end), 1)
                    keys, size = keys[end - start >= near].ravel(), np.where(end - start >= near, keys.shape[1], 0)
                    ends = np.cumsum(size)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(keys.view(np.int64)))
                row = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(row), part.column("version").take(row), pa.array(number.astype(np.int32)), pa.array(line.view(np.int64)), lists],
                    ["id", "version", "number", "line", "keys"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, version long, number int, line long, keys array<long>")


def _near_copies(texts: DataFrame, distinct: DataFrame, near: int) -> DataFrame:
    """Lines (line) of which an earlier line is one word apart."""
    halves = distinct.select("line", F.explode("keys").alias("key"))
    shared = halves.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key")
    likely = halves.join(shared, "key", "left_semi").select("line").distinct().join(distinct.select("line", "first"), "line").checkpoint()
    scanned = _scan(texts, near, near, variants=True).select("line", "keys")
    lines = scanned.join(broadcast_checked(likely)[0], "line").dropDuplicates(["line"])
    # A variant without its word at ``at``; the line itself comes last, where ``at`` is its size.
    variants = lines.select("line", "first", F.size("keys").alias("size"), F.posexplode(F.array_append("keys", F.col("line"))).alias("at", "key"))
    whole = F.col("at") == F.col("size")
    alike, same_place = Window.partitionBy("key"), Window.partitionBy("key", "size", "at")
    earliest = {
        "changed": F.min("first").over(same_place),  # both lines lack the word at the same place
        "shorter": F.min(F.when(whole, F.col("first"))).over(alike),  # the other line is this one without a word
        "longer": F.min(F.when(~whole, F.col("first"))).over(alike),
    }
    met = variants.repartition("key").withColumns(earliest)
    before = lambda *names: F.greatest(*[F.coalesce(F.col(name) < F.col("first"), F.lit(False)) for name in names])
    return met.where(F.when(whole, before("longer", "changed")).otherwise(before("changed", "shorter"))).select("line").distinct()


def repeated_lines(texts: DataFrame, id: str, text: str, least: int = 1, near: int = 5) -> DataFrame:
    """Numbers of the lines to remove from each text: id, version (hash of the text), removed (array, from 0).

    See ``deduplicate_lines`` for the rules. Texts without such lines are left out.
    """
    prepare(texts.sparkSession)
    rows = texts.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    lines = _scan(rows, least, near, variants=False).checkpoint()
    place = F.struct("id", "version", "number")
    distinct = lines.groupBy("line").agg(F.min(place).alias("first"), F.first("keys").alias("keys"), F.count("*").alias("n")).checkpoint()
    near_copies = _near_copies(rows, distinct.where(F.size("keys") > 0), near).withColumn("near", F.lit(True))
    judged = distinct.select("line", "first", "n").join(near_copies, "line", "left").where("n > 1 OR near")
    occurrences = lines.select("id", "version", "number", "line").join(judged, "line")
    return (
        occurrences.where(F.col("near") | (F.col("first") != place)).groupBy("id", "version").agg(F.collect_set("number").alias("removed"))
    )


def deduplicate_lines(texts: DataFrame, id: str, text: str, least: int = 1, near: int = 5) -> DataFrame:
    """Remove lines that repeat an earlier line; all columns stay, and ``removed_lines`` is added at the end.

    Lines end at line feeds; white space and the case of A-Z do not count.
    Lines of at least ``least`` words are removed if an earlier line is equal,
    and lines of at least ``near`` words also if an earlier one is one word
    apart: one changed word in a shorter line is most of what it says. Lines of fewer words, by default those without any, always stay. Earlier means a smaller id (null first) or
    a smaller line number in the same text. Other texts under the same id count
    as later in the order of their hashes; repeated rows are one text and keep
    the same lines. Null and empty texts stay as they are. A column that is
    already called ``removed_lines`` is replaced.
    """
    removed = repeated_lines(texts, id, text, least, near)
    # All given columns stay inside one struct, so that none can clash with the columns of the join.
    columns = [column for column in texts.columns if column != "removed_lines"]
    rows = texts.select(F.struct(*[F.col(f"`{column}`") for column in columns]).alias("row"), F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("version")).alias("given"))
    found = removed.select(F.struct("id", "version").alias("place"), "removed")
    joined = rows.join(found, F.col("given").eqNullSafe(F.col("place")), "left")
    kept = {column: F.col("row")[column] for column in columns}
    kept[text] = _without(kept[text], F.col("removed"))
    return joined.select(*[value.alias(column) for column, value in kept.items()], F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))


def _without(text: Column, removed: Column) -> Column:
    """A text without the lines of the given numbers."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.when(removed.isNull(), text).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
