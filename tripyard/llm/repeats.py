"""Removal of byte strings that occur earlier in a corpus, from merged Burrows-Wheeler transforms.

Sorting every suffix of a corpus would take one order over all of it. Here each string of the
asked length is brought to others that may equal it by its smallest hashed part, a key that equal
strings have in common. Neighbouring strings with one key travel together as a fragment, and
of equal fragments only the earliest goes on. Fragments under one key that differ are put into shards.
Each shard has its own Burrows-Wheeler transform; the transforms are merged by refining their
interleave one symbol at a time, which also tells how far neighbours agree. After as many steps as the
length, the intervals that still agree are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.membership import bitmap, holds
from tripyard.llm.words import RunHashes, mix, slices, text_bytes
from tripyard.operators.joins import broadcast_checked

#: Bytes whose hashes are worked on at once; small enough for a processor's cache.
BLOCK = 1 << 16
#: Fragments that are merged in one group, and in one shard of it.
GROUP, SHARD = 4096, 1024
#: Documents with removed strings that are sent to all workers at most.
SENT = 500_000

_BYTES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def fragments(data: np.ndarray, text_start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings of ``length`` bytes with one key: start of the first and the last, key, hash of their bytes.

    Last comes whether the key stands for more than one place among them, so that some may be equal.
    No string crosses from one text into the next.
    """
    part, found = length // 2, []
    for begin in range(0, len(data) - length + 1, BLOCK):
        block = data[begin : begin + BLOCK + length - 1]
        runs = RunHashes(_BYTES[block])
        at = np.arange(len(block) - part + 1)
        hashes = runs.whole(at, at + part)
        key = _smallest(hashes, length - part + 1)
        edge = text_start[np.searchsorted(text_start, begin, side="right") : np.searchsorted(text_start, begin + len(block))] - begin
        crossing = np.zeros(len(key) + 1, np.int64)
        np.add.at(crossing, np.maximum(edge - length + 1, 0), 1)
        np.add.at(crossing, np.minimum(edge, len(key)), -1)
        crosses = np.cumsum(crossing[:-1]) > 0
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (crosses[1:] != crosses[:-1])))
        last = np.append(first[1:], len(key)) - 1
        first, last = first[~crosses[first]], last[~crosses[first]]
        stands = np.flatnonzero(hashes[: len(key)] == key)
        twice = np.searchsorted(stands, last) > np.searchsorted(stands, first)
        # The smallest hashes are small numbers; mixed, they fill bitmaps evenly.
        found.append((first + begin, last + begin, mix(key[first]), runs.whole(first, last + length), twice))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, bool))
    return tuple(np.concatenate(column) for column in zip(*found))


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of some strings, the row of each symbol, and where each string's symbols begin.

    Symbols are bytes plus one, each string ends with 0, and equal suffixes keep the order of their strings.
    """
    size = np.array([len(string) + 1 for string in strings])
    start = np.cumsum(size) - size
    end = np.repeat(start + size - 1, size)
    symbol = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)  # UTF-8 text has no byte 255
    at = np.arange(len(symbol))
    rank = symbol.astype(np.int64)
    depth = 1
    while True:
        both = rank * (len(symbol) + 256) + rank[np.minimum(at + depth, end)]
        row = np.argsort(both, kind="stable")
        ordered = both[row]
        rank[row] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        depth *= 2
        if depth >= size.max():
            break
    place = np.empty_like(row)
    place[row] = at
    before = np.where(row > 0, symbol[row - 1], np.uint8(0))
    return before, place, start


def merge(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms by refining their interleave: order of the asked rows, and the interval that each one is in.

    Each shard is a transform and the rows to follow. A step takes every row to the one that has its
    symbol in front, and sorts by that symbol what was sorted by all later ones. Rows in one interval agree in ``depth`` symbols.
    """
    before = np.concatenate([shard[0] for shard in shards])
    sizes = np.array([len(shard[0]) for shard in shards])
    offset = np.cumsum(sizes) - sizes
    towards = np.empty(len(before), np.int32)
    for shard, (symbols, _) in zip(offset, shards):
        towards[shard + np.argsort(symbols, kind="stable")] = np.arange(shard, shard + len(symbols))
    row = np.concatenate([asked + shard for shard, (_, asked) in zip(offset, shards)]).astype(np.int32)
    order = np.arange(len(row), dtype=np.int32)
    interval = np.zeros(len(row), np.int32)
    for _ in range(depth):
        symbol = before[row]
        sort = np.argsort(symbol, kind="stable")
        symbol, interval = symbol[sort], interval[sort]
        row, order = towards[row[sort]], order[sort]
        interval = np.cumsum(np.append(False, (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])), dtype=np.int32)
    return order, interval


def _later(length: int) -> Callable[[pa.Table], pa.Table]:
    """Strings of a group of fragments that occur earlier in it: id, doc, start, end.

    Strings of fragments whose key is spread over groups may occur earlier in another one. Those without an
    earlier one here are listed too, each with a hash of its bytes as ``string``.
    """

    def find(group: pa.Table) -> pa.Table:
        content, start = group["content"].to_pylist(), group["start"].to_numpy()
        owners = [(id is not None, id, doc) for id, doc in zip(group["id"].to_pylist(), group["doc"].to_pylist())]
        number = {owner: i for i, owner in enumerate(sorted(set(owners)))}
        shards = []
        strings = np.array([len(one) - length + 1 for one in content])
        for at in range(0, len(content), SHARD):
            before, place, begin = transform(content[at : at + SHARD])
            own = strings[at : at + SHARD]
            # Each string is followed from the symbol after its last to its first.
            ends = np.arange(own.sum()) + np.repeat(begin + length - (np.cumsum(own) - own), own)
            shards.append((before, place[ends]))
        order, interval = merge(shards, length)
        fragment = np.repeat(np.arange(len(content)), strings)
        offset = np.arange(len(fragment)) - np.repeat(np.cumsum(strings) - strings, strings)
        place = (np.array([number[owner] for owner in owners])[fragment] << 40) + start[fragment] + offset
        first = np.minimum.reduceat(place[order], np.flatnonzero(np.append(True, interval[1:] != interval[:-1])))
        later = np.empty(len(order), bool)
        later[order] = place[order] > first[interval]

        changes = np.append(True, (later[1:] != later[:-1]) | (fragment[1:] != fragment[:-1]))
        begins = np.flatnonzero(changes)
        ends = np.append(begins[1:], len(later)) - 1
        begins, ends = begins[later[begins]], ends[later[begins]]
        own, low, high = fragment[begins], offset[begins], offset[ends]
        hashes = np.zeros(len(own), np.int64)
        open_ = np.flatnonzero(~later & group["spread"].to_numpy(zero_copy_only=False)[fragment])
        if len(open_):
            data = np.frombuffer(b"".join(content), np.uint8)
            at = offset[open_] + (np.cumsum(strings + length - 1) - strings - length + 1)[fragment[open_]]
            own, low, high = (np.concatenate([a, b[open_]]) for a, b in ((own, fragment), (low, offset), (high, offset)))
            hashes = np.concatenate([hashes, RunHashes(_BYTES[data]).whole(at, at + length).view(np.int64)])
        known = np.arange(len(own)) < len(begins)
        return pa.table(
            {
                "id": group["id"].take(pa.array(own)),
                "doc": group["doc"].take(pa.array(own)),
                "start": start[own] + low,
                "end": start[own] + high + length,
                "string": pa.array(hashes, mask=known),
            }
        )

    return find


def _placed(fragments: DataFrame) -> DataFrame:
    """Keys of the places where fragments begin, for a bitmap."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = _place(batch.column("doc").to_numpy(), batch.column("start").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])

    return fragments.select("place.doc", "place.start").mapInArrow(add, "key long")


def _place(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(doc.view(np.uint64) + start.view(np.uint64) * _STEP)


def repeated_strings(rows: DataFrame, length: int) -> DataFrame:
    """Bytes of ``rows`` (id, text, doc) that strings with an earlier occurrence cover: doc, start, end; they may overlap."""
    kind = rows.schema["id"].dataType.simpleString()

    def scanned(wanted: np.ndarray | None) -> Callable[[pa.RecordBatch], Iterator[tuple]]:
        """Fragments of a batch, if given only those with keys in a bitmap, with the text they are in and their start there."""

        def scan(batch: pa.RecordBatch) -> Iterator[tuple]:
            for part in slices(batch, "text"):
                data, text_start = text_bytes(part.column("text"))
                found = fragments(data, text_start, length)
                if wanted is not None:
                    kept = holds(wanted, found[2])
                    found = tuple(column[kept] for column in found)
                first, last, key, own, twice = found
                text = np.searchsorted(text_start, first, side="right") - 1
                yield part, data, text, first, last, key.view(np.int64), own.view(np.int64), twice, first - text_start[text]

        return scan

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, _, key, _, twice, _ in scanned(None)(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([key, key[twice]]))], ["key"])

    shared = bitmap(rows.select("text").mapInArrow(keys, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    scan_shared = scanned(shared)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, text, _, _, key, own, twice, start in scan_shared(batch):
                text = pa.array(text)
                columns = [pa.array(key), pa.array(own), pa.array(1 + twice), part.column("id").take(text), part.column("doc").take(text), pa.array(start)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "fragment", "stands", "id", "doc", "start"])

    found = rows.mapInArrow(places, f"key long, fragment long, stands long, id {kind}, doc long, start long")
    earliest_place = F.min(F.struct("id", "doc", "start")).alias("place")
    distinct = found.groupBy("key", "fragment").agg(earliest_place, F.max("stands").alias("stands")).checkpoint()
    per_key = distinct.groupBy("key").agg(F.sum("stands").alias("n")).where("n > 1").checkpoint()
    earliest, differing = bitmap(_placed(distinct)), bitmap(_placed(distinct.join(per_key, "key")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "fragment", "id", "doc", "start", "end", "content"]
        for batch in batches:
            for part, data, text, first, last, key, own, _, start in scan_shared(batch):
                doc, raw, end = part.column("doc").to_numpy()[text], memoryview(data), start + last - first + length
                place = _place(doc, start)
                kept = holds(earliest, place)
                merged = kept & holds(differing, place)
                # What is surely no first occurrence is removed as it is; neighbours make one row.
                gone = np.flatnonzero(~kept)
                joins = (text[gone][1:] == text[gone][:-1]) & (start[gone][1:] <= end[gone][:-1])
                begins = np.flatnonzero(np.append(True, ~joins)) if len(gone) else gone
                ends = np.append(begins[1:], len(gone)) - 1 if len(gone) else gone
                rest = np.flatnonzero(kept)
                at = np.concatenate([gone[begins], rest])
                content = [None] * len(begins) + [bytes(raw[a : b + length]) if m else None for a, b, m in zip(first[rest].tolist(), last[rest].tolist(), merged[rest].tolist())]
                decided = np.arange(len(at)) < len(begins)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key[at], mask=decided),
                        pa.array(own[at]),
                        part.column("id").take(pa.array(text[at])),
                        pa.array(doc[at]),
                        pa.array(start[at]),
                        pa.array(np.concatenate([end[gone[ends]], end[rest]])),
                        pa.array(content, pa.binary()),
                    ],
                    names,
                )

    judged = rows.mapInArrow(judge, f"key long, fragment long, id {kind}, doc long, start long, end long, content binary").checkpoint()
    span = ["doc", "start", "end"]
    place = F.struct("id", "doc", "start")
    # A bitmap may take a later copy for the earliest one.
    again = judged.where("key IS NOT NULL").select("key", "fragment", "id", *span)
    again = again.withColumn("first", F.min(place).over(Window.partitionBy("key", "fragment"))).where(F.col("first") < place)

    # A key with more fragments than a group holds is spread over several groups.
    spread = per_key.where(F.col("n") > GROUP).select("key", F.ceil(F.col("n") / GROUP).cast("int").alias("groups"))
    groups = -(-(per_key.agg(F.sum("n")).first()[0] or 1) // GROUP)
    cut = F.pmod(F.xxhash64("doc", "start"), F.coalesce("groups", F.lit(1)))
    content = judged.where("content IS NOT NULL").join(broadcast_checked(spread)[0], "key", "left")
    content = content.select(F.pmod(F.xxhash64("key", cut), F.lit(groups)).alias("group"), "id", "doc", "start", "content", F.col("groups").isNotNull().alias("spread"))
    merged = content.groupBy("group").applyInArrow(_later(length), f"id {kind}, doc long, start long, end long, string long").checkpoint()
    open_ = merged.where("string IS NOT NULL").withColumn("first", F.min(place).over(Window.partitionBy("string"))).where(F.col("first") < place)
    return judged.where("key IS NULL").select(*span).unionByName(again.select(*span)).unionByName(merged.where("string IS NULL").select(*span)).unionByName(open_.select(*span))


def remove_repeats(texts: DataFrame, id: str, text: str, length: int = 100) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts earlier: ``id``, n_bytes, removed, kept.

    Texts count as UTF-8 bytes, and strings never cross from one text into the next. Earlier means a smaller id (null first),
    or the same text and a smaller start; strings may overlap. What repeats is judged on the texts as they
    are given. ``removed`` lists the removed runs of bytes, start and end, in order, and ``kept`` holds the
    other bytes, which need not be valid UTF-8 where a character was cut.

    A null text is empty. Other texts under the same id count as later in the order of their hashes; repeated rows are
    one text and lose the same bytes. Other columns are ignored. Keys and equal fragments are told by 64-bit hashes.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    prepare(texts.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = texts.select(F.col(id).alias("id"), whole.alias("text"), F.xxhash64(F.col(id), whole).alias("doc"))
    spans = repeated_strings(rows.where(F.octet_length("text") >= length), length)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint()
    joined = rows.join(broadcast_checked(spans, SENT)[0], "doc", "left").select("id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, text_start = text_bytes(part.column("text"))
                raw, kept, removed = memoryview(data), [], []
                for begin, end, found in zip(text_start[:-1].tolist(), text_start[1:].tolist(), part.column("spans").to_pylist()):
                    runs, pieces, at = [], [], 0
                    for start, stop in sorted((span["start"], span["end"]) for span in found or ()):
                        if runs and start <= runs[-1]["end"]:
                            runs[-1]["end"] = max(runs[-1]["end"], stop)
                        else:
                            runs.append({"start": start, "end": stop})
                    for run in runs:
                        pieces.append(raw[begin + at : begin + run["start"]])
                        at = run["end"]
                    kept.append(b"".join([*pieces, raw[begin + at : end]]))
                    removed.append(runs)
                spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                columns = [part.column("id"), pa.array(np.diff(text_start)), pa.array(removed, spans_type), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    done = joined.mapInArrow(cut, f"id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return done.withColumnRenamed("id", id)
