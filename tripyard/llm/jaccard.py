"""Documents with nearly the same n-grams, by a blocked sparse matrix product.

Documents with equal n-gram sets are one class. Of the classes, only those that
can be similar meet: two sets of limited difference must agree on at least one
of slightly more parts than that difference, so classes are brought together by
the hashes of their parts. A class with too many n-grams that no other one has
can be similar to none and is left out before. Each block of classes is then multiplied as a sparse
document by n-gram matrix with its transpose, a band of n-grams at a time,
which accumulates the exact overlaps of all its pairs; pairs below the overlap
that their sizes demand are discarded. Tasks return a tree of links, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.components import connected_components
from tripyard.llm.membership import bitmap, holds
from tripyard.llm.words import mix, shingles, slices, split_words, text_bytes
from tripyard.operators.joins import broadcast_checked

#: Documents and n-grams that make a block; larger groups become pairs of blocks.
BLOCK, BLOCK_NGRAMS = 512, 1 << 20
#: Bytes of text that count as one n-gram at least, since repetitive texts have few distinct ones.
NGRAM_BYTES = 16
#: N-grams of a block that are multiplied at once.
BAND = 4096

_OTHER = np.uint64(0xA5A5A5A5A5A5A5A5)


def _sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and where each text's begin."""
    value, first = shingles(split_words(column), words)
    sets = [np.unique(value[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)


def size_bands(least: int, largest: int) -> np.ndarray:
    """Lower ends of size bands so wide that similar sets lie in one band or in two that adjoin."""
    ends = [1]
    while len(ends) < 3 or ends[-3] <= largest:
        ends.append(ends[-1] * 100 // least + 1)
    return np.array(ends, np.int64)


def part_keys(value: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set of which two sets of ``least`` percent similarity share at least one; where each set's begin.

    Sets a and b of that similarity differ in at most
    (100 - least) * (|a| + |b|) / (100 + least) n-grams. N-grams are dealt by hash into some more parts
    than the larger band allows differences, so at least that many more are equal in both. A set
    takes part in its own band and, as the smaller one, in the next. If a set has so many empty parts that all equal ones may be
    empty, so has the other, and they also share one of their smallest n-grams, as many as may be missing and one more.
    """
    size = np.diff(first)
    ends = size_bands(least, int(size.max(initial=1)))
    own = np.searchsorted(ends, size, side="right") - 1
    entry = np.repeat(np.arange(len(size)), size)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ _OTHER), dtype=np.uint64)])
    keys, owners = [], []
    sparse = np.zeros(len(size), bool)
    for band in (own, own + 1):
        differences = (100 - least) * 2 * (ends[band + 1] - 1) // (100 + least)
        spare = np.where(size > 0, differences // 10 + 3, 0)
        parts = np.where(size > 0, differences + spare, 0)
        before = np.cumsum(parts) - parts
        part = (((value >> np.uint64(32)) * parts[entry].astype(np.uint64)) >> np.uint64(32)).astype(np.int64) + before[entry]
        held = np.bincount(part, minlength=int(parts.sum()))
        end = np.cumsum(held)
        owner = np.repeat(np.arange(len(size)), parts)
        place = (np.arange(len(owner)) - before[owner]).astype(np.uint64)
        key = mix((total[end] - total[end - held]) ^ mix(place * np.uint64(1 << 16) + band[owner].astype(np.uint64)))
        sparse |= (size > 0) & (np.bincount(owner[held == 0], minlength=len(size)) >= spare)
        keys.append(key[held > 0])
        owners.append(owner[held > 0])
    for i in np.flatnonzero(sparse):
        own_values = value[first[i] : first[i + 1]]
        keys.append(mix(own_values[: len(own_values) - -(-least * len(own_values) // 100) + 1]))
        owners.append(np.full(len(keys[-1]), i))
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return key[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(size)))])


def similar_in_block(value: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Which sets of a block have at least ``least`` percent similarity, as a square matrix."""
    size = np.diff(first)
    distinct, column, shared = np.unique(value, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    # N-grams of one set alone add nothing to any overlap.
    number = np.cumsum(shared > 1) - 1
    kept = shared[column] > 1
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(size), len(size)), np.float64)
    for start in range(0, int((shared > 1).sum()), BAND):
        a, b = np.searchsorted(column, [start, start + BAND])
        band = np.zeros((len(size), BAND), np.float32)
        band[row[a:b], column[a:b] - start] = 1
        overlap += band @ band.T
    return (100 + least) * overlap >= least * (size[:, None] + size[None, :])


def _link(least: int, words: int):
    def link(block: pa.Table) -> pa.Table:
        ids, sets = [], []
        for batch in block.select(["id", "text"]).to_batches():
            for part in slices(batch, "text"):
                ids.append(part.column("id").to_numpy())
                sets.append(_sets(part.column("text"), words))
        ids, value = np.concatenate(ids), np.concatenate([own for own, _ in sets])
        first = np.append(0, np.cumsum(np.concatenate([np.diff(at) for _, at in sets])))
        linked = similar_in_block(value, first, least) & (np.diff(first) > 0)
        label = np.arange(len(ids))[np.argsort(np.argsort(ids, kind="stable"), kind="stable")]
        place = np.argsort(ids, kind="stable")
        while True:
            lower = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(1))
            if (lower == label).all():
                break
            label = lower
        other = ids[place[label]]
        return pa.table({"a": ids[other != ids], "b": other[other != ids]})

    return link


def _mostly_shared(texts: DataFrame, words: int, least: int) -> DataFrame:
    """Ids of the texts (id, text) of whose n-grams ``least`` percent may occur in others of them too.

    Similar sets share that part of each. Texts that only have a passage in common do not, and there may be
    so many of them that comparing them all would take many times their own room.
    """

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(_sets(part.column("text"), words)[0].view(np.int64))], ["key"])

    repeated = bitmap(texts.select("text").mapInArrow(ngrams, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                value, first = _sets(part.column("text"), words)
                shared = np.diff(np.append(0, np.cumsum(holds(repeated, value)))[first])
                yield pa.RecordBatch.from_arrays([part.column("id").filter(pa.array(100 * shared >= least * np.diff(first)))], ["id"])

    return texts.mapInArrow(judge, "id long").distinct()


def _meeting(found: DataFrame) -> DataFrame:
    """Each document (a) with the first one (b) that holds the same key, other than itself."""
    return found.join(found.groupBy("key").agg(F.min("id").alias("b")), "key").select(F.col("id").alias("a"), "b").where("a != b")


def _cuts(test: Column) -> Column:
    """Number of blocks that the documents of a group take which meet a condition."""
    return F.ceil(F.greatest(F.count_if(test) / BLOCK, F.sum(F.when(test, F.col("weight"))) / BLOCK_NGRAMS)).cast("int")


def _stars(meeting: DataFrame, sizes: DataFrame) -> DataFrame:
    """Blocks of documents around the first one that they meet: id, block, low, high.

    Each document is sent once; the one in the middle goes to every block of its group.
    """
    members = meeting.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("block")).checkpoint()
    cuts = members.join(sizes, "id").groupBy("block").agg(_cuts(F.lit(True)).alias("cuts"))
    cut = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    around = members.join(cuts, "block").select("id", "block", cut.alias("low"))
    middle = cuts.select(F.col("block").alias("id"), "block", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("low"))
    return around.unionByName(middle).withColumn("high", F.col("low"))


def _grid(found: DataFrame, sizes: DataFrame, least: int) -> DataFrame:
    """Blocks in which all documents that meet and have different labels come together: id, block, low, high.

    Documents that meet directly or through others, and whose sizes lie in one band or two that
    adjoin, are one group; without the bands, chains would join documents of all sizes. Most of a large one
    often have the same label; they need not meet each other and are sent once for each cut of the rest.
    """
    # Documents of one label are linked already, so groups are built from labels, of which there are far fewer.
    labels = found.select("key", F.col("label").alias("a")).distinct()
    links = labels.join(found.groupBy("key").agg(F.min("label").alias("b")), "key").where("a != b").select("a", "b").distinct()
    groups = connected_components(links).select(F.col("node").alias("label"), "component")
    band = F.floor(F.ln("n") / (1.001 * math.log(100 / least)))
    members = found.select("id", "label").distinct().join(groups, "label").join(sizes, "id").withColumn("band", F.explode(F.array(band, band + 1)))
    members = members.select("id", "label", "weight", F.xxhash64("component", "band").alias("block")).checkpoint()
    main = members.groupBy("block", "label").count().groupBy("block").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    members = members.join(main, "block").withColumn("is_main", F.col("label") == F.col("main"))
    cuts = members.groupBy("block").agg(_cuts(~F.col("is_main")).alias("rest_cuts"), _cuts(F.col("is_main")).alias("main_cuts"))
    cuts = cuts.where("rest_cuts > 0")  # others have one label only

    def hashed(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    cut = F.when(F.col("is_main"), F.col("rest_cuts") + hashed("main_cuts")).otherwise(hashed("rest_cuts"))
    last = F.when(F.col("is_main"), F.col("rest_cuts")).otherwise(F.col("rest_cuts") + F.col("main_cuts")) - 1
    return (
        members.join(cuts, "block")
        .select("id", "block", cut.alias("cut"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select("id", "block", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"))
    )


def similar_components(texts: DataFrame, id: str, text: str, words: int = 5, least: int = 80) -> DataFrame:
    """Groups of texts linked by ``least`` percent Jaccard similarity of their sets of ``words``-word n-grams.

    Returns ``id``, n_shingles (size of the set) and component_id (the smallest
    id reachable by links), one row per input row. White space and the case of A-Z
    do not count. A text of fewer words has all of them as its one n-gram; a null
    text or one without words has none and is linked with nothing. ``id`` is a
    whole number; rows that repeat one are in one group if they have words, and
    rows without an id have no component. Other columns are ignored.

    Equal sets are handled once. Nearly equal ones are first compared in blocks around one
    of them; only those that this leaves in different groups are compared in full, spread over many tasks.
    """
    prepare(texts.sparkSession)
    rows = texts.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                value, first = _sets(part.column("text"), words)
                total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ salt), dtype=np.uint64)]) for salt in (np.uint64(0), _OTHER)]
                both = [pa.array((t[first[1:]] - t[first[:-1]]).view(np.int64)) for t in total]
                weight = np.maximum(np.diff(first), np.diff(text_bytes(part.column("text"))[1]) // NGRAM_BYTES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first)), *both, pa.array(weight)], ["id", "n", "sum1", "sum2", "weight"]
                )

    def part_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                key, at = part_keys(*_sets(part.column("text"), words), least)
                owner = pa.array(np.repeat(np.arange(part.num_rows), np.diff(at)))
                yield pa.RecordBatch.from_arrays([part.column("id").take(owner), pa.array(key.view(np.int64))], ["id", "key"])

    sets = rows.mapInArrow(sums, "id long, n long, sum1 long, sum2 long, weight long").checkpoint()
    equal = ["n", "sum1", "sum2"]
    classes = sets.where("n > 0 AND id IS NOT NULL").groupBy(*equal).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.max("weight").alias("weight")
    ).checkpoint()
    copies = sets.join(classes.where("copies > 1"), equal).where("id != first").select("id").distinct().checkpoint()
    firsts = rows.where("id IS NOT NULL").join(broadcast_checked(copies)[0], "id", "left_anti")
    # Texts are read again for their keys: the keys of a corpus take more room than its texts.
    compared = _mostly_shared(firsts, words, least).checkpoint()
    keys = rows.join(broadcast_checked(compared)[0], "id", "left_semi").mapInArrow(part_hashes, "id long, key long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").checkpoint()
    found = keys.join(broadcast_checked(shared)[0], "key").checkpoint()
    sizes = classes.select(F.col("first").alias("id"), "n", "weight")

    def product(placed: DataFrame) -> DataFrame:
        """Links within blocks of documents: id, block, low, high."""
        texts = rows.join(broadcast_checked(placed.checkpoint())[0], "id")
        return texts.groupBy("block", "low", "high").applyInArrow(_link(least, words), "a long, b long").checkpoint()

    links = product(_stars(_meeting(found), sizes))
    # What is linked by now need not be compared again, only documents that meet some of another group.
    known = connected_components(links).select(F.col("node").alias("id"), "component")
    labelled = found.join(known, "id", "left").select("id", "key", F.coalesce("component", "id").alias("label")).checkpoint()
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    open_ = labelled.join(open_keys, "key").checkpoint()
    links = links.unionByName(product(_grid(open_, sizes, least)))
    components = connected_components(links).withColumnRenamed("node", "first")
    named = classes.join(components, "first", "left").select(*equal, F.coalesce("component", "first").alias("component"))
    return (
        sets.select("id", *equal)
        .join(broadcast_checked(named)[0], equal, "left")
        .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    )
