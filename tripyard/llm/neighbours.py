"""Exact top-k inner-product search with vector-approximation files.

Every vector is kept twice: exactly, in a stored table, and as one-byte cells that bound its inner products.
A search scans the cells of all vectors, in blocks of bounded size, and so finds which vectors each query can still
need. Only those are read exactly: first the k with the best bounds, then all others whose bound reaches the kth score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.session import scratch_location

#: Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4_096
#: Values of a cell.
CELLS = 256


def integer_vectors(vector: Column, scale: float = 64.0) -> Column:
    """``floor(scale * x)`` of every component; null for a null vector or one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of a matrix; components that shorter vectors lack are 0."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def distinct_enough(ids: np.ndarray, content: np.ndarray, k: int) -> np.ndarray:
    """Places of the vectors that can be among the ``k`` best of any query, whatever its id, in spite of their copies.

    Of equal vectors those with smaller ids win, so one is out of reach once ``k`` copies come before it, not
    counting those of any one id, which may be the query's own.
    """
    order = np.lexsort((ids, *content.T))
    ids, content = ids[order], content[order]
    at = np.arange(len(ids))
    new = np.ones(len(ids), bool)
    new[1:] = (content[1:] != content[:-1]).any(1)
    new_id = new.copy()
    new_id[1:] |= ids[1:] != ids[:-1]
    group = np.cumsum(new)
    run = at - np.maximum.accumulate(np.where(new_id, at, 0)) + 1
    longest = np.maximum.accumulate(run + group * (len(ids) + 1)) - group * (len(ids) + 1)
    before = np.where(new, 0, np.roll(longest, 1))
    return order[at - np.maximum.accumulate(np.where(new, at, 0)) - before < k]


def within_reach(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, error: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of queries and of the vectors that can be among their ``k`` best, with the least values of the cells as vectors.

    Components may be up to ``error`` above those of ``vectors``. Gives the inner products with these, too.
    """
    for at in range(0, len(queries), 64):
        some = queries[at : at + 64]
        product = some @ vectors.T
        product[own[at : at + 64, None] == ids] = -np.inf
        least = np.full(len(some), -np.inf)
        if len(ids) > k:
            least = np.partition(product, len(ids) - k, axis=1)[:, len(ids) - k] - error * np.abs(some).sum(1)
        query, vector = np.nonzero((product >= least[:, None]) & (product > -np.inf))
        found = product[query, vector]
        if not error:  # the products are exact, so ties can be settled here
            order = np.lexsort((ids[vector], -found, query))
            query, vector, found = query[order], vector[order], found[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, vector, found = query[best], vector[best], found[best]
        yield query + at, vector, found


def top_k(vectors: DataFrame, id: str, vector: str, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    Returns query_id, rank (from 1), vec_id and score as whole numbers, ties to
    smaller ids; all other rows, if fewer than ``k``. ``vector`` is an array of
    whole numbers; inner products must stay below 2**53. Rows with a null id or vector take no part. Components that
    shorter vectors lack count as 0. A repeated id is one candidate per
    row, none of them for queries of that id, and each of its different rows is searched
    for once, with one common ranking. No rows, or no queries, give no rows.
    """
    spark = vectors.sparkSession
    prepare(spark)
    path = scratch_location(spark, "vectors")
    rows = vectors.where(F.col(vector).isNotNull() & F.col(id).isNotNull())
    rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), is_query.alias("query")
    ).write.parquet(path)
    exact = spark.read.parquet(path)
    size = exact.agg(
        F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.max(F.size("vector")).alias("width"),
        F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high"),
    ).first()
    parts, slots, width = max(1, -(-size["queries"] // QUERY_BLOCK)), max(1, -(-size["rows"] // VECTOR_BLOCK)), size["width"] or 0
    low, high = min(size["low"] or 0, 0), max(size["high"] or 0, 0)
    step = -(-(high - low + 1) // CELLS)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column("vector"), width) - low) // step).astype(np.uint8)
            ends = np.arange(len(cells) + 1, dtype=np.int32) * np.int32(width)
            packed = pa.Array.from_buffers(pa.binary(), len(cells), [None, pa.py_buffer(ends), pa.py_buffer(cells.tobytes())])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "content", "salted")), packed], ["row", "id", "content", "salted", "cells"])

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        columns = ["query_row", "row", "vec_id", "product"]
        if not len(queries) or not len(block):
            return pa.table({c: pa.array([], pa.int64()) for c in columns})
        kept = distinct_enough(block["id"].to_numpy(), np.stack([block["content"].to_numpy(), block["salted"].to_numpy()], 1), k)
        cells = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(len(block), width)[kept]
        ids = block["id"].to_numpy()[kept]
        found = within_reach(_matrix(queries["vector"], width), queries["id"].to_numpy(), low + step * cells.astype(np.float64), ids, step - 1, k)
        query, place, product = (np.concatenate(c) for c in zip(*found))
        return pa.table([queries["row"].to_numpy()[query], block["row"].to_numpy()[kept][place], ids[place], product.astype(np.int64)], columns)

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    queries = exact.where("query").groupBy("id", "vector").agg(F.min("row").alias("row"))
    asked = queries.select("row", "id", "vector", place(parts).alias("part"), spread(slots).alias("slot"))
    hashed = exact.select("row", "id", "vector", F.xxhash64("vector").alias("content"), F.xxhash64(F.lit(1), "vector").alias("salted"))
    cells = hashed.mapInArrow(approximate, "row long, id long, content long, salted long, cells binary")
    cells = cells.withColumn("slot", place(slots)).withColumn("part", spread(parts))
    found = asked.groupBy("part", "slot").cogroup(cells.groupBy("part", "slot")).applyInArrow(search, "query_row long, row long, vec_id long, product long")

    def read(pairs: DataFrame) -> DataFrame:
        """Exact scores of pairs."""
        theirs = exact.select("row", F.col("vector").alias("theirs"))
        ours = queries.select(F.col("row").alias("query_row"), F.col("id").alias("query_id"), F.col("vector").alias("ours"))
        products = F.zip_with("ours", "theirs", lambda a, b: F.coalesce(a * b, F.lit(0).cast("bigint")))
        score = F.aggregate(products, F.lit(0).cast("bigint"), lambda total, x: total + x)
        return pairs.join(theirs, "row").join(ours, "query_row").select("query_row", "query_id", "vec_id", score.alias("score"))

    by_product = Window.partitionBy("query_row").orderBy(F.desc("product"), "vec_id")
    ranked = found.withColumn("place", F.row_number().over(by_product))
    if step == 1:
        scored = read(ranked.where(F.col("place") <= k))
    else:
        ranked = ranked.checkpoint()
        scored = read(ranked.where(F.col("place") <= k)).checkpoint()
        above = F.aggregate("vector", F.lit(0).cast("bigint"), lambda total, x: total + F.greatest(x, F.lit(0))) * (step - 1)
        certain = scored.groupBy("query_row").agg(F.min("score").alias("kth")).join(queries.select(F.col("row").alias("query_row"), above.alias("above")), "query_row")
        rest = ranked.where(F.col("place") > k).join(certain, "query_row").where("product + above >= kth")
        scored = scored.unionByName(read(rest.select("query_row", "row", "vec_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
