"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare

#: Links that one task joins; of a larger graph, every round of the search is spread over many tasks.
ONE_TASK = 1_000_000


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of a task."""
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if not links:
        return
    a, b = (np.concatenate(side) for side in zip(*links))
    node, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    label = np.arange(len(node))
    while True:
        lower = label.copy()
        low = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(lower, label[side], low)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[label])], ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: node, component.

    ``links`` has whole-number columns a and b; direction and repeats do not matter. Up to ``ONE_TASK`` distinct
    links are joined in one task. For more, each round takes over the smallest label of all neighbours, then the label of that
    label, so long chains take few rounds. Labels stay in the checkpoint folder, and the joins
    of all rounds are merge joins: a broadcast would pass every round's labels through the driver.
    """
    prepare(links.sparkSession)
    pair = [F.least("a", "b").cast("long").alias("a"), F.greatest("a", "b").cast("long").alias("b")]
    one_way = links.select(*pair).distinct().checkpoint()
    if one_way.count() <= ONE_TASK:
        return one_way.coalesce(1).mapInArrow(_join, "node long, component long").checkpoint()
    both = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        told = both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(told.hint("merge"), "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = nearer.join(further.hint("merge"), "component").select("node", F.least("component", "further").alias("component"), "old").checkpoint()
        labels = new.drop("old")
        if new.where("component != old").isEmpty():
            return labels
