"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task joins by itself before tasks compare what they found.
LINKS_AT_ONCE = 1 << 18


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links ``a``, ``b``, in order, and the smallest node that they connect it with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    found = np.arange(len(nodes))
    while True:
        low = np.minimum(found[x], found[y])
        ahead = found.copy()
        np.minimum.at(ahead, found[x], low)
        np.minimum.at(ahead, found[y], low)
        while (further := ahead[ahead]).tobytes() != ahead.tobytes():
            ahead = further
        if (ahead == found).all():
            return nodes, nodes[found]
        found = ahead


def join_links(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    """``node`` and ``component`` within each ``at_once`` links or a few more."""

    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = (np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in range(2))
        return pa.record_batch([pa.array(x) for x in smallest_linked(*ends)], names=["node", "component"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= at_once:
            yield joined(held)
            held, size = [], 0
    if size:
        yield joined(held)


def connected_components(edges: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, from links ``a``, ``b`` of integers.

    Tasks first join ``at_once`` links each, so that paths get short.  A graph of
    no more links is done then.

    Otherwise every node takes the smallest component among its neighbours each
    turn, hands it on to its former component, and then skips ahead to the
    component of that component.  The number of turns grows with the logarithm of
    the longest path.  Only one number a turn reaches the Spark driver.
    """
    links = edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
    tasks = -(-links.count() // at_once)
    joined = (
        links.coalesce(max(1, tasks))
        .mapInArrow(lambda batches: join_links(batches, at_once), "node long, component long")
        .checkpoint()
    )
    if tasks <= 1:
        return joined

    both = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    both = both.union(both.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("component")
    ).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, labels["node"] == near["a"]).select(
            "node", "component", F.least("component", "near").alias("next")
        )
        offers = moved.select("node", "next").union(moved.select("component", "next"))
        hooked = offers.groupBy("node").agg(F.min("next").alias("component"))
        ahead = hooked.select(F.col("node").alias("component"), F.col("component").alias("further"))
        found = (
            hooked.join(ahead, "component", "left")
            .select("node", F.least("component", "further").alias("component"))
            .checkpoint()
        )
        old, new = (df.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0] for df in (labels, found))
        labels = found
        if old == new:
            return labels
