"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.sizes import settled

LINKS_PER_TASK = 500_000


def connected_components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """id and component, the smallest id that it is connected to, for all ids in links: a, b.

    Up to `links_per_task` links are followed within one task. More are followed in passes over all of them, each of which takes
    the smallest label among a node's neighbours, then that node's own label, which
    at least doubles the reach along a chain of labels. State is written to the checkpoint folder.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).distinct().checkpoint()
    if links.count() <= links_per_task:
        return links.coalesce(1).mapInArrow(_followed, "id long, component long").checkpoint()
    both = settled(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = settled(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        heard = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("heard")))
        nearer = (labels.join(heard, F.col("id") == F.col("a"))
                  .select("id", "component", F.least("component", "heard").alias("next")))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = settled(nearer.join(jump, "next").select("id", F.least("next", "further").alias("next"), "component"))
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.filter("next < component").isEmpty():
            return labels


def _followed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    ends = np.concatenate([np.concatenate(side) for side in zip(*parts)])
    ids, ends = np.unique(ends, return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, before[end], least)
            np.minimum.at(label, end, least)
        label = label[label]
        if (label == before).all():
            break
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label])], names=["id", "component"])
