"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Scratch


def merge_labels(labels: DataFrame, links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Give linked nodes the same label.

    ``labels`` has node and label, ``links`` has a and b (nodes).  Every label with a smaller
    neighbour is hung below the smallest one, chains are shortened to their end, and what
    still differs goes through another round; the number of rounds is logarithmic.
    """
    one, other = (labels.select(F.col("node").alias(n), F.col("label").alias(f"label_{n}")) for n in "ab")
    big, small = F.greatest("label_a", "label_b"), F.least("label_a", "label_b")
    edges = scratch.write(links.join(one, "a").join(other, "b").select(big.alias("big"), small.alias("small")).where("big > small").distinct(), f"{name}-edges-0")
    step = 0
    while not edges.isEmpty():
        step += 1
        below = scratch.write(edges.groupBy("big").agg(F.min("small").alias("small")), f"{name}-tree-{step}-0")
        hop = 0
        while True:
            hop += 1
            above = below.select(F.col("big").alias("small"), F.col("small").alias("next"))
            longer = scratch.write(below.join(above, "small", "left").select("big", F.coalesce("next", "small").alias("small"), F.col("next").isNotNull().alias("moved")), f"{name}-tree-{step}-{hop}")
            below = longer.select("big", "small")
            if longer.where("moved").isEmpty():
                break
        moved = below.select(F.col("big").alias("label"), F.col("small").alias("to"))
        labels = scratch.write(labels.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label")), f"{name}-labels-{step}")
        ends = edges.join(moved.toDF("big", "to_a"), "big", "left").join(moved.toDF("small", "to_b"), "small", "left")
        a, b = F.coalesce("to_a", "big"), F.coalesce("to_b", "small")
        edges = scratch.write(ends.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).where("big > small").distinct(), f"{name}-edges-{step}")
    return labels
