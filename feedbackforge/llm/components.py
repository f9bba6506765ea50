"""Connected components of links, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackforge.llm.tables import stored


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For numbers below `size`, the smallest number that links lead to, itself included."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for end in (label[left], label[right]):  # whole groups move at once
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Smallest node that links lead to, for every node that isn't the smallest itself.

    links has the columns node and other, two numbers that aren't null. The result has node and root.
    Every round moves the neighbours of each node to its smallest neighbour, first the larger ones and
    then the smaller, until all nodes of a component hang on its smallest. A node with very many links
    is never gathered in one place: only its smallest neighbour is joined back to them.
    """
    edges = links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("root")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("lowest"))
        larger = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("lowest"))
        smaller = larger.join(lowest, "node").where("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        edges = stored(smaller.unionByName(lowest.withColumnRenamed("lowest", "root")).distinct(), "links")
