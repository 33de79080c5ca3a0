"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lending_rates.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of a component's size.  Null ids and links
    of an id to itself are ignored.
    """
    links = saved(links.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
                  .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    state = _signature(links)
    while state[0]:
        both = links.union(links.selectExpr("root AS node", "node AS root"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(lowest, "node").where("root > node")
                 .selectExpr("root AS node", "least(low, node) AS root").distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").selectExpr("root AS node", "low AS root").where("node <> root")
        links = saved(small.union(lowest.selectExpr("node", "low AS root")).distinct())
        before, state = state, _signature(links)
        if state == before:
            break
    roots = links.select(F.col("root").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return links.selectExpr("node AS id", "root AS component_id").union(roots)


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")),
                    F.sum(F.xxhash64("root", "node") % 1_000_003)).first()
    return tuple(row)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per id that connects the same ids as all links ``a[i] - b[i]`` do."""
    ids, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = flat[:len(a)], flat[len(a):]
    root = np.arange(len(ids))
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            break
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]
