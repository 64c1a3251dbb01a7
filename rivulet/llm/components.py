"""Connected components of a graph given as a table of links.

Links are replaced by stars in alternating steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): first every node passes the smallest node
it knows to its larger neighbours, then to its smaller ones. Every step is a
grouping and a join, so no component has to fit into one task. Each step's table
is written to the shared folder, which also lets Spark split the join on a node
with very many neighbours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rivulet.llm.staging import written


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1, the smallest one that the links (a, b) lead to.

    Tasks use it to pass on one link a node instead of all that they found.
    """
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, root[a], low)
        np.minimum.at(lower, root[b], low)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _smallest_known(links: DataFrame) -> tuple[DataFrame, int]:
    """The smallest neighbour in column b of every node in column a, written, and their number."""
    state = Observation()
    known = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))
    return written(known.observe(state, F.count(F.lit(1)).alias("n")), "smallest"), state.get["n"]


def _written_links(links: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct links, written, with their number and a checksum taken on the way."""
    state = Observation()
    counts = F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("checksum")
    return written(links.distinct().observe(state, *counts), "links"), state.get


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node with a link to another one.

    ``links`` has two columns of the same ordered type; direction, repeats and
    links of a node to itself make no difference, and null ends are ignored.
    ``component_id`` is the smallest node of the component.
    """
    a, b = links.columns
    links, state = _written_links(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .where(f"a > b AND `{a}` IS NOT NULL AND `{b}` IS NOT NULL"))
    while state["n"]:
        both = links.union(links.select("b", "a"))
        known, _ = _smallest_known(both)
        larger = (both.join(known, F.col("a") == F.col("node")).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "smallest").alias("b")))
        before = state
        links, state = _written_links(larger)
        known, nodes = _smallest_known(links)
        if nodes < state["n"]:  # else every node knows one smaller neighbour only, and has nothing to pass on
            smaller = links.join(known, F.col("a") == F.col("node")).where("b > smallest").select("b", "smallest")
            links, state = _written_links(known.select("node", "smallest").union(smaller).toDF("a", "b"))
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())
