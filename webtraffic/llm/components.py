"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.session import staged


def star_edges(left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Replace the edges of a local graph by one edge from each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    tied = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[root[tied]], "b": nodes[tied]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: longs) with its component's smallest node.

    Returns ``node`` and ``component`` for nodes that have an edge to another
    node.  In each round every node points to its smallest neighbour if that is
    smaller, pointers are followed to their ends, and edges are redrawn between
    the ends.  Every node with a smaller neighbour goes each time; a star whose
    centre has the largest id loses only that at first, and all others then.  Each step is written as a table: nothing
    is recomputed after an executor is lost, and joins on a node with very many
    edges are split while they run.
    """
    edges = staged(
        edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "edges",
    )
    ends = edges.select("high").union(edges.select("low")).distinct()
    labels = staged(ends.select(F.col("high").alias("node"), F.col("high").alias("component")), "component-labels")
    while not edges.isEmpty():
        target = staged(edges.groupBy("high").agg(F.min("low").alias("to")), "pointers")
        while True:
            further = target.select(F.col("high").alias("to"), F.col("to").alias("next"))
            target = staged(
                target.join(further, "to", "left").select(
                    "high", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")
                ),
                "pointers",
            )
            moved = not target.where("moved").isEmpty()
            target = target.drop("moved")
            if not moved:
                break
        target = target.withColumnRenamed("high", "from")
        labels = staged(_follow(labels, "component", target), "component-labels")
        edges = _follow(_follow(edges, "high", target), "low", target).where("high != low")
        edges = staged(
            edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct(),
            "edges",
        )
    return labels


def _follow(rows: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Replace a node by the end of its pointer, where it has one."""
    return rows.join(target, rows[column] == target["from"], "left").withColumn(
        column, F.coalesce("to", column)
    ).drop("from", "to")
