"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.steps import store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the graph of ``left_id``-``right_id`` edges.

    ``component_id`` is the smallest id in the component, and that node itself gets no row. In each
    iteration, a node hooks onto its smallest neighbour, moves its other edges to that neighbour
    and shortcuts to its grandparent (pointer jumping). Path lengths halve, the edge count never
    grows, and adjacency lists are never collected.
    """
    edges = _orient_edges(pairs, F.col("left_id"), F.col("right_id"), F.lit(True))
    while True:
        hooks = store(
            edges.groupBy("child").agg(F.min("parent").alias("hook")), "hooks"
        ).rows
        is_hook = F.col("parent") == F.col("hook")
        rewired_edges = _orient_edges(
            edges.join(hooks, "child").join(
                hooks.toDF("parent", "grandparent"), "parent", "left"
            ),
            F.when(is_hook, F.col("child")).otherwise(F.col("hook")),
            F.coalesce("grandparent", "parent"),
            ~is_hook | F.col("grandparent").isNotNull(),
        )
        deduplicated_edges = rewired_edges.groupBy("child", "parent").agg(
            F.max("moved").alias("moved")
        )
        edges = store(deduplicated_edges, "edges").rows
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("child").alias("doc_id"), edges.parent.alias("component_id")
            )


def _orient_edges(
    df: DataFrame, left: Column, right: Column, moved: Column
) -> DataFrame:
    child = F.greatest(left, right).alias("child")
    parent = F.least(left, right).alias("parent")
    return df.filter(left != right).select(child, parent, moved.alias("moved"))
