"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from neuraltable.operators.skew import join_group_table
from neuraltable.sources.scratch import Stage


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``input_edges`` has two id columns. Roots get no output row. Each iteration redirects a node's
    edge from its smallest neighbour to that neighbour's smallest neighbour (pointer jumping), and
    reassigns its other edges to that neighbour. Path lengths halve, so the number of iterations is
    logarithmic in component size, and adjacency lists are never materialised.
    """
    edges = stage(
        _canonicalize_edges(
            input_edges, *map(col, input_edges.columns), moved=lit(True)
        )
    )
    while not edges.where("moved").isEmpty():
        min_neighbours = stage(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        joined = join_group_table(edges, min_neighbours, "node", "root", 32)
        joined = join_group_table(
            joined, min_neighbours.toDF("root", "beyond"), "root", "node", 32, "left"
        )
        is_reassigned = col("root") != col("lowest")
        src = when(is_reassigned, col("lowest")).otherwise(col("node"))
        moved = is_reassigned | col("beyond").isNotNull()
        edges = stage(
            _canonicalize_edges(joined, src, coalesce("beyond", "root"), moved)
        )
    return edges.drop("moved")


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id to the smaller, and deduplicate."""
    return (
        edges.where(src != dst)
        .select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            moved.alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
