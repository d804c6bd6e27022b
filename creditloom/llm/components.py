"""Connected components, computed distributed over an edge DataFrame or locally on an adjacency matrix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from creditloom.operators.tables import disable_broadcast
from creditloom.runtime import checkpoint, stage_as_parquet

# Up to this many edges, the minimum-neighbour table is broadcast instead of shuffled.
BROADCAST_LINKS = 100_000
LINKS_PER_TASK = 100_000


def _with_min_neighbour(edges: DataFrame, end: str, n_edges: int) -> DataFrame:
    """Add ``least``: the minimum neighbour of the vertex in column ``end``, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("vertex")).agg(
        F.min("low").alias("least")
    )
    min_neighbours = (
        broadcast(min_neighbours)
        if n_edges <= BROADCAST_LINKS
        else disable_broadcast(min_neighbours)
    )
    # Inverting the join keys gives the aggregate its own shuffle, which AQE needs to split skewed partitions.
    return edges.join(
        min_neighbours, bitwise_not(end) == bitwise_not("vertex"), "left"
    ).drop("vertex")


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(vertex, root)`` for each endpoint of the edges ``(a, b)``; the root is the smallest reachable vertex.

    Alternates large-star and small-star steps until convergence (Kiveris et al., 2014). Neither step adds
    edges, and a vertex's neighbours are only ever aggregated, so high-degree vertices are safe.
    """
    oriented_edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"),
        least("a", "b").alias("low"),
        lit(True).alias("moved"),
    )
    edges = checkpoint(oriented_edges)
    while True:
        n_edges, has_changed = edges.agg(count("*"), bool_or("moved")).first()
        edges = edges.drop("moved").coalesce(1 + n_edges // LINKS_PER_TASK)
        if not has_changed:
            endpoints = edges.select(
                explode(array("high", "low")).alias("vertex"), col("low").alias("root")
            )
            return endpoints.distinct()
        large_star_edges = _with_min_neighbour(edges, "low", n_edges).select(
            "high",
            coalesce("least", "low").alias("low"),
            col("least").isNotNull().alias("moved"),
        )
        is_min_neighbour = col("low") == col("least")
        small_star_edges = _with_min_neighbour(
            large_star_edges, "high", n_edges
        ).select(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("least").alias("low"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        # A checkpoint would inherit the joins' size estimate, whose digit count quadruples with each iteration.
        edges = stage_as_parquet(
            small_star_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )


def with_component_minimum(
    vertices: DataFrame, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``value_col`` in the component of each ``vertex``, including its own value."""
    members = checkpoint(
        find_component_roots(edges).join(
            disable_broadcast(vertices.select("vertex", value_col)), "vertex"
        )
    )
    component_minima = checkpoint(
        members.groupBy("root").agg(F.min(value_col).alias(output_col))
    )
    minima = members.join(disable_broadcast(component_minima), "root").select(
        "vertex", output_col
    )
    return vertices.join(disable_broadcast(minima), "vertex", "left").withColumn(
        output_col, coalesce(output_col, value_col)
    )


def find_matrix_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each row of a symmetric boolean adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        if roots[root] < 0:
            frontier = [root]
            while len(frontier):
                roots[frontier] = root
                (frontier,) = (adjacency[frontier].any(axis=0) & (roots < 0)).nonzero()
    return roots
