"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each tree node selects MinHash functions from the hash of its path and partitions its sets into child nodes by
MinHash value. Two sets collide on a branch with probability equal to their Jaccard similarity, and a node has
1 / threshold branches on average, so similar sets tend to keep sharing a path while dissimilar sets diverge
within a few levels. Multiple independent trees increase recall.

Small nodes compare their sketches pairwise. A large node is split again, unless it retains so much of its
parent that its sets must be similar. In that case all its sets become candidates for exact comparison.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from creditloom.llm.batches import apply_row_udf
from creditloom.llm.components import find_matrix_roots
from creditloom.llm.shingles import splitmix64
from creditloom.operators.tables import broadcast_if_small, disable_broadcast
from creditloom.runtime import checkpoint, stage_as_parquet

SKETCH_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")

# Number of tree levels traversed between node size aggregations.
STRIDE = 4
# A large node is split again only if it is this many times smaller than its parent, which bounds the depth.
SHRINKAGE = 8
# Sketch similarity may fall this many standard deviations below the threshold and still yield a candidate.
SKETCH_SLACK = 4.5

_MULTIPLIERS = (
    splitmix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 1024


def minhash_sketch(shingles: np.ndarray) -> bytes:
    """Return the low 16 bits of the set's minimum under each of ``SKETCH_TOKENS`` permutations."""
    min_hashes = np.full(SKETCH_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = (
            shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
            * _MULTIPLIERS
        )
        min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
    return min_hashes.astype(TOKEN_TYPE).tobytes()


def _tokens(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), TOKEN_TYPE).reshape(-1, SKETCH_TOKENS)


@dataclass(frozen=True)
class ChosenPath:
    """Search settings: a pair at ``similarity`` is found with probability ``recall`` even at maximum tree depth.

    Most pairs are found after the first stride, where false negatives are far rarer. Nodes with at most
    ``leaf_size`` sets are compared pairwise.
    """

    similarity: float = 0.8
    recall: float = 0.99
    leaf_size: int = 256

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1 and 0 < self.recall < 1 and self.leaf_size >= 2
        ):
            raise ValueError(
                f"Similarity and recall must be shares, and a leaf must hold a pair, unlike in {self}."
            )

    def trees(self, n_sets: int) -> int:
        """Return the number of trees needed for the target recall, based on the per-tree miss probability."""
        n_strides = max(
            1, math.ceil(math.log(max(n_sets, 1) / self.leaf_size, SHRINKAGE))
        )
        extra_branch_prob, n_branches = math.modf(1 / self.similarity)
        miss_prob = 0.0
        for _ in range(STRIDE * n_strides):
            branch_miss_prob = 1 - self.similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def _descendants(search: ChosenPath) -> Column:
    """Return the nodes that a ``sketch`` reaches from its current ``nodes`` in one stride."""

    @arrow_udf("array<long>")
    def descend(nodes: pa.Array, sketches: pa.Array) -> pa.Array:
        tokens = _tokens(sketches.to_pylist())
        paths = nodes.flatten().to_numpy().astype(np.uint64)
        row_indices = nodes.value_parent_indices().to_numpy()
        for _ in range(STRIDE):
            n_branches = np.floor(1 / search.similarity + (paths >> 32) / 2**32)
            parent, branch = (
                np.arange(math.ceil(1 / search.similarity)) < n_branches[:, None]
            ).nonzero()
            branch_hashes = splitmix64(paths[parent] + branch.astype(np.uint64) + 1)
            row_indices = row_indices[parent]
            paths = splitmix64(
                branch_hashes + tokens[row_indices, branch_hashes % SKETCH_TOKENS]
            )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, range(len(nodes) + 1)), paths.astype(np.int64)
        )

    return descend.asNondeterministic()("nodes", "sketch")


def _cluster_sketches(
    search: ChosenPath, vertices: list[int], sketches: list[bytes]
) -> list[tuple[int, int]]:
    """Compare a small node's sketches pairwise and return ``(group, vertex)`` pairs for non-singleton clusters."""
    tokens = _tokens(sketches)
    expected_matches = SKETCH_TOKENS * search.similarity
    min_matches = expected_matches - SKETCH_SLACK * math.sqrt(
        expected_matches * (1 - search.similarity)
    )
    adjacency = (tokens[:, None] == tokens).sum(axis=2) >= min_matches
    roots = find_matrix_roots(adjacency)
    return [
        (vertices[roots[member]], vertices[member])
        for member in np.flatnonzero(adjacency.sum(axis=1) > 1)
    ]


def find_candidate_groups(sets_df: DataFrame, search: ChosenPath) -> DataFrame:
    """Group similar sets into candidates, returning one ``(group, vertex)`` row per node that finds the match.

    ``sets_df`` must have a unique ``vertex`` and a ``sketch``. The group id is its smallest vertex, so clusters
    from different trees merge when they have the same smallest vertex.
    """
    n_sets = sets_df.count()
    sketches = sets_df.select("vertex", "sketch")
    roots = transform(
        sequence(lit(1), lit(search.trees(n_sets))), lambda tree: xxhash64(tree)
    )
    frontier = sketches.withColumns(
        {"nodes": roots, "parent_size": lit(n_sets).cast("long")}
    )
    is_small = col("size") <= search.leaf_size
    should_split = ~is_small & (col("size") * SHRINKAGE <= col("parent_size"))
    stride_results = []
    while True:
        assignments = frontier.select(
            "vertex", "parent_size", _descendants(search).alias("nodes")
        )
        assignments = assignments.select(
            "vertex", "parent_size", explode_outer("nodes").alias("node")
        )
        nodes = assignments.groupBy("node").agg(
            count("*").alias("size"), F.min("vertex").alias("group")
        )
        shared_nodes = checkpoint(nodes.filter(col("size") > 1))
        stride_results.append(
            stage_as_parquet(assignments.join(disable_broadcast(shared_nodes), "node"))
        )
        to_split = stride_results[-1].filter(should_split)
        if to_split.isEmpty():
            break
        frontier = to_split.select(
            "vertex", array("node").alias("nodes"), col("size").alias("parent_size")
        )
        frontier = sketches.join(broadcast_if_small(frontier), "vertex")

    leaves = reduce(DataFrame.union, stride_results).filter(~should_split)
    small_leaves = (
        leaves.filter(is_small)
        .join(disable_broadcast(sketches), "vertex")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("vertex", "sketch"))).alias("members"))
    )
    return_type = "array<struct<group: long, vertex: long>>"
    clusters = apply_row_udf(
        lambda: partial(_cluster_sketches, search),
        return_type,
        "members.vertex",
        "members.sketch",
    )
    small_leaf_groups = small_leaves.select(clusters.alias("clusters")).select(
        inline("clusters")
    )
    return small_leaf_groups.union(leaves.filter(~is_small).select("group", "vertex"))
