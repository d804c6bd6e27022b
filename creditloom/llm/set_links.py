"""Exact Jaccard matching within candidate groups of any size, emitting a star graph per component, not all pairs.

Each group is hash-partitioned into slices that fit in a task, and its most central member, the anchor, is replicated
to every slice. Members connected to the anchor are transitively connected and need no comparison with each other.
Only unanchored members are compared across slices, so a large group of near-duplicates takes linear time.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from creditloom.llm.components import find_matrix_roots
from creditloom.llm.shingles import shingle_set, run_start_mask
from creditloom.operators.tables import broadcast_if_small, disable_broadcast
from creditloom.runtime import checkpoint

# Target number of shingles per slice. A fixed overhead per set also bounds the number of sets in a slice.
SLICE_SHINGLES = 1 << 19
SET_OVERHEAD = 512
_MATRIX_CELLS = 1 << 20


def jaccard_adjacency(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the Jaccard threshold, compared in integer arithmetic."""
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    order = elements.argsort()
    is_first = run_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
    columns = is_first[is_shared].cumsum() - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, is_first[is_shared].sum(), chunk_size):
        low, high = np.searchsorted(columns, [start, start + chunk_size])
        incidence = np.zeros((len(sets), columns[high - 1] - start + 1), np.float32)
        incidence[set_ids[low:high], columns[low:high] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    ratio = Fraction(threshold).limit_denominator()
    intersections *= ratio.numerator + ratio.denominator
    intersections -= ratio.numerator * sizes[:, None]
    return intersections >= ratio.numerator * sizes


def _compare_tiles(tiles: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each member's component ``root`` within its tile and whether it connects to the anchor there."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vertex")
        roots = find_matrix_roots(
            jaccard_adjacency(
                [shingle_set(text, width) for text in tile["text"].to_pylist()],
                threshold,
            )
        )
        is_anchored = np.isin(roots, roots[tile["is_anchor"].to_numpy()])
        result_columns = {"root": tile["vertex"].take(roots), "anchored": is_anchored}
        return pa.table(
            {name: tile[name] for name in ("group", "vertex")} | result_columns
        )

    schema = "group long, vertex long, root long, anchored boolean"
    projected = tiles.select(
        "group", "slice", "loose_slice", "vertex", "is_anchor", "text"
    )
    return checkpoint(
        projected.groupBy("group", "slice", "loose_slice").applyInArrow(
            compare_tile, schema
        )
    )


def _all_slice_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _vertex_slice_id(count_col: str) -> Column:
    return pmod(xxhash64("vertex"), count_col)


def verify_candidate_links(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all matching pairs within each group.

    ``candidates`` has ``group``, ``vertex`` and the number of ``hits`` that assigned the vertex to the group.
    ``texts`` has each vertex's ``text`` and ``n_shingles``.
    """
    num_slices = ceil(F.sum(col("n_shingles") + SET_OVERHEAD) / slice_shingles)
    sized_candidates = checkpoint(
        candidates.join(disable_broadcast(texts.drop("text")), "vertex")
    )
    anchor = max_by("vertex", struct("hits", "vertex"))
    groups = checkpoint(
        sized_candidates.groupBy("group").agg(
            anchor.alias("anchor"), num_slices.alias("slices")
        )
    )
    members = sized_candidates.join(disable_broadcast(groups), "group")
    members = checkpoint(
        members.withColumn("is_anchor", col("vertex") == col("anchor"))
    )

    slice_ids = when(col("is_anchor"), _all_slice_ids("slices")).otherwise(
        array(_vertex_slice_id("slices"))
    )
    slices = members.join(disable_broadcast(texts), "vertex").withColumn(
        "slice", explode(slice_ids)
    )
    components = _compare_tiles(
        slices.withColumn("loose_slice", lit(0)), width, threshold
    )

    multi_slice_members = members.filter(col("slices") > 1)
    unanchored = checkpoint(
        multi_slice_members.join(
            disable_broadcast(components.filter(~col("anchored"))),
            ["group", "vertex"],
            "semi",
        )
    )
    if not unanchored.isEmpty():
        slice_counts = broadcast_if_small(
            unanchored.groupBy("group").agg(num_slices.alias("loose_slices"))
        )
        member_tiles = multi_slice_members.join(slice_counts, "group").withColumns(
            {
                "at": array(_vertex_slice_id("slices")),
                "to": _all_slice_ids("loose_slices"),
            }
        )
        unanchored_tiles = unanchored.join(slice_counts, "group").withColumns(
            {
                "at": _all_slice_ids("slices"),
                "to": array(_vertex_slice_id("loose_slices")),
            }
        )
        tiles = texts.join(
            broadcast_if_small(member_tiles.unionByName(unanchored_tiles)), "vertex"
        )
        tiles = tiles.withColumn("slice", explode("at")).withColumn(
            "loose_slice", explode("to")
        )
        components = components.union(_compare_tiles(tiles, width, threshold))
    return components.select(
        col("vertex").alias("a"), col("root").alias("b")
    ).distinct()
