"""K-nearest-neighbour search without a self-join.

1. Partition the vector space into cells of about a thousand points and shuffle the points by cell.
2. Find each point's k nearest neighbours in its own cell. The k-th distance becomes its search radius.
3. Probe only the other cells whose bounding box lies within that radius, and merge the candidates.

This search is exact. The approximate search probes only cells within a fraction of the radius (``reach``),
calibrated on a sample to meet the target recall. Skew handling does not affect results: duplicate vectors
are capped at the k + 1 that can ever be a neighbour, and hot cells are salted across tasks.
The steps are the same for any number of points; only ``recall`` selects exact or approximate search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    row_number,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from creditloom.functions.draws import choice, uniform
from creditloom.functions.numbers import ratio_or_zero
from creditloom.functions.vectors import to_matrix
from creditloom.operators.cells import CellTree, find_nearest_in_cell
from creditloom.runtime import broadcast_object, checkpoint

CELL_ROWS = 1_024
VISITORS_PER_TASK = 10_000
HOSTS_PER_TASK = 100_000

# Approximate cap on the vector elements sampled to build the cell trees (64 MB). It also bounds the number
# of cells, and therefore every broadcast in this module. Cells left oversized by the cap are hashed into
# task-sized slices, and each task splits its slice into leaves of the usual size.
MAX_SAMPLE_VALUES = 2**23

# Number of points searched exactly to calibrate an approximate search.
CALIBRATION_POINTS = 2_000

_CELL_KEY = ["group_id", "cell"]


def nearest_neighbours(
    points_df: DataFrame, k: int, recall: float = 1.0, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours in its group, or all other points if there are fewer.

    ``points_df`` needs a unique ``point_id``, a ``vector`` and a low-cardinality integer ``group_id``, such as
    a cluster id; it is scanned several times. The result has ``point_id``, ``neighbour_rank``,
    ``neighbour_id`` and the exact Euclidean ``distance``, with ties going to the smaller id. With ``recall``
    below 1, about ``1 - recall`` of the neighbours may be farther than the true k-th neighbour.
    """
    points_df = points_df.select(
        "group_id", "point_id", "vector", lit(np.inf).alias("radius")
    )
    index = _CellIndex(points_df, k, cell_rows)
    local_knn_df = index.search_at_home()
    reach = 1.0 if recall == 1 else index.reach_for(recall, local_knn_df)
    return index.search_around(local_knn_df, reach).drop("reach")


class _CellIndex:
    """Spatial index that assigns ``points`` to cells. ``hosts`` is the subset of candidate neighbours.

    A group too small to appear in the sample has no tree, and all its points go to cell 0.
    """

    def __init__(self, points_df: DataFrame, k: int, cell_rows: int) -> None:
        self.spark = points_df.sparkSession
        self.k = k
        self.cell_rows = cell_rows
        duplicate_rank = row_number().over(
            Window.partitionBy("group_id", "vector").orderBy("point_id")
        )
        candidates_df = checkpoint(
            points_df.withColumn("copy_no", duplicate_rank).filter(
                col("copy_no") <= k + 1
            )
        )
        self.rows, num_values = (
            total or 1
            for total in points_df.agg(count("*"), F.sum(size("vector"))).first()
        )

        # Each cell has at least k + 1 sampled points, so it yields k neighbours whenever the group is large enough.
        samples_per_cell = 4 * (k + 1)
        sample_fraction = min(
            samples_per_cell / cell_rows, MAX_SAMPLE_VALUES / num_values
        )
        sample = (
            candidates_df.filter(uniform(0, "cells", "point_id") < sample_fraction)
            .toArrow()
            .sort_by("point_id")
        )
        self.trees = {
            group_id: CellTree(vectors, least=k + 1, most=samples_per_cell)
            for group_id, _, vectors in _iter_groups(
                sample["group_id"], sample["vector"]
            )
        }
        self.slices = math.ceil(samples_per_cell / sample_fraction / HOSTS_PER_TASK)
        self.part_rows = max(
            VISITORS_PER_TASK * self.slices, samples_per_cell / sample_fraction
        )
        cell_cols = {
            "cell": self._home_cell(),
            "slice": choice(lit(self.slices), 0, "slice", "point_id").cast("int"),
        }
        self.points = points_df.withColumns(cell_cols)
        self.hosts = checkpoint(candidates_df.withColumns(cell_cols))

        bounds_agg = (
            Summarizer.metrics("min", "max")
            .summary(array_to_vector("vector"))
            .alias("corners")
        )
        boxes = self.hosts.groupBy(*_CELL_KEY).agg(bounds_agg).collect()
        for group_id, tree in self.trees.items():
            tree.enclose(
                (cell, lo.toArray(), hi.toArray())
                for box_group, cell, (lo, hi) in boxes
                if box_group == group_id
            )

    def search_at_home(self) -> DataFrame:
        """Add neighbours from each point's own cell and slice as ``found``; shrink ``radius`` to the k-th distance."""
        kth_distance = get("found", self.k - 1)["distance"]
        return checkpoint(
            self._search(self.points).withColumn(
                "radius", coalesce(kth_distance, "radius")
            )
        )

    def search_around(self, local_knn_df: DataFrame, reach: float) -> DataFrame:
        """Probe cells within ``reach * radius`` and return the top k neighbours, with the reach needed to find each."""
        probes_df = local_knn_df.select(
            "*",
            self._cells_within(reach).alias("stops"),
            struct("cell", "slice").alias("home"),
        )
        queries_df = (
            probes_df.select(
                "group_id",
                "point_id",
                "vector",
                "radius",
                "home",
                inline_outer("stops"),
            )
            .withColumn("slice", explode(sequence(lit(0), lit(self.slices - 1))))
            .filter(col("cell").isNotNull() & (struct("cell", "slice") != col("home")))
        )
        results_df = self._search(checkpoint(queries_df.drop("home")))
        remote_df = results_df.select(
            "point_id", inline("found"), ratio_or_zero("gap", "radius").alias("reach")
        )
        merged_df = local_knn_df.select(
            "point_id", inline("found"), lit(0.0).alias("reach")
        ).unionByName(remote_df)
        rank = row_number().over(
            Window.partitionBy("point_id").orderBy("distance", "neighbour_id")
        )
        ranked_df = merged_df.select(
            "point_id",
            rank.alias("neighbour_rank"),
            "neighbour_id",
            "distance",
            "reach",
        )
        return ranked_df.filter(col("neighbour_rank") <= self.k)

    def reach_for(self, recall: float, local_knn_df: DataFrame) -> float:
        """Estimate the fraction of the search radius that achieves ``recall``, using an exact search on a sample."""
        is_sampled = (
            uniform(0, "calibration", "point_id") < CALIBRATION_POINTS / self.rows
        )
        exact_df = self.search_around(local_knn_df.filter(is_sampled), reach=1.0)
        return exact_df.agg(
            coalesce(percentile_approx("reach", recall), lit(1.0))
        ).first()[0]

    def _search(self, visitors: DataFrame) -> DataFrame:
        """Search each query point's slice, salting the queries by ``part`` and replicating candidates to every salt."""
        salt_counts_df = broadcast(
            visitors.groupBy(*_CELL_KEY).agg(
                ceil(count("*") / self.part_rows).alias("parts")
            )
        )
        num_salts = col("parts")
        return _search_parts(
            visitors.join(salt_counts_df, _CELL_KEY)
            .withColumn("part", choice(num_salts, 0, "part", "point_id"))
            .drop("parts"),
            self.hosts.join(salt_counts_df, _CELL_KEY).withColumn(
                "part", explode(sequence(lit(0), num_salts - 1))
            ),
            self.k,
            self.cell_rows,
        )

    def _home_cell(self) -> Column:
        fetch_trees = broadcast_object(self.spark, self.trees)

        @arrow_udf("bigint")
        def assign_cells(group_ids: pa.Array, vectors: pa.Array) -> pa.Array:
            trees = fetch_trees()
            cell_ids = np.zeros(len(group_ids), np.int64)
            for group_id, indices, points in _iter_groups(group_ids, vectors):
                if group_id in trees:
                    cell_ids[indices] = trees[group_id].locate(points)
            return pa.array(cell_ids)

        return assign_cells("group_id", "vector")

    def _cells_within(self, reach: float) -> Column:
        fetch_trees = broadcast_object(self.spark, self.trees)

        @arrow_udf("array<struct<cell bigint, gap double>>")
        def find_cells_in_radius(
            group_ids: pa.Array, vectors: pa.Array, radii: pa.Array
        ) -> pa.Array:
            trees = fetch_trees()
            radius = radii.to_numpy(zero_copy_only=False)
            probes = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for group_id, indices, points in _iter_groups(group_ids, vectors):
                single_cell = [(0, np.arange(len(indices)), np.zeros(len(indices)))]
                nearby_cells = (
                    trees[group_id].within(points, radius[indices])
                    if group_id in trees
                    else single_cell
                )
                probes += [
                    (indices[hits], np.full(len(hits), cell), distances)
                    for cell, hits, distances in nearby_cells
                ]
            row_indices, cell_ids, box_distances = map(np.concatenate, zip(*probes))
            return _to_struct_lists(
                len(group_ids), row_indices, cell=cell_ids, gap=box_distances
            )

        search_radius = when(col("radius") < np.inf, col("radius") * reach).otherwise(
            np.inf
        )
        return find_cells_in_radius("group_id", "vector", search_radius)


def _search_parts(
    visitors: DataFrame, hosts: DataFrame, k: int, leaf_rows: int
) -> DataFrame:
    """Add ``found``: up to k candidates within each query point's radius, nearest first.

    Query points (``visitors``) and candidates (``hosts``) are cogrouped by cell, slice and salt (``part``).
    """

    def search_cogroup(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        row_indices = np.empty(0, np.int64)
        distances = np.empty(0)
        neighbour_ids = np.empty(0, np.int64)
        if queries.num_rows and candidates.num_rows:
            row_indices, distances, neighbour_ids = find_nearest_in_cell(
                visitors=to_matrix(queries["vector"]),
                visitor_ids=queries["point_id"].to_numpy(),
                radius=queries["radius"].to_numpy(),
                hosts=to_matrix(candidates["host_vector"]),
                host_ids=candidates["host_point_id"].to_numpy(),
                k=k,
                leaf_rows=leaf_rows,
            )
        neighbours = _to_struct_lists(
            queries.num_rows,
            row_indices,
            distance=distances,
            neighbour_id=neighbour_ids,
        )
        return queries.append_column("found", neighbours)

    keys = [*_CELL_KEY, "slice", "part"]
    candidates_df = hosts.select(
        *[col(name).alias(f"host_{name}") for name in (*keys, "point_id", "vector")]
    )
    cogrouped = visitors.groupBy(*keys).cogroup(
        candidates_df.groupBy(*candidates_df.columns[: len(keys)])
    )
    neighbours_schema = StructType.fromDDL(
        "found array<struct<distance double, neighbour_id bigint>>"
    )
    return cogrouped.applyInArrow(
        search_cogroup, StructType([*visitors.schema, *neighbours_schema])
    )


def _iter_groups(
    group_ids: pa.Array, vectors: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, row indices and vectors of each group in an Arrow batch."""
    if len(group_ids):
        ids = group_ids.to_numpy()
        matrix = to_matrix(vectors)
        for group_id in np.unique(ids):
            indices = np.flatnonzero(ids == group_id)
            yield int(group_id), indices, matrix[indices]


def _to_struct_lists(
    rows: int, row_indices: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group flat field arrays by ``row_indices`` into ``rows`` lists of structs, preserving their order."""
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(
        [values[order] for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, structs)
