"""Compare k-NN search with brute force, using cells small enough that nearly every query must probe other cells."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from creditloom.operators import neighbours
from creditloom.operators.cells import CellTree
from creditloom.runtime import checkpoint
from tests.helpers import pairwise_distances, to_pandas

K = 5


def search_neighbours(spark, vectors, groups=None, **options) -> pd.DataFrame:
    ids = np.arange(len(vectors))
    table = pa.table(
        {
            "group_id": ids * 0 if groups is None else groups,
            "point_id": ids,
            "vector": list(vectors),
        }
    )
    neighbours_df = neighbours.nearest_neighbours(
        checkpoint(spark.createDataFrame(table).repartition(5)), K, **options
    )
    return to_pandas(neighbours_df).sort_values(
        ["point_id", "neighbour_rank"], ignore_index=True
    )


def brute_force_neighbours(vectors, groups=None) -> list[tuple]:
    distances = pairwise_distances(vectors)
    if groups is not None:
        distances[groups[:, None] != groups] = np.inf
    return [
        (point_id, rank, neighbour_id, row[neighbour_id])
        for point_id, row in enumerate(distances)
        for rank, neighbour_id in enumerate(np.argsort(row, kind="stable")[:K], 1)
        if row[neighbour_id] < np.inf
    ]


def heavy_tails(chance):
    vectors = np.round(chance.lognormal(10, 1, (1_500, 4))) * [1, 1, 1e-4, 0]
    vectors[:40, 0] = 999_999_999
    vectors[40] = -1e14
    return vectors


def ties_everywhere(chance):
    return chance.integers(0, 4, (1_500, 6)).astype(float)


def a_third_are_copies(chance):
    vectors = chance.normal(size=(1_500, 3))
    vectors[::3] = 0.0
    vectors[::6] = -0.0
    return vectors


def all_are_copies(chance):
    return np.full((300, 3), chance.normal())


@pytest.mark.parametrize(
    "points", [heavy_tails, ties_everywhere, a_third_are_copies, all_are_copies]
)
def test_exact_search_matches_brute_force(spark, monkeypatch, points):
    monkeypatch.setattr(neighbours, "VISITORS_PER_TASK", 100)
    vectors = points(np.random.default_rng(0))
    assert list(
        search_neighbours(spark, vectors, cell_rows=60).itertuples(index=False)
    ) == brute_force_neighbours(vectors)


@pytest.mark.parametrize("cell_rows", [60, 5_000])
def test_neighbours_stay_within_groups_of_any_size(spark, cell_rows):
    groups = np.repeat([0, 1, 2, 3, 4], [900, 300, 40, 3, 1])
    vectors = np.random.default_rng(1).normal(size=(len(groups), 3))
    actual = search_neighbours(spark, vectors, groups, cell_rows=cell_rows)
    assert list(actual.itertuples(index=False)) == brute_force_neighbours(
        vectors, groups
    )


@pytest.mark.parametrize("points", [heavy_tails, a_third_are_copies])
def test_search_matches_brute_force_when_oversized_cells_are_split(
    spark, monkeypatch, points
):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_VALUES", 300)
    monkeypatch.setattr(neighbours, "HOSTS_PER_TASK", 150)
    vectors = points(np.random.default_rng(0))
    groups = np.repeat([0, 1, 2], [1_490, 7, 3])
    assert list(
        search_neighbours(spark, vectors, groups, cell_rows=25).itertuples(index=False)
    ) == brute_force_neighbours(vectors, groups)


def test_approximate_search_meets_recall_target_on_uniform_data(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CALIBRATION_POINTS", 500)
    vectors = np.random.default_rng(2).random((3_000, 20))
    actual = search_neighbours(spark, vectors, recall=0.93, cell_rows=100)
    distances = pairwise_distances(vectors)
    assert actual.groupby("point_id").neighbour_id.nunique().tolist() == [K] * len(
        vectors
    )
    assert (actual.distance == distances[actual.point_id, actual.neighbour_id]).all()
    assert (
        0.9
        <= (actual.distance <= np.sort(distances)[actual.point_id, K - 1]).mean()
        < 1
    )


def test_cell_tree_bounds_cell_sizes_and_splits_on_binary_feature():
    rng = np.random.default_rng(3)
    sample = np.column_stack([rng.random(4_000) < 0.8, rng.random((4_000, 2)) / 10])
    flags_by_cell = pd.Series(sample[:, 0]).groupby(
        CellTree(sample, least=10, most=40).locate(sample)
    )
    assert flags_by_cell.size().between(10, 40).all()
    assert (flags_by_cell.nunique() == 1).all()
