import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from creditloom.columns import BASELINE_FEATURES
from creditloom.operators import clustering, oversampling
from creditloom.operators.sampling import ClassCounts
from creditloom.plans import labels_sql, sampling, sampling_sql
from creditloom.settings import Settings
from creditloom.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    pairwise_distances,
    to_pandas,
    prepare_labelled_inputs,
    run_sql,
    settings,
    read_output,
)

ALTERNATE_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_split_groups_by_person_and_holds_out_30_percent_per_class(spark, large):
    split = to_pandas(sampling.train_test_split(spark, large))
    assert (split.groupby("id_number").subset.nunique() == 1).all()
    for _, customers in split.drop_duplicates("id_number").groupby("label"):
        assert (customers.subset == "test").mean() == pytest.approx(
            0.3, abs=2 / math.sqrt(len(customers))
        )


@pytest.mark.parametrize("size", ["tiny", "awkward"])
def test_fold_sizes_differ_by_at_most_one_row_per_class(spark, request, size):
    data_dir = request.getfixturevalue(size)
    folds = to_pandas(sampling.stratified_folds(spark, data_dir), "row_id")
    assert folds.label.equals(prepare_labelled_inputs(data_dir).label)
    for _, rows in folds.groupby("label"):
        assert np.ptp(np.bincount(rows.fold_idx, minlength=10)) <= 1


@pytest.mark.parametrize(
    "job",
    [sampling.train_test_split, sampling.stratified_folds, sampling.smote_oversample],
)
def test_sampling_is_independent_of_partitioning(spark, awkward, job):
    expected = job(spark, awkward).toArrow()
    with settings(spark, ALTERNATE_SPARK_CONFIG):
        assert_same_rows(job(spark, awkward), expected)


def split_original_and_synthetic(
    balanced: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the original and synthetic rows, asserting that each synthetic row interpolates two original defaulters."""
    original = balanced[~balanced.synthetic].set_index("sample_no").sort_index()
    synthetic = balanced[balanced.synthetic]
    assert original[["parent_id", "neighbour_id", "gap"]].isna().all(axis=None)
    assert balanced.label.mean() == 0.5
    assert sorted(synthetic.sample_no) == list(range(1, len(synthetic) + 1))
    assert (
        synthetic.parent_id != synthetic.neighbour_id
    ).all() and synthetic.gap.between(0, 1).all()
    parents = original.loc[synthetic.parent_id]
    neighbours = original.loc[synthetic.neighbour_id]
    assert set(parents.label) == set(neighbours.label) == set(synthetic.label) == {1}
    start = np.stack(parents.input_values)
    end = np.stack(neighbours.input_values)
    np.testing.assert_allclose(
        np.stack(synthetic.input_values),
        start + synthetic.gap.values[:, None] * (end - start),
    )
    return original, synthetic


def test_smote_samples_uniformly_from_exact_neighbours(spark, awkward, tmp_path):
    balanced = to_pandas(sampling.smote_oversample(spark, awkward, tmp_path))
    feature_cols = list(BASELINE_FEATURES)
    original, synthetic = split_original_and_synthetic(
        balanced.assign(input_values=list(balanced[feature_cols].values))
    )
    cleaned = (
        run_sql(labels_sql.CLEAN_BASELINE, awkward)
        .to_pandas()
        .set_index("baseline_id")
        .sort_index()
    )
    assert (original[[*feature_cols, "label"]].values == cleaned.values).all()

    neighbours = (
        run_sql(sampling_sql.MINORITY_NEIGHBOURS, awkward)
        .to_pandas()
        .set_index(["baseline_id", "neighbour_id"])
    )
    ranks = neighbours.loc[
        list(zip(synthetic.parent_id, synthetic.neighbour_id))
    ].neighbour_rank
    assert ranks.value_counts(normalize=True).tolist() == pytest.approx(
        [0.2] * 5, abs=0.05
    )
    assert np.ptp(synthetic.parent_id.value_counts()) <= 1
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=2 / math.sqrt(len(synthetic)))
    counts = (
        read_output(tmp_path, "class_counts")
        .set_index(["stage", "defaulter"])
        .row_count
    )
    assert (
        counts["before", "Yes"] == original.label.sum()
        and counts["after", "Yes"] == counts["before", "No"]
    )


def test_exact_neighbours_and_smote_with_large_minority_class(spark, many_defaulters):
    cleaned = (
        run_sql(labels_sql.CLEAN_BASELINE, many_defaulters)
        .to_pandas()
        .set_index("baseline_id")
        .sort_index()
    )
    defaulters = cleaned.query("label == 1").drop(columns="label")
    ids = defaulters.index.values
    nearest_ids = ids[
        pairwise_distances(defaulters.values).argsort(axis=1, kind="stable")[:, :5]
    ]
    actual = to_pandas(
        sampling.minority_neighbours(spark, many_defaulters)
    ).sort_values(["baseline_id", "neighbour_rank"])
    assert (
        len(ids) > 5_000
        and actual.neighbour_id.tolist() == nearest_ids.ravel().tolist()
    )
    synthetic = to_pandas(sampling.smote_oversample(spark, many_defaulters)).query(
        "synthetic"
    )
    assert (
        set()
        < set(zip(synthetic.parent_id, synthetic.neighbour_id))
        <= set(zip(ids.repeat(5), nearest_ids.ravel()))
    )


def test_kmeans_smote_with_large_clusters(spark, many_defaulters):
    balanced_df = sampling.kmeans_smote_oversample(
        spark, many_defaulters, settings=Settings(clusters=2)
    )
    original, synthetic = split_original_and_synthetic(to_pandas(balanced_df))
    in_top_k = []
    for cluster_id, rows in synthetic.groupby("cluster_id"):
        defaulters = original[
            (original.cluster_id == cluster_id) & (original.label == 1)
        ]
        distances = pairwise_distances(np.stack(defaulters.input_values))[
            defaulters.index.get_indexer(rows.parent_id)
        ]
        neighbour_distances = distances[
            range(len(rows)), defaulters.index.get_indexer(rows.neighbour_id)
        ]
        assert rows.neighbour_id.isin(defaulters.index).all()
        in_top_k += list(neighbour_distances <= np.sort(distances)[:, 9])
    assert original.label.sum() > 5_000 and np.mean(in_top_k) >= 0.9


def test_kmeans_smote_samples_nearest_defaulters_within_cluster(spark, large):
    original, synthetic = split_original_and_synthetic(
        to_pandas(sampling.kmeans_smote_oversample(spark, large))
    )
    np.testing.assert_allclose(
        np.stack(original.input_values),
        prepare_labelled_inputs(large).drop(columns="label"),
    )
    for cluster_id, rows in synthetic.groupby("cluster_id"):
        defaulters = original[
            (original.cluster_id == cluster_id) & (original.label == 1)
        ]
        distances = pd.DataFrame(
            pairwise_distances(np.stack(defaulters.input_values)),
            defaulters.index,
            defaulters.index,
        )
        ranks = distances.rank(axis=1, method="min").stack()
        assert ranks.loc[list(zip(rows.parent_id, rows.neighbour_id))].max() <= 10


def points(spark, labelled_values):
    rows = [
        (key, label, [float(value)])
        for key, (label, value) in enumerate(labelled_values)
    ]
    df = create_local_df(
        spark, rows, "key bigint, label int, input_values array<double>"
    )
    return df, "key", ClassCounts.of(df)


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [0, 0, 1], [0, 1, 1], [0, 0, 1, 1]])
@pytest.mark.parametrize("method", [oversampling.smote, oversampling.kmeans_smote])
def test_oversampling_requires_minority_of_at_least_two_defaulters(
    spark, method, labels
):
    balanced_df = method(*points(spark, zip(labels, range(9))))
    assert [row.synthetic for row in balanced_df.collect()] == [False] * len(labels)


def test_kmeans_smote_falls_back_to_smote_when_no_cluster_has_two_defaulters(
    spark, caplog
):
    labelled_values = [
        (1, 0),
        (0, 1),
        (0, 2),
        (1, 1_000),
        (0, 1_001),
        (0, 1_002),
        (0, 1_003),
    ]
    _, synthetic = split_original_and_synthetic(
        to_pandas(
            oversampling.kmeans_smote(*points(spark, labelled_values), clusters=2)
        )
    )
    assert synthetic.cluster_id.isna().all()
    assert "No cluster holds two defaulters" in caplog.text


def test_sparsity_allocation_favours_sparse_clusters(spark):
    dense = [(1, 0), (1, 1)]
    sparse = [(1, 1_000), (1, 1_003)]
    non_defaulters = [(0, 5_000)] * 44
    allocation = oversampling.SparsityAllocation(max_imbalance=1)
    balanced_df = oversampling.kmeans_smote(
        *points(spark, dense + sparse + non_defaulters), clusters=3, sharing=allocation
    )
    _, synthetic = split_original_and_synthetic(to_pandas(balanced_df))
    assert (synthetic.parent_id < 2).value_counts().to_dict() == {True: 10, False: 30}


def test_sparsity_allocation_skips_imbalanced_clusters_and_falls_back_when_none_qualify():
    clusters = [
        Row(goods=90, bads=2, spread=9.0, inputs=400),
        Row(goods=1, bads=3, spread=1.0, inputs=400),
    ]
    assert oversampling.SparsityAllocation(max_imbalance=1)(clusters) == [0, 1]
    assert oversampling.SparsityAllocation()(clusters) == pytest.approx([1, 0])
    assert oversampling.SparsityAllocation(max_imbalance=0.1)(clusters) == [2, 3]


@given(st.integers(0, 10**12), st.lists(st.floats(1e-9, 1e9), min_size=1, max_size=100))
def test_apportioned_shares_are_proportional_and_sum_to_total(total, weights):
    shares = oversampling.apportion(total, weights)
    assert sum(shares) == total
    assert shares == pytest.approx(
        [total * weight / sum(weights) for weight in weights], abs=1.01
    )


def test_both_allocation_strategies_balance_classes(spark, small):
    plan = to_pandas(sampling.cluster_oversampling_plan(spark, small))
    quotas = plan[["rows_by_defaulters", "rows_by_sparsity"]]
    assert set(quotas.sum()) == {plan.non_defaulters.sum() - plan.defaulters.sum()}
    assert (quotas[plan.defaulters < 2] == 0).all(axis=None)


@pytest.mark.parametrize(
    ("size", "first_passes"),
    [("planted", 20), ("awkward", 20), ("large", 20), ("small", 1)],
)
def test_kmeans_converges(spark, request, monkeypatch, tmp_path, size, first_passes):
    monkeypatch.setattr(clustering, "FIRST_PASSES", first_passes)
    data_dir = request.getfixturevalue(size)
    clustered = to_pandas(
        sampling.training_clusters(spark, data_dir, tmp_path), "row_id"
    )
    vectors = prepare_labelled_inputs(data_dir).drop(columns="label")
    centroids = vectors.groupby(clustered.cluster_id).mean()
    assert len(centroids) >= 90
    assigned_sq_distances = (
        (vectors.values - centroids.loc[clustered.cluster_id].values) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(clustered.sq_distance, assigned_sq_distances, atol=1e-9)
    min_sq_distances = np.min(
        [
            ((vectors.values - centroid) ** 2).sum(axis=1)
            for centroid in centroids.values
        ],
        axis=0,
    )
    assert min_sq_distances.sum() >= 0.99 * assigned_sq_distances.sum()
    assert read_output(tmp_path, "clusters").defaulters.sum() == clustered.label.sum()


@pytest.mark.parametrize("size", ["awkward", "many_defaulters"])
def test_approximate_neighbours_of_labelled_defaulters(spark, request, size):
    data_dir = request.getfixturevalue(size)
    actual = to_pandas(sampling.minority_neighbours_approx(spark, data_dir))
    defaulters = (
        prepare_labelled_inputs(data_dir).query("label == 1").drop(columns="label")
    )
    distances = pairwise_distances(defaulters.values)
    row_idx, neighbour_idx = map(
        defaulters.index.get_indexer, (actual.row_id, actual.neighbour_id)
    )
    assert len(set(zip(row_idx, neighbour_idx))) == 10 * len(defaulters)
    np.testing.assert_allclose(
        actual.distance, distances[row_idx, neighbour_idx], atol=1e-9
    )
    assert (
        distances[row_idx, neighbour_idx] <= np.sort(distances)[row_idx, 9]
    ).mean() >= 0.9
