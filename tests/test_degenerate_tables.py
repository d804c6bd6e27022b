"""Empty-input and single-class tests for jobs that have no reference SQL query."""

import pyarrow.parquet as pq
import pytest

from creditloom.plans import evaluation, preparation, sampling, selection, training
from tests import datasets
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def no_defaulters(tiny, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_defaulters")
    for name in ("customer_extract", "score_log"):
        pq.write_table(datasets.read(tiny, name), data_dir / f"{name}.parquet")
    for name, non_defaulter_filter in (
        ("card_portfolio", ("ag", "<=", 0)),
        ("card_baseline", ("defaulter", "=", "No")),
    ):
        pq.write_table(
            pq.read_table(f"{tiny}/{name}.parquet", filters=[non_defaulter_filter]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        preparation.quantile_edges_approx,
        sampling.stratified_folds,
        sampling.minority_neighbours_approx,
        sampling.smote_oversample,
        sampling.training_clusters,
        sampling.cluster_oversampling_plan,
        sampling.kmeans_smote_oversample,
        evaluation.roc_curve_approx,
    ],
)
def test_empty_input_produces_empty_output(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_empty_input_produces_null_logit_statistics(spark, empty):
    summary = to_pandas(selection.logit_summary(spark, empty), "feature")
    assert len(summary) == 7 and summary.isna().all(axis=None)


def test_single_class_has_no_roc_curve_or_best_model(spark, no_defaulters):
    leaderboard = to_pandas(evaluation.model_leaderboard(spark, no_defaulters))
    assert (
        len(leaderboard) > 0
        and leaderboard[["roc_auc", "hard_label_auc"]].isna().all(axis=None)
        and not leaderboard.is_best.any()
    )
    assert evaluation.roc_curve_approx(spark, no_defaulters).collect() == []


@pytest.mark.parametrize(
    "job", [selection.rfe_ranking, training.baseline_logistic_study]
)
def test_single_class_training_raises_descriptive_error(spark, no_defaulters, job):
    with pytest.raises(ValueError, match="needs both classes.* 0 defaulters"):
        job(spark, no_defaulters)
