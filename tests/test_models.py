"""Tests for the training jobs, evaluated on held-out customers."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from creditloom.columns import BASELINE_FEATURES
from creditloom.models import classifiers, trees
from creditloom.models.training_set import build_balanced_training_set
from creditloom.operators.customer_view import MATCH_FLAG_COLS
from creditloom.operators.sampling import filter_train_rows
from creditloom.plans import labels_sql, sampling, selection, training
from creditloom.plans.inputs import load_modelling_data
from tests import datasets
from tests.helpers import (
    brute_force_auc,
    get_executed_plan,
    to_pandas,
    prepare_labelled_inputs,
    find_latest_release,
    run_sql,
    read_output,
)

MIN_AUC = 0.65

# Fast-fitting models for tests that cover job logic rather than model quality.
FAST_TRAINERS = {
    "logistic": classifiers.fit_weighted_logistic,
    "tree": lambda training_set: classifiers.fit_mllib(
        DecisionTreeClassifier(maxDepth=3, seed=0), training_set
    ),
}


def held_out(predictions: pd.DataFrame) -> pd.DataFrame:
    return predictions[predictions.subset == "test"]


def confusion_counts(predictions: pd.DataFrame) -> list[int]:
    pairs = list(zip(predictions.label, predictions.predicted_status))
    return [pairs.count(pair) for pair in ((1, 1), (0, 1), (0, 0), (1, 0))]


def assert_reports_match_predictions(output_dir, predictions: pd.DataFrame) -> None:
    test_predictions = held_out(predictions)
    is_correct = test_predictions.label == test_predictions.predicted_status
    assert read_output(output_dir, "test_accuracy").accuracy.item() == pytest.approx(
        is_correct.mean()
    )
    assert sorted(read_output(output_dir, "confusion_matrix").row_count) == sorted(
        confusion_counts(test_predictions)
    )
    assert read_output(output_dir, "classification_report").support.max() == len(
        test_predictions
    )


def predict_leaf_nodes(tree: pd.DataFrame, features: pd.DataFrame) -> np.ndarray:
    node_ids = np.ones(len(features), int)
    for node in tree.dropna(subset="feature").sort_values("node_no").itertuples():
        at_node = node_ids == node.node_no
        node_ids[at_node] = 2 * node.node_no + (
            features[node.feature].values[at_node] > node.threshold
        )
    return node_ids


def sum_leaf_values(nodes: pd.DataFrame, features: pd.DataFrame) -> np.ndarray:
    nodes_by_tree = nodes.groupby("tree_idx")
    return sum(
        tree.set_index("node_no").leaf_value[predict_leaf_nodes(tree, features)].values
        for _, tree in nodes_by_tree
    )


def is_linear_in(features: pd.DataFrame, target: pd.Series) -> bool:
    design_matrix = (
        (features / features.abs().max().replace(0, 1)).assign(intercept=1.0).values
    )
    return np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, target)[0], target, atol=1e-6
    )


def test_held_out_rows_do_not_leak_into_training(spark, small, tmp_path):
    before = to_pandas(training.train_default_model(spark, small), "row_id")
    extract = datasets.read(small, "customer_extract")
    perturbed = extract.to_pandas().iloc[::-1]
    perturbed.loc[
        perturbed.row_id.isin(held_out(before).index), ["now_age", "gender"]
    ] = [1e6, "unseen"]
    pq.write_table(
        pa.Table.from_pandas(perturbed, extract.schema, False),
        tmp_path / "customer_extract.parquet",
    )
    (tmp_path / "card_portfolio.parquet").symlink_to(f"{small}/card_portfolio.parquet")

    after = to_pandas(training.train_default_model(spark, str(tmp_path)), "row_id")
    pd.testing.assert_frame_equal(
        after[after.subset == "train"], before[before.subset == "train"]
    )
    assert not held_out(after).equals(held_out(before))


def test_training_raises_when_class_is_missing(spark, empty):
    with pytest.raises(ValueError, match="needs both classes"):
        training.train_default_model(spark, empty)


def test_train_from_source_systems(spark, large, tmp_path):
    scored = to_pandas(
        training.train_from_source_systems(spark, large, tmp_path), "account_num"
    )
    customer_view = read_output(
        find_latest_release(tmp_path / "customer_360"), "customer_view"
    ).drop(columns=list(MATCH_FLAG_COLS))
    customer_view = customer_view.set_index("account_num").sort_index()
    assert scored.label.equals(customer_view.defaulter.map({"No": 0, "Yes": 1}))
    assert (
        scored.subset.isna().equals(scored.label.isna())
        and scored.default_prob.between(0, 1).all()
    )
    assert brute_force_auc(held_out(scored).label, held_out(scored).default_prob) >= 0.6
    feature_cols = {
        entry["source_column"]
        for entry in read_output(tmp_path, "model_artifacts").inputs.item()
    }
    assert set(customer_view) - feature_cols == {
        "id_number",
        "defaulter",
        "short_payments",
        "late_payments",
    }


def test_baseline_logistic_study(spark, large, tmp_path):
    scored = to_pandas(
        training.baseline_logistic_study(spark, large, tmp_path), "baseline_id"
    )
    cleaned = (
        run_sql(labels_sql.CLEAN_BASELINE, large)
        .to_pandas()
        .set_index("baseline_id")
        .sort_index()
    )
    assert scored.label.equals(cleaned.label)
    assert (
        brute_force_auc(held_out(scored).label, held_out(scored).default_prob)
        >= MIN_AUC
    )
    probs = scored.default_prob[scored.default_prob.between(1e-6, 1 - 1e-6)]
    assert is_linear_in(
        cleaned.loc[probs.index, list(BASELINE_FEATURES)], np.log(probs / (1 - probs))
    )
    assert_reports_match_predictions(tmp_path, scored)
    assert read_output(tmp_path, "elimination_ranking").selected.tolist() == [True] * 7
    assert read_output(tmp_path, "coefficient_significance").notna().all(axis=None)
    assert read_output(tmp_path, "class_counts").query(
        "stage == 'after'"
    ).share.tolist() == [0.5, 0.5]


@pytest.fixture(scope="module")
def balanced(spark, small):
    return build_balanced_training_set(
        filter_train_rows(load_modelling_data(spark, small))
    )


def svm_dual_lower_bound(features: np.ndarray, signs: np.ndarray) -> float:
    """Return a lower bound on the linear SVM objective, using sequential minimal optimisation (SMO) on the dual."""
    dual_coefs = np.zeros(len(signs))
    weights = np.zeros(features.shape[1])
    while True:
        gradient = signs - features @ weights
        max_increase = (signs > 0) - dual_coefs
        max_decrease = (signs < 0) + dual_coefs
        i = np.where(max_increase > 1e-9, gradient, -np.inf).argmax()
        j = np.where(max_decrease > 1e-9, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 0.02:
            return signs @ dual_coefs - weights @ weights / 2
        diff = features[i] - features[j]
        step = min(
            (gradient[i] - gradient[j]) / (diff @ diff + 1e-12),
            max_increase[i],
            max_decrease[j],
        )
        dual_coefs[[i, j]] += step, -step
        weights += step * diff


@pytest.mark.parametrize("size", ["small", "large"])
def test_linear_svm_objective_is_within_one_percent_of_optimum(spark, request, size):
    training_set = build_balanced_training_set(
        filter_train_rows(load_modelling_data(spark, request.getfixturevalue(size)))
    )
    *weights, intercept = classifiers.fit_linear_svm(training_set).coefficients
    rows = to_pandas(training_set.rows)
    features = np.stack(rows.input_values)
    signs = 2.0 * rows.label.values - 1
    primal_objective = (1 - signs * (features @ weights + intercept)).clip(
        0
    ).sum() + np.dot(weights, weights) / 2
    assert 1 <= primal_objective / svm_dual_lower_bound(features, signs) <= 1.01


def test_validation_rows_do_not_leak_into_early_stopping_training_set(balanced):
    validation_rows = to_pandas(balanced.validation)
    all_rows = to_pandas(balanced.rows)
    train_rows = to_pandas(balanced.without_validation().rows)
    source_ids = {
        *train_rows.sample_no[~train_rows.synthetic],
        *train_rows.parent_id.dropna(),
        *train_rows.neighbour_id.dropna(),
    }
    assert source_ids == set(all_rows.sample_no[~all_rows.synthetic]) - set(
        validation_rows.row_id
    )
    assert validation_rows.label.nunique() == 2 and train_rows.synthetic.any()


def test_network_early_stopping_selects_best_validation_loss(balanced, monkeypatch):
    losses = iter([0.6, 0.7, 0.5, 0.4999, 0.55, 0.1])
    monkeypatch.setattr(classifiers, "balanced_log_loss", lambda *_: next(losses))
    assert (
        classifiers.fit_network(balanced).passes == 3 * classifiers.ITERATIONS_PER_STEP
    )


def scores_and_inputs(model, training_set) -> tuple[pd.DataFrame, pd.DataFrame]:
    scored = to_pandas(model.score(training_set.rows, "score"))
    return scored, pd.DataFrame(
        np.stack(scored.input_values), columns=training_set.preparation.names
    )


def test_forest_with_uneven_tree_batches_matches_exported_nodes(spark, balanced):
    forest = classifiers.fit_random_forest(balanced, trees=260, depth=3)
    scored, features = scores_and_inputs(forest, balanced)
    nodes = to_pandas(trees.forest_nodes(spark, forest, list(features)))
    np.testing.assert_allclose(
        scored.score, sum_leaf_values(nodes, features), atol=1e-12
    )
    assert nodes.groupby("tree_idx").leaf_value.sum().nunique() == 260
    assert "Exchange" not in get_executed_plan(forest.score(balanced.rows, "score"))


def test_boosted_trees_add_mean_leaf_residual_scaled_by_learning_rate(spark, balanced):
    booster = classifiers.fit_subsampled_boosting(balanced)
    scored, features = scores_and_inputs(booster, balanced)
    expected_scores = np.full(len(scored), 0.5)
    for _, tree in to_pandas(
        trees.booster_nodes(spark, booster, list(features))
    ).groupby("tree_idx"):
        step = (
            0.1
            * (scored.label - expected_scores)
            .groupby(predict_leaf_nodes(tree, features))
            .transform("mean")
            .values
        )
        np.testing.assert_allclose(sum_leaf_values(tree, features), step, atol=1e-12)
        expected_scores += step
    np.testing.assert_allclose(scored.score, expected_scores.clip(0, 1), atol=1e-12)


def test_rfe_sweep_evaluates_every_feature_count_on_same_test_set(spark, large):
    sweep = to_pandas(selection.rfe_sweep(spark, large), "n_features")
    test_rows = held_out(to_pandas(sampling.train_test_split(spark, large)))
    assert sorted(sweep.feature_added) == sorted(
        prepare_labelled_inputs(large).drop(columns="label")
    )
    assert sweep.index.tolist() == list(range(1, len(sweep) + 1))
    assert set(sweep.tp + sweep.fn) == {test_rows.label.sum()} and set(
        sweep.tn + sweep.fp
    ) == {(test_rows.label == 0).sum()}
    assert sweep.index[sweep.is_best].tolist() == [sweep.accuracy.idxmax()]
    assert sweep.test_auc.iloc[-1] >= MIN_AUC


def test_rfe_eliminates_informative_features_last(spark, planted):
    sweep = to_pandas(selection.rfe_sweep(spark, planted), "n_features")
    assert set(sweep.feature_added[:2]) == {"now_age", "avg_deposit_bal"}
    assert sweep.test_auc[2] > max(0.9, sweep.test_auc[1] + 0.03)


def test_network_learns_synthetic_signal_and_scores_duplicate_customers_identically(
    spark, planted
):
    scored = to_pandas(training.train_default_model(spark, planted))
    test_customers = held_out(scored).drop_duplicates("id_number")
    assert brute_force_auc(test_customers.label, test_customers.default_prob) > 0.85
    assert (scored.groupby("id_number").default_prob.nunique() == 1).all()


@pytest.mark.parametrize(
    "job", [training.train_from_source_systems, training.baseline_logistic_study]
)
def test_training_returns_valid_probabilities_for_edge_case_rows(spark, awkward, job):
    assert to_pandas(job(spark, awkward)).default_prob.between(0, 1).all()
