"""Validate correlations, approximate statistics and logistic regression against NumPy references."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from creditloom.columns import BASELINE_FEATURES, NUMERIC_CANDIDATES
from creditloom.operators import correlation, roc, scaling
from creditloom.plans import (
    evaluation,
    evaluation_sql,
    labels_sql,
    preparation,
    selection,
)
from creditloom.sources.tables import create_local_df
from tests import datasets
from tests.helpers import (
    brute_force_auc,
    to_pandas,
    prepare_labelled_inputs,
    run_sql,
    collect_sorted_tuples,
)


def fit_logistic_newton(design, labels, penalties, weights=1.0):
    """Fit L2-penalised logistic regression by Newton's method; return the coefficients and information matrix."""

    def objective(beta):
        return (
            np.sum(weights * np.logaddexp(0, (1 - 2 * labels) * (design @ beta)))
            + penalties @ beta**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = np.exp(-np.logaddexp(0, -design @ coefficients))
        information = design.T * (
            weights * probabilities * (1 - probabilities)
        ) @ design + np.diag(penalties)
        step = np.linalg.solve(
            information,
            weights * (probabilities - labels) @ design + penalties * coefficients,
        )
        while objective(coefficients - step) > objective(coefficients) + 1e-6:
            step /= 2
        coefficients -= step
    return coefficients, information


def fit_l2_reference(
    features: pd.DataFrame, labels: pd.Series, weights=1.0
) -> pd.Series:
    design = features.assign(**{"(intercept)": 1.0})
    penalties = np.append(np.ones(features.shape[1]), 0)
    return pd.Series(
        fit_logistic_newton(design.values, labels.values, penalties, weights)[0],
        design.columns,
    )


def make_vector_df(spark, vectors, labels):
    return spark.createDataFrame(
        pa.table({"label": labels, "input_values": list(np.array(vectors, float))})
    )


def student_t_tail_probability(t: float, dof: int) -> float:
    """Return the two-sided p-value by numerically integrating the Student's t density."""
    grid = np.linspace(abs(t), abs(t) + 40, 400_001)
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * np.trapezoid(
        np.exp(log_norm - (dof + 1) / 2 * np.log1p(grid**2 / dof)), grid
    )


def test_pearson_filter_matches_reference_on_candidate_features(spark, large):
    result_pdf = to_pandas(selection.pearson_filter(spark, large), "feature")
    input_pdf = prepare_labelled_inputs(large, NUMERIC_CANDIDATES)
    r = input_pdf[result_pdf.index].corrwith(input_pdf.label)
    t = r * np.sqrt((len(input_pdf) - 2) / (1 - r**2))
    p = np.array([student_t_tail_probability(value, len(input_pdf) - 2) for value in t])
    assert len(result_pdf) == 49 and set(result_pdf.n) == {len(input_pdf)}
    np.testing.assert_allclose(
        result_pdf[["r", "t_stat", "p_value"]], np.column_stack([r, t, p]), rtol=1e-6
    )
    assert (result_pdf.kept == (p <= 0.05)).all()


def test_pearson_filter_on_degenerate_columns(spark):
    rows = [(label, 0.1, -0.1 * label, None) for label in (0, 1, 0, 0, 1) * 11]
    df = create_local_df(
        spark, rows, "label int, constant double, perfect double, unused double"
    )
    assert collect_sorted_tuples(correlation.pearson_filter(df, df.columns[1:])) == [
        ("constant", 55, None, None, None, False),
        ("perfect", 55, -1.0, None, 0.0, True),
        ("unused", 55, None, None, None, False),
    ]
    for degenerate_df, n in (
        (df.limit(2), 2),
        (df.where("label = 0"), 33),
        (df.limit(0), 0),
    ):
        assert collect_sorted_tuples(
            correlation.pearson_filter(degenerate_df, ["perfect"])
        ) == [("perfect", n, None, None, None, False)]


@pytest.mark.parametrize("size", ["awkward", "large"])
def test_approximate_edges_are_observed_values_within_rank_tolerance(
    spark, request, size
):
    data_dir = request.getfixturevalue(size)
    edges_pdf = to_pandas(preparation.quantile_edges_approx(spark, data_dir))
    customers_pdf = (
        datasets.read(data_dir, "customer_extract")
        .to_pandas()[list(NUMERIC_CANDIDATES)]
        .fillna(0)
    )
    assert len(edges_pdf) == 49 * 9
    for feature, edge_no, edge, n in edges_pdf.itertuples(index=False):
        values = customers_pdf[feature].values
        assert n == len(values) and edge in values
        assert (values < edge).sum() <= (edge_no / 10 + 0.001) * n + 1
        assert (values <= edge).sum() >= (edge_no / 10 - 0.001) * n - 1


@pytest.mark.parametrize("rows", [1, 2, 1_000])
def test_exact_edges_interpolate_like_numpy(spark, rows):
    values = np.random.default_rng(rows).normal(size=rows).round(2)
    edges = scaling.compute_exact_bin_edges(
        spark.createDataFrame(pa.table({"x": values})), {"x": 7}
    )
    assert edges["x"] == pytest.approx(np.quantile(values, np.arange(1, 7) / 7))


@pytest.mark.parametrize("size", ["awkward", "large"])
def test_approximate_roc_curve_matches_exact_within_tolerance(spark, request, size):
    data_dir = request.getfixturevalue(size)
    approx_pdf = to_pandas(evaluation.roc_curve_approx(spark, data_dir)).sort_values(
        "fpr_pct"
    )
    exact_pdf = (
        run_sql(evaluation_sql.ROC_CURVE, data_dir)
        .sort_by("point_no")
        .to_pandas()
        .dropna(subset=["tpr", "fpr"])
    )
    assert set(approx_pdf.model_name) == set(exact_pdf.model_name)
    for name, exact in exact_pdf.groupby("model_name"):
        approx = approx_pdf[approx_pdf.model_name == name]
        assert (
            approx.fpr_pct.tolist() == list(range(101))
            and approx.tpr.is_monotonic_increasing
        )
        assert set(approx.evaluated) == {exact.tp.max() + exact.fp.max()}
        assert approx.roc_auc.values == pytest.approx(
            np.trapezoid(exact.tpr, exact.fpr), abs=0.001
        )
        fpr_plus_tpr = approx.fpr_pct / 100 + approx.tpr
        assert approx.tpr.values == pytest.approx(
            np.interp(fpr_plus_tpr, exact.fpr + exact.tpr, exact.tpr), abs=0.001
        )


def test_roc_auc_gives_half_credit_to_tied_scores(spark):
    labels = [0, 0, 0, 1, 1]
    scores = [0.1, 0.4, 0.6, 0.4, 0.9]
    scores_df = create_local_df(
        spark, zip("mmmmm", labels, scores), "model string, label int, score double"
    )
    assert collect_sorted_tuples(
        roc.roc_auc(roc.count_labels_by_score(scores_df, "model", "score"), "model")
    ) == [("m", 0.75)]
    assert brute_force_auc(labels, scores) == 0.75


def test_rfe_ranking_matches_refitting_from_scratch(spark, awkward):
    ranking_pdf = to_pandas(selection.rfe_ranking(spark, awkward), "feature")
    input_pdf = prepare_labelled_inputs(awkward, NUMERIC_CANDIDATES)
    labels = input_pdf.pop("label")
    expected = dict.fromkeys(input_pdf, 1)
    while input_pdf.shape[1] > 40:
        abs_coefficients = fit_l2_reference(input_pdf, labels)[:-1].abs()
        weakest_feature = max(
            abs_coefficients.index[abs_coefficients <= abs_coefficients.min() + 1e-4]
        )
        expected[weakest_feature] = input_pdf.shape[1] - 39
        del input_pdf[weakest_feature]
    assert ranking_pdf.rfe_rank.to_dict() == expected
    assert (ranking_pdf.selected == (ranking_pdf.rfe_rank == 1)).all()


def test_logit_summary_matches_reference_on_baseline_features(spark, large):
    summary_pdf = to_pandas(selection.logit_summary(spark, large), "feature").loc[
        list(BASELINE_FEATURES)
    ]
    input_pdf = run_sql(labels_sql.CLEAN_BASELINE, large).to_pandas()
    estimates, information = fit_logistic_newton(
        input_pdf[summary_pdf.index].to_numpy(float),
        input_pdf.label.values,
        np.zeros(7),
    )
    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in estimates / std_errors]
    margin = 1.959964 * std_errors
    expected = [
        estimates,
        std_errors,
        estimates / std_errors,
        p_values,
        estimates - margin,
        estimates + margin,
    ]
    np.testing.assert_allclose(summary_pdf.values.T, expected, rtol=1e-7)
