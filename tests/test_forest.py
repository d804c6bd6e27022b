"""Random forest tests using brute-force reference calculations. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from creditloom.columns import VECTOR_COL
from creditloom.models import classifiers
from creditloom.models.training_set import build_unbalanced_training_set
from creditloom.operators.preparation import ModelInput, Preparation
from creditloom.plans import inputs
from creditloom.sources.tables import create_local_df
from tests.helpers import brute_force_auc, to_pandas


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with only two features, so both are split candidates at every node."""
    rng = np.random.default_rng(0)
    amounts = rng.normal(size=600)
    loans = rng.integers(5, size=600) * 1.0
    labels = (amounts + loans / 2 + rng.normal(size=600) > 1).astype(int)
    rows = zip(
        range(600),
        map(str, range(600)),
        labels.tolist(),
        amounts.tolist(),
        loans.tolist(),
    )
    labelled_df = create_local_df(
        spark,
        rows,
        "row_id long, id_number string, label int, amount double, loans double",
    )
    return build_unbalanced_training_set(
        labelled_df, Preparation((ModelInput("amount"), ModelInput("loans")))
    )


def impurity(labels: np.ndarray, left_mask: np.ndarray) -> float:
    return sum(
        len(child) * child.var()
        for child in (labels[left_mask], labels[~left_mask])
        if len(child)
    )


def test_spark_job_count_does_not_grow_with_tree_count(spark, training):
    sc, job_counts = spark.sparkContext, []
    for num_trees in (10, 1_000):
        sc.setLocalProperty("spark.jobGroup.id", f"forest of {num_trees}")
        try:
            classifiers.fit_random_forest(training, num_trees, depth=2)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"forest of {num_trees}"))
        )
    assert 0 < job_counts[1] <= job_counts[0]


def test_scores_are_independent_of_partitioning_and_parallelism(
    spark, training, monkeypatch
):
    first_model = classifiers.fit_random_forest(training, 20, depth=2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    second_model = classifiers.fit_random_forest(
        replace(training, rows=training.rows.repartition(5)), 20, depth=2
    )
    scored_pdf = to_pandas(
        second_model.score(first_model.score(training.rows, "one"), "other").drop(
            VECTOR_COL
        )
    )
    assert (
        scored_pdf.one.equals(scored_pdf.other)
        and brute_force_auc(scored_pdf.label, scored_pdf.one) > 0.8
    )


def test_single_partition_input_is_repartitioned_before_scoring(spark, monkeypatch):
    labelled_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id AS row_id", "string(id) AS id_number", "0 AS label"
    )
    monkeypatch.setattr(inputs, "labelled_customers", lambda *_: labelled_df)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    modelling_df = inputs.load_modelling_data(spark, "", features=[])
    assert modelling_df.rdd.getNumPartitions() == 4 and sorted(
        to_pandas(modelling_df).row_id
    ) == list(range(40_000))
