"""Feature selection jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.columns import (
    BASELINE_FEATURES,
    NOMINAL_FEATURES,
    NUMERIC_CANDIDATES,
    VECTOR_COL,
)
from creditloom.functions.vectors import pack_vector
from creditloom.models import classifiers, comparison, elimination, logistic
from creditloom.models.training_set import (
    TrainingSet,
    build_balanced_training_set,
    build_unbalanced_training_set,
)
from creditloom.operators import correlation
from creditloom.operators.metrics import OUTCOMES
from creditloom.operators.oversampling import balancing_report
from creditloom.operators.preparation import Preparation, fit_category_levels
from creditloom.operators.profiling import value_counts
from creditloom.operators.sampling import (
    filter_test_rows,
    repartition_for_training,
    filter_train_rows,
)
from creditloom.plans.inputs import (
    load_baseline,
    labelled_customers,
    load_modelling_data,
)
from creditloom.runtime import checkpoint
from creditloom.sources.delimited import TAB
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table, create_local_df

CANDIDATE_COLUMNS = NOMINAL_FEATURES + NUMERIC_CANDIDATES

CANDIDATE_CLASSIFIERS = {
    "logistic": classifiers.fit_logistic,
    "linear_svm": classifiers.fit_linear_svm,
    "random_forest": classifiers.fit_random_forest,
}


def pearson_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric candidates whose Pearson correlation with default is significant at the 5% level."""
    return correlation.pearson_filter(
        labelled_customers(spark, data_dir), NUMERIC_CANDIDATES
    )


def logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of the baseline features in an unpenalised logistic regression."""
    baseline = load_baseline(spark, data_dir).select(
        "baseline_id", "label", pack_vector(BASELINE_FEATURES).alias(VECTOR_COL)
    )
    return logistic.significance(
        repartition_for_training(baseline, baseline.count(), ["baseline_id"]),
        BASELINE_FEATURES,
    )


def rfe_ranking(spark: SparkSession, data_dir: str, *, keep: int = 40) -> DataFrame:
    """Rank all candidate features by recursive feature elimination (RFE) with logistic regression."""
    labelled = load_modelling_data(spark, data_dir, CANDIDATE_COLUMNS)
    training_set = build_unbalanced_training_set(
        labelled, Preparation.fit(labelled, NUMERIC_CANDIDATES, NOMINAL_FEATURES)
    )
    training_set.counts.require_both()
    problem = logistic.LogisticProblem(training_set.rows, training_set.width)
    return elimination.elimination_ranking(
        problem, training_set.preparation.names, keep
    )


def rfe_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hold-out accuracy for every feature subset size, and flag the best one."""
    labelled = load_modelling_data(spark, data_dir)
    training_set = build_balanced_training_set(
        filter_train_rows(labelled),
        indicators=fit_category_levels(labelled, NOMINAL_FEATURES),
    )
    sweep = elimination.evaluate_feature_subsets(
        training_set, filter_test_rows(labelled)
    )
    return sweep.select(
        "n_features", "feature_added", *OUTCOMES, "accuracy", "test_auc", "is_best"
    )


def feature_selection_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trainers: Mapping[str, classifiers.Trainer] = CANDIDATE_CLASSIFIERS,
) -> DataFrame:
    """Filter candidate features by significance, rank them by RFE and evaluate classifiers on the best subset.

    Writes the best subset as ``selected_features``, along with the hold-out reports and predictions.
    """
    labelled = load_modelling_data(spark, data_dir, CANDIDATE_COLUMNS)
    significant_features = {
        row.feature
        for row in correlation.pearson_filter(labelled, NUMERIC_CANDIDATES)
        .filter("kept")
        .collect()
    }
    indicators = fit_category_levels(labelled, NOMINAL_FEATURES)
    numeric_features = [
        name for name in NUMERIC_CANDIDATES if name in significant_features
    ]
    training_set = build_balanced_training_set(
        filter_train_rows(labelled), numeric=numeric_features, indicators=indicators
    )

    sweep = elimination.evaluate_feature_subsets(
        training_set, filter_test_rows(labelled)
    )
    sweep_rows = sweep.collect()
    best_size = next(
        (row.n_features for row in sweep_rows if row.is_best), training_set.width
    )
    reduced_training_set = training_set.narrowed_to(
        {row.feature_added for row in sweep_rows if row.n_features <= best_size}
    )

    outputs = Outputs(spark, output_dir)
    _evaluate_classifiers(
        trainers, reduced_training_set, filter_test_rows(labelled), outputs
    )
    outputs.tables(
        nationality_counts=value_counts(
            read_table(spark, data_dir, "customer_extract"), ["nationality"]
        ),
        class_counts=balancing_report(training_set.rows),
        selected_features=reduced_training_set.preparation.as_table(spark),
    )
    candidates = create_local_df(
        spark,
        zip([*NUMERIC_CANDIDATES, *Preparation(indicators).names]),
        "feature string",
    )
    return candidates.join(
        sweep, col("feature") == col("feature_added"), "left"
    ).select(
        "feature",
        col("n_features").isNotNull().alias("passed_filter"),
        col("n_features").alias("keep_order"),
        col("accuracy").alias("test_accuracy"),
        "test_auc",
        col("feature").isin(reduced_training_set.preparation.names).alias("selected"),
    )


def _evaluate_classifiers(
    trainers: Mapping[str, classifiers.Trainer],
    training_set: TrainingSet,
    test_df: DataFrame,
    outputs: Outputs,
) -> None:
    """Fit each classifier, write its hold-out reports and export its hold-out predictions as tab-separated text."""
    scorers = comparison.fit_models(trainers, training_set)
    output_cols = ["row_id", "label", *training_set.preparation.source_columns]
    predictions = checkpoint(
        comparison.predictions_per_model(
            scorers, training_set.preparation.apply(test_df), output_cols
        )
    )
    outputs.text("test_predictions", predictions, TAB)
    outputs.tables(**comparison.build_label_reports(predictions))
