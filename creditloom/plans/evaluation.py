"""Jobs that evaluate the models' logged probabilities against observed defaults."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import MODEL_NAME_COL
from creditloom.functions.codes import predicted_status
from creditloom.functions.numbers import sum_columns
from creditloom.operators import metrics, roc
from creditloom.operators.labels import default_labels, with_labels
from creditloom.sources.tables import read_table


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged scores to default labels, dropping scores with no probability or no matching card holder."""
    scores = read_table(spark, data_dir, "score_log").dropna(subset=["default_prob"])
    return with_labels(
        scores, default_labels(read_table(spark, data_dir, "card_portfolio"))
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = _read_labelled_scores(spark, data_dir).withColumn(
        "predicted_status", predicted_status("default_prob")
    )
    return metrics.count_outcomes(predictions, [MODEL_NAME_COL])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix against observed defaults."""
    return metrics.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), [MODEL_NAME_COL]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(
        _compute_confusion_counts(spark, data_dir), [MODEL_NAME_COL]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, flagging the corners that remain after dropping intermediate points."""
    return roc.roc_curve(
        roc.count_labels_by_score(
            _read_labelled_scores(spark, data_dir), MODEL_NAME_COL, "default_prob"
        ),
        MODEL_NAME_COL,
    )


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point ROC curve and approximate AUC for each model, without sorting the scores."""
    return roc.roc_sketch(
        _read_labelled_scores(spark, data_dir), MODEL_NAME_COL, "default_prob"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy, hard-label AUC and exact ROC AUC, and flag the best model by ROC AUC."""
    label_counts = roc.count_labels_by_score(
        _read_labelled_scores(spark, data_dir), MODEL_NAME_COL, "default_prob"
    )
    leaderboard = metrics.with_rates(
        roc.confusion_counts_at_cutoff(label_counts, MODEL_NAME_COL)
    ).join(roc.roc_auc(label_counts, MODEL_NAME_COL), MODEL_NAME_COL)
    return metrics.flag_best_candidate(
        leaderboard, "roc_auc", MODEL_NAME_COL, "is_best"
    ).select(
        MODEL_NAME_COL,
        sum_columns(metrics.OUTCOMES).alias("evaluated"),
        sum_columns(["tp", "fn"]).alias("defaulters"),
        "accuracy",
        "hard_label_auc",
        "roc_auc",
        "is_best",
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, precision and recall at cut-offs from 5% to 95%."""
    return metrics.evaluate_cutoffs(
        _read_labelled_scores(spark, data_dir), [MODEL_NAME_COL]
    )


def default_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed default rate per risk tier, to check that the tiers rank-order risk."""
    return metrics.default_rate_by_tier(
        _read_labelled_scores(spark, data_dir), [MODEL_NAME_COL]
    )
