"""Model evaluation on unseen data: hold-out reports and cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from creditloom.columns import MODEL_NAME_COL
from creditloom.models.classifiers import Scorer, Trainer, predict
from creditloom.models.training_set import TrainingSet, build_balanced_training_set
from creditloom.operators import metrics, roc
from creditloom.operators.sampling import FitConcurrencyLimiter
from creditloom.operators.tables import fill_grid
from creditloom.runtime import checkpoint
from creditloom.settings import Settings


def fit_models(
    trainers: Mapping[str, Trainer], training: TrainingSet
) -> dict[str, Scorer]:
    """Fit several models in parallel, up to the training set's concurrency limit."""
    fit_tasks = [partial(trainer, training) for trainer in trainers.values()]
    return dict(zip(trainers, training.budget.run(fit_tasks)))


def predictions_per_model(
    scorers: Mapping[str, Scorer],
    prepared_df: DataFrame,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return one row per model and input row, with ``passthrough_cols``, ``score`` and ``predicted_status``."""
    prediction_dfs = [
        predict(scorer, prepared_df, "score").select(
            lit(name).alias(MODEL_NAME_COL),
            *passthrough_cols,
            "score",
            "predicted_status"
        )
        for name, scorer in scorers.items()
    ]
    return reduce(DataFrame.unionByName, prediction_dfs)


def build_label_reports(predictions_df: DataFrame) -> dict[str, DataFrame]:
    """Build the accuracy, confusion matrix and classification report per model, keyed by output name."""
    outcomes_df = checkpoint(metrics.count_outcomes(predictions_df, [MODEL_NAME_COL]))
    return {
        "test_accuracy": metrics.with_rates(outcomes_df),
        "confusion_matrix": metrics.confusion_matrix(outcomes_df, [MODEL_NAME_COL]),
        "classification_report": metrics.classification_report(
            outcomes_df, [MODEL_NAME_COL]
        ),
    }


def build_full_reports(
    predictions_df: DataFrame, score_col: str
) -> dict[str, DataFrame]:
    """Build the reports from ``build_label_reports`` plus each model's ROC curve and AUC."""
    label_counts_df = roc.count_labels_by_score(
        predictions_df, MODEL_NAME_COL, score_col
    )
    return build_label_reports(predictions_df) | {
        "roc_curve": roc.roc_curve(label_counts_df, MODEL_NAME_COL),
        "roc_auc": roc.roc_auc(label_counts_df, MODEL_NAME_COL),
    }


def out_of_fold_predictions(
    folds_df: DataFrame,
    trainers: Mapping[str, Trainer],
    n_folds: int,
    settings: Settings,
) -> DataFrame:
    """Predict each fold, using only the other folds for preprocessing, class balancing and training."""
    balanced_row_count = 2 * folds_df.count()
    limiter = FitConcurrencyLimiter(folds_df.sparkSession, balanced_row_count)

    def predict_fold(fold: int) -> DataFrame:
        in_fold = col("fold_idx") == fold
        training = replace(
            build_balanced_training_set(folds_df.filter(~in_fold), settings=settings),
            budget=limiter,
        )
        scorers = fit_models(trainers, training)
        holdout_df = training.preparation.apply(folds_df.filter(in_fold))
        return checkpoint(
            predictions_per_model(scorers, holdout_df, ["fold_idx", "row_id", "label"])
        )

    return reduce(
        DataFrame.unionByName,
        limiter.run([partial(predict_fold, fold) for fold in range(n_folds)]),
    )


def fold_scores(predictions_df: DataFrame, n_folds: int) -> DataFrame:
    """Return confusion counts and defaulter F1 per model and fold, with each model's mean F1 and ``chosen`` flag."""
    outcomes_df = metrics.count_outcomes(predictions_df, [MODEL_NAME_COL, "fold_idx"])
    fold_grid = [{"fold_idx": fold} for fold in range(n_folds)]
    scores_df = metrics.with_rates(
        fill_grid(
            outcomes_df, [MODEL_NAME_COL], fold_grid, dict.fromkeys(metrics.OUTCOMES, 0)
        )
    )
    # Round so that equal means tie regardless of floating-point summation order.
    mean_f1 = F.round(avg("f1").over(Window.partitionBy(MODEL_NAME_COL)), 12).alias(
        "mean_f1"
    )
    results_df = scores_df.select(
        MODEL_NAME_COL, "fold_idx", *metrics.OUTCOMES, "f1", mean_f1
    )
    return metrics.flag_best_candidate(results_df, "mean_f1", MODEL_NAME_COL, "chosen")
