"""Recursive feature elimination (Guyon et al., 2002): fit, drop the weakest feature, and refit."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from creditloom.columns import VECTOR_COL
from creditloom.functions.vectors import to_matrix
from creditloom.models.logistic import LogisticFit, LogisticProblem
from creditloom.models.network import Network, sigmoid, weighted_sums
from creditloom.models.training_set import TrainingSet
from creditloom.operators import metrics, roc
from creditloom.runtime import checkpoint
from creditloom.sources.tables import create_local_df

# Coefficient magnitudes within this tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-4

# Number of speculative eliminations refitted together in the same passes over the data.
LOOK_AHEAD = 8


def _weakest_feature(fit: LogisticFit, feature_names: Sequence[str]) -> int:
    """Return the index of the feature with the smallest absolute coefficient. Ties go to the name that sorts last."""
    magnitudes = abs(fit.coefficients[:-1])
    return max(
        (
            term
            for term, magnitude in zip(fit.terms, magnitudes)
            if magnitude <= magnitudes.min() + TIE_TOLERANCE
        ),
        key=feature_names.__getitem__,
    )


def elimination_path(
    problem: LogisticProblem, feature_names: Sequence[str], n_selected: int = 0
) -> list[tuple[LogisticFit, str]]:
    """Return each fit with more than ``n_selected`` features, largest first, with the feature dropped from it.

    Upcoming eliminations are predicted from the last fit's Hessian and refitted as a batch. The exact refits
    then verify the predictions in order, and the search resumes at the first misprediction. This is equivalent
    to refitting after every elimination, but needs far fewer passes over the data.
    """
    path_length = len(feature_names) - n_selected
    fits = [problem.fit()] if path_length > 0 else []
    while len(fits) < path_length:
        speculative_fits = [fits[-1]]
        for _ in range(min(LOOK_AHEAD, path_length - len(fits))):
            speculative_fits.append(
                speculative_fits[-1].guess_without(
                    _weakest_feature(speculative_fits[-1], feature_names)
                )
            )
        for refit in problem.refine(speculative_fits[1:]):
            if _weakest_feature(fits[-1], feature_names) in refit.terms:
                break
            fits.append(refit)
    return [(fit, feature_names[_weakest_feature(fit, feature_names)]) for fit in fits]


def elimination_ranking(
    problem: LogisticProblem, feature_names: Sequence[str], n_selected: int
) -> DataFrame:
    """Rank features: ``rfe_rank`` is 1 for the ``n_selected`` retained, 2 for the last one dropped, and so on."""
    dropped = [name for _, name in elimination_path(problem, feature_names, n_selected)]
    ranks = {name: rank for rank, name in enumerate(reversed(dropped), 2)}
    rows = [(name, name not in ranks, ranks.get(name, 1)) for name in feature_names]
    return create_local_df(
        problem.rows.sparkSession,
        rows,
        "feature string, selected boolean, rfe_rank int",
    )


def _probabilities(models: Sequence[Network]) -> Column:
    """Return an array column with one predicted probability per logistic model."""
    weights = np.hstack([model.weights[0] for model in models])
    biases = np.hstack([model.biases[0] for model in models])

    @arrow_udf("array<double>")
    def logistic_probabilities(vectors: pa.Array) -> pa.Array:
        scores = sigmoid(weighted_sums(to_matrix(vectors), weights, biases))
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(biases)).cast(
            pa.list_(pa.float64())
        )

    return logistic_probabilities(VECTOR_COL)


def evaluate_feature_subsets(training: TrainingSet, holdout_df: DataFrame) -> DataFrame:
    """Compute hold-out metrics for the logistic model at each subset size along the elimination path.

    The subsets are nested, so a single path covers all sizes, and one pass scores them all.
    ``is_best`` flags the smallest subset with the highest accuracy.
    """
    problem = LogisticProblem(training.rows, training.width)
    fits, added_features = zip(
        *reversed(elimination_path(problem, training.preparation.names))
    )
    scores = _probabilities([fit.network(training.width) for fit in fits])
    scored_df = checkpoint(
        training.preparation.apply(holdout_df).select("label", scores.alias("scores"))
    )
    exploded_df = scored_df.select(
        "label", posexplode("scores").alias("smaller", "score")
    )
    label_counts_df = roc.count_labels_by_score(
        exploded_df.withColumn("n_features", col("smaller") + 1), "n_features", "score"
    )

    subsets_df = create_local_df(
        holdout_df.sparkSession,
        enumerate(added_features, 1),
        "n_features int, feature_added string",
    )
    outcomes_df = subsets_df.join(
        roc.confusion_counts_at_cutoff(label_counts_df, "n_features"),
        "n_features",
        "left",
    ).fillna(0)
    auc_df = roc.roc_auc(label_counts_df, "n_features").withColumnRenamed(
        "roc_auc", "test_auc"
    )
    results_df = metrics.with_rates(outcomes_df).join(auc_df, "n_features", "left")
    return metrics.flag_best_candidate(results_df, "accuracy", "n_features", "is_best")
