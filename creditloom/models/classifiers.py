"""Candidate classifiers. Each trainer takes a training set and returns a fitted ``Scorer``."""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from creditloom.columns import VECTOR_COL
from creditloom.functions.codes import predicted_status
from creditloom.functions.numbers import sum_columns
from creditloom.models.booster import Booster
from creditloom.models.forest import Forest
from creditloom.models.logistic import LogisticProblem
from creditloom.models.margin import MarginModel
from creditloom.models.network import Network
from creditloom.models.training_set import TrainingSet
from creditloom.runtime import checkpoint

log = logging.getLogger(__name__)

# Early stopping: evaluate the network every ITERATIONS_PER_STEP iterations, and stop once the validation loss
# has not improved by MIN_IMPROVEMENT for EARLY_STOPPING_PATIENCE iterations.
ITERATIONS_PER_STEP = 5
EARLY_STOPPING_PATIENCE = 10
MIN_IMPROVEMENT = 1e-3


class Scorer(Protocol):
    """A fitted model that scores rows with a ``VECTOR_COL``. A score above ``cutoff`` predicts a default."""

    cutoff: float

    def score(self, rows: DataFrame, output_col: str) -> DataFrame: ...


Trainer = Callable[[TrainingSet], Scorer]


@dataclass(frozen=True, eq=False)
class MllibScorer:
    """An MLlib model and the expression that extracts a score from its output columns.

    ``passes`` is the number of training iterations when early stopping is used.
    """

    model: Model
    output: Column
    cutoff: float = 0.5
    passes: int | None = None

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        features_df = rows.withColumn("features", array_to_vector(VECTOR_COL))
        return self.model.transform(features_df).select(
            *rows.columns, self.output.alias(output_col)
        )


def fit_mllib(classifier: Estimator, training: TrainingSet) -> MllibScorer:
    """Fit any probabilistic MLlib classifier. Bind the first argument to get a ``Trainer``."""
    return MllibScorer(
        classifier.fit(training.features()), vector_to_array("probability")[1]
    )


def fit_logistic(training: TrainingSet) -> Network:
    """Fit a logistic regression with an L2 penalty of strength 1."""
    return LogisticProblem(training.rows, training.width).network()


def fit_weighted_logistic(training: TrainingSet) -> Network:
    """Fit the same model as ``fit_logistic`` with balanced class weights."""
    weights = training.counts.balancing_weights
    return LogisticProblem(
        training.rows, training.width, class_weights=weights
    ).network()


def _fit_network_incrementally(training: TrainingSet) -> Iterator[MllibScorer]:
    """Train the network, yielding the model after every ``ITERATIONS_PER_STEP`` iterations.

    Min-max scaling leaves heavy-tailed amounts concentrated near 0, where L-BFGS converges slowly. Training
    therefore uses z-scores, and ``Network.from_mllib`` folds the scaler into the first layer.
    """
    features_df = training.features()
    settings = training.settings
    iterations = 0
    scaler = StandardScaler(
        withMean=True, inputCol="features", outputCol="z_scores"
    ).fit(features_df)
    perceptron = MultilayerPerceptronClassifier(
        featuresCol="z_scores",
        layers=[training.width, *settings.hidden_units, 2],
        seed=settings.network_seed,
        maxIter=ITERATIONS_PER_STEP,
    )
    scaled_df = scaler.transform(features_df).select("label", "z_scores").persist()
    try:
        while True:
            model, iterations = (
                perceptron.fit(scaled_df),
                iterations + ITERATIONS_PER_STEP,
            )
            yield MllibScorer(
                PipelineModel([scaler, model]),
                vector_to_array("probability")[1],
                passes=iterations,
            )
            perceptron.setInitialWeights(model.weights)
    finally:
        scaled_df.unpersist()


def balanced_log_loss(scorer: Scorer, rows: DataFrame) -> float:
    """Return the mean log loss on preprocessed rows, weighting both classes equally, or 0 for empty input."""
    true_class_prob = greatest(F.abs(1 - col("label") - col("score")), lit(1e-15))
    class_losses = (
        scorer.score(rows, "score")
        .groupBy("label")
        .agg(avg(-F.log(true_class_prob)))
        .collect()
    )
    return sum(loss / len(class_losses) for _, loss in class_losses)


def find_best_iteration(training: TrainingSet) -> int:
    """Return the iteration count with the best validation loss, holding validation customers out of training."""
    train_split = training.without_validation()
    best_iteration = ITERATIONS_PER_STEP
    best_loss = math.inf
    if not all(train_split.counts):
        log.warning(
            "Too few people to validate the network on; it stops after %d passes.",
            best_iteration,
        )
        return best_iteration
    validation_df = checkpoint(
        training.preparation.apply(training.validation).select("label", VECTOR_COL)
    )
    for network in _fit_network_incrementally(train_split):
        if (
            loss := balanced_log_loss(network, validation_df)
        ) < best_loss - MIN_IMPROVEMENT:
            best_iteration, best_loss = network.passes, loss
        elif network.passes >= best_iteration + EARLY_STOPPING_PATIENCE:
            log.info(
                "The network stops after %d passes, at a validation loss of %.4f.",
                best_iteration,
                best_loss,
            )
            return best_iteration


def fit_network(training: TrainingSet) -> MllibScorer:
    """Fit the production model, a perceptron, on all rows for the iteration count from ``find_best_iteration``.

    MLlib's perceptron has no regularization, so it relies on early stopping to avoid overfitting synthetic defaulters.
    """
    best_iteration = find_best_iteration(training)
    return next(
        network
        for network in _fit_network_incrementally(training)
        if network.passes == best_iteration
    )


def fit_linear_svm(training: TrainingSet) -> MarginModel:
    """Fit a linear SVM minimizing total hinge loss plus half the squared L2 norm. The score is a signed margin."""
    return MarginModel.fit(training)


def fit_random_forest(
    training: TrainingSet, trees: int = 1_000, depth: int = 10
) -> Forest:
    """Fit a random forest that considers sqrt(n_features) features per split."""
    return Forest.fit(training, trees, depth, seed=0)


def fit_gradient_boosting(training: TrainingSet, trees: int = 100) -> MllibScorer:
    """Fit gradient-boosted trees of depth 3 with log loss and a learning rate of 0.1."""
    return fit_mllib(
        GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.1, seed=0), training
    )


def fit_subsampled_boosting(training: TrainingSet) -> Booster:
    """Fit 10 boosted trees of depth 5 with squared error, a learning rate of 0.1 and 30% of features per split."""
    return Booster.fit(training, trees=10, depth=5, rate=0.1, input_share=0.3)


def predict(
    scorer: Scorer, rows: DataFrame, output_col: str = "default_prob"
) -> DataFrame:
    """Add the model's score as ``output_col`` and its predicted label as ``predicted_status``."""
    return scorer.score(rows, output_col).withColumn(
        "predicted_status", predicted_status(output_col, scorer.cutoff)
    )


def majority_vote(scorers: Mapping[str, Scorer], rows: DataFrame) -> DataFrame:
    """Add a predicted label column named after each model, and the majority label as ``predicted_status``."""
    for name, scorer in scorers.items():
        rows = scorer.score(rows, name).withColumn(
            name, predicted_status(name, scorer.cutoff)
        )
    return rows.withColumn(
        "predicted_status", predicted_status(sum_columns(scorers), len(scorers) / 2)
    )
