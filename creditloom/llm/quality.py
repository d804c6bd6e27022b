"""Document quality scoring with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and metadata. Each has a linear weight and a short vector
of latent factors, and each pair interacts through the dot product of its vectors. The sum over all pairs equals half
the difference between the squared sum of the vectors and their sum of squares, so scoring is linear in text length.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from numbers import Number

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.llm.batches import apply_row_udf
from creditloom.llm.labelled import StratifiedSample, sigmoid
from creditloom.llm.shingles import run_start_mask, hash_words
from creditloom.runtime import broadcast_object

NUM_HASHED_FEATURES = 1 << 17

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    set(string.punctuation) - set(_PROSE_PUNCTUATION),
)
_BYTE_CLASSES = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    float,
)


def describe(text: str | None, *metadata: object) -> tuple[np.ndarray, np.ndarray]:
    """Extract a document's distinct hashed feature indices and its dense features.

    Numeric metadata values become log-scaled dense features. All other values are hashed like words.
    """
    data = (text or "").encode()
    words = data.lower().split()
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    hashes = hash_words(words)
    lengths = np.fromiter(map(len, words), int, len(words))
    word_counts = np.diff(
        np.flatnonzero(run_start_mask(np.sort(hashes))), append=len(words)
    )
    word_stats = (
        len(word_counts),
        word_counts.max(initial=0),
        (hashes[1:] == hashes[:-1]).sum(),
        (lengths <= 3).sum(),
    )
    line_stats = len(set(lines)), sum(
        line.endswith((b".", b"?", b'"')) for line in lines
    )
    numerics = [
        float(value) if isinstance(value, Number) and math.isfinite(value) else 0.0
        for value in metadata
    ]
    unscaled_features = (
        len(words),
        len(lines),
        len(data) / max(1, len(words)),
        *numerics,
    )
    dense_features = np.concatenate(
        [
            np.divide(word_stats, max(1, len(words))),
            np.divide(line_stats, max(1, len(lines))),
            _BYTE_CLASSES
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            / max(1, len(data)),
            np.arcsinh(unscaled_features),
        ]
    )
    categoricals = [
        f"{i} {value}".encode()
        for i, value in enumerate(metadata)
        if not isinstance(value, Number)
    ]
    hashed_features = np.sort(
        np.append(hashes, hash_words(categoricals)) % NUM_HASHED_FEATURES
    ).astype(np.int32)
    return hashed_features[run_start_mask(hashed_features)], dense_features


def margin_and_gradient(
    parameters: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the sum of linear and pairwise terms, and its gradient. Each parameter row is ``[weight, *factors]``."""
    scaled = parameters * values[:, None]
    sums = scaled.sum(axis=0)
    pairwise = (sums[1:] @ sums[1:] - np.square(scaled[:, 1:]).sum()) / 2
    partials = sums - scaled
    partials[:, 0] = 1
    return sums[0] + pairwise, partials * values[:, None]


@dataclass(frozen=True)
class Training:
    """AdaGrad settings for logistic loss. Training stops once validation loss improves by at most ``tolerance``."""

    rank: int = 8
    learning_rate: float = 0.05
    penalty: float = 1e-3
    tolerance: float = 1e-3
    validate_one_in: int = 8
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Parameters for the hashed features, dense features and bias term, plus dense feature scaling statistics."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    parameters: np.ndarray

    def probability(self, text: str | None, *metadata: object) -> float:
        """Return the predicted probability that a document has label 1."""
        indices, values = self._inputs(*describe(text, *metadata))
        return sigmoid(margin_and_gradient(self.parameters[indices], values)[0])

    def _inputs(
        self, hashed_features: np.ndarray, dense_features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a document's active feature indices and values. Hashed features are L2-normalised."""
        scaled = ((dense_features - self.centre) / self.spread).clip(-4, 4)
        values = np.concatenate(
            [
                np.full(len(hashed_features), max(1, len(hashed_features)) ** -0.5),
                scaled,
                [1],
            ]
        )
        return (
            np.append(
                hashed_features, np.arange(NUM_HASHED_FEATURES, len(self.parameters))
            ),
            values,
        )

    def _loss(self, examples: list[tuple]) -> float:
        losses = [
            weight
            * np.logaddexp(
                0,
                (1 - 2 * label)
                * margin_and_gradient(self.parameters[indices], values)[0],
            )
            for (indices, values), label, weight in examples
        ]
        return sum(losses) / max(1, len(losses))

    def train(self, rows: pd.DataFrame, training: Training) -> None:
        """Fit the parameters in place on rows of extracted features with a ``label`` and a ``weight``."""
        inputs = map(self._inputs, rows.hashed, rows.measurements)
        examples = list(
            zip(inputs, rows.label, rows.weight / rows.weight.mean(), strict=True)
        )
        train_examples = [
            example
            for i, example in enumerate(examples, 1)
            if i % training.validate_one_in
        ]
        validation_loss = partial(
            self._loss,
            examples[training.validate_one_in - 1 :: training.validate_one_in],
        )
        squared_grad_sums = np.full_like(self.parameters, 0.1)
        rng = np.random.default_rng(training.seed)
        previous_loss, loss = math.inf, validation_loss()
        while previous_loss - loss > training.tolerance:
            rng.shuffle(train_examples)
            for (indices, values), label, weight in train_examples:
                active_params = self.parameters[indices]
                margin, margin_gradient = margin_and_gradient(active_params, values)
                gradient = (
                    weight * (sigmoid(margin) - label) * margin_gradient
                    + training.penalty * active_params
                )
                squared_grad_sums[indices] = active_sums = (
                    squared_grad_sums[indices] + gradient**2
                )
                self.parameters[indices] = (
                    active_params
                    - training.learning_rate * gradient / np.sqrt(active_sums)
                )
            previous_loss, loss = loss, validation_loss()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    sample: StratifiedSample = StratifiedSample(),
    training: Training = Training(),
) -> QualityModel:
    """Fit a model on a bounded sample, extracting features on the executors. Without labels, scores are near 0.5."""
    metadata_columns = {f"metadata_{i}": col(name) for i, name in enumerate(metadata)}
    sampled = sample.draw(
        docs,
        labels,
        label,
        [column.alias(name) for name, column in metadata_columns.items()],
    )
    features = apply_row_udf(
        lambda: describe,
        "hashed array<int>, measurements array<double>",
        "text",
        *metadata_columns,
    )
    featurised = sampled.withColumn("of", features).select(
        "draw", "label", "weight", "of.*"
    )
    rows = featurised.toArrow().sort_by("draw").to_pandas()
    dense_features = np.stack(list(rows.measurements) or [describe(None, *metadata)[1]])
    shape = (NUM_HASHED_FEATURES + dense_features.shape[1] + 1, 1 + training.rank)
    init_params = (
        np.random.default_rng(training.seed).normal(0, 0.01, shape).astype(np.float32)
    )
    model = QualityModel(
        tuple(metadata),
        dense_features.mean(axis=0),
        dense_features.std(axis=0) + 0.01,
        init_params,
    )
    model.train(rows, training)
    return model


def with_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add or overwrite ``output`` with the predicted probability for each row's full ``text`` and metadata.

    Null text is scored as empty, and null metadata is its own category. No other columns are read, so ids may
    be null or duplicated, and duplicate rows get the same score. Empty input returns an empty DataFrame.
    """
    get_model = broadcast_object(docs.sparkSession, model)
    return docs.withColumn(
        output,
        apply_row_udf(
            lambda: get_model().probability, "double", "text", *model.metadata
        ),
    )
