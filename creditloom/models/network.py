"""Feed-forward networks stored as NumPy weights. Logistic regression is the special case with no hidden layers."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from creditloom.columns import VECTOR_COL
from creditloom.functions.vectors import to_matrix


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function, preserving accuracy in both tails."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def relu(values: np.ndarray) -> np.ndarray:
    """Clip negative values to 0."""
    return np.maximum(values, 0)


ACTIVATIONS = {"relu": relu, "sigmoid": sigmoid}


def weighted_sums(
    values: np.ndarray, weights: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Compute ``values @ weights + biases`` with the same floating-point rounding for every row.

    BLAS rounds differently at batch boundaries, which would give identical customers different scores.
    """
    return np.einsum("ri,ui->ru", values, np.ascontiguousarray(weights.T)) + biases


@dataclass(frozen=True, eq=False)
class Network:
    """A network with an (inputs, units) weight matrix and a bias vector per layer, ending in one logistic unit."""

    weights: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]
    activation: str = "relu"

    cutoff: ClassVar[float] = 0.5

    @classmethod
    def from_mllib(cls, pipeline_model: PipelineModel) -> "Network":
        """Build a network from a fitted pipeline of a standard scaler and a multilayer perceptron.

        The scaler is linear, so it is folded into the first layer. The two softmax outputs are equivalent to one
        logistic unit on the difference of their logits.
        """
        scaler, perceptron = pipeline_model.stages
        weights = []
        biases = []
        parameters = perceptron.weights.toArray()
        for n_inputs, n_units in pairwise(perceptron.getLayers()):
            layer_weights, bias, parameters = np.split(
                parameters, [n_inputs * n_units, (n_inputs + 1) * n_units]
            )
            weights.append(layer_weights.reshape(n_inputs, n_units))
            biases.append(bias)
        std = scaler.std.toArray()
        weights[0] = weights[0] / np.where(std > 0, std, np.inf)[:, None]
        biases[0] = biases[0] - scaler.mean.toArray() @ weights[0]
        weights[-1], biases[-1] = np.diff(weights[-1]), np.diff(biases[-1])
        return cls(tuple(weights), tuple(biases), "sigmoid")

    def forward_pass(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a (rows, features) matrix to each row's probability of default."""
        *hidden_layers, (output_weights, output_bias) = zip(self.weights, self.biases)
        activation_fn = ACTIVATIONS[self.activation]

        def forward(values: np.ndarray) -> np.ndarray:
            for weights, biases in hidden_layers:
                values = activation_fn(weighted_sums(values, weights, biases))
            return sigmoid(weighted_sums(values, output_weights, output_bias)[:, 0])

        return forward

    def probability(self) -> Column:
        """Return a column with the probability of default, computed from ``VECTOR_COL``."""
        forward = self.forward_pass()

        @arrow_udf("double")
        def network_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(forward(to_matrix(vectors)))

        return network_probability(VECTOR_COL)

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as ``output_col``."""
        return rows.withColumn(output_col, self.probability())
