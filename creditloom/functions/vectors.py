"""Helpers for ``array<double>`` feature vectors and their conversion to NumPy in Arrow UDFs."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, col, expr, lit, zip_with

from creditloom.functions.numbers import as_column


def vector_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite values in one JVM call; ``lit`` would make several per element."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def pack_vector(column_names: Sequence[str]) -> Column:
    """Assemble the named columns into a vector."""
    return array(*[col(name).cast("double") for name in column_names])


def unpack_vector(vector: Column | str, column_names: Sequence[str]) -> list[Column]:
    """Split a vector into one named column per element."""
    return [
        as_column(vector)[index].alias(name) for index, name in enumerate(column_names)
    ]


def between(start: Column | str, end: Column | str, fraction: Column | str) -> Column:
    """Linearly interpolate from vector ``start`` to vector ``end`` by ``fraction``."""
    return zip_with(start, end, lambda a, b: a + as_column(fraction) * (b - a))


def element_sum(vector: Column | str) -> Column:
    """Return the sum of a vector's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def linear_predictor(vector: Column | str, coefficients: Sequence[float]) -> Column:
    """Return the dot product of the vector and the weights, plus the intercept (the last coefficient)."""
    *weights, intercept = coefficients
    return element_sum(
        zip_with(vector, vector_literal(weights), lambda value, weight: value * weight)
    ) + float(intercept)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return element_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to an ``(n_rows, n_features)`` matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
