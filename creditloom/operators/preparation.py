"""Feature preprocessing for customer rows: zero imputation, one-hot encoding and min-max scaling.

The feature layout and scaling bounds are fitted once and then frozen, so rows scored months later get
the same features in the same order, regardless of the categories and values they contain.
"""

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    least,
    lit,
)

from creditloom.columns import VECTOR_COL
from creditloom.functions.numbers import nan_to_null, zero_filled
from creditloom.operators.ordering import with_rank
from creditloom.operators.profiling import count_category_values
from creditloom.operators.tables import broadcast_if_small, require_columns, stack_rows
from creditloom.sources.tables import create_local_df

INPUT_SCHEMA = "source_column string, level_value string, lo double, hi double"

INPUT_CHECKS = ("missing", "unseen", "below_range", "above_range")


@dataclass(frozen=True)
class ModelInput:
    """A numeric column, or one level of a categorical column, with the bounds that scale it to [0, 1]."""

    source_column: str
    level_value: str | None = None
    lo: float | None = 0.0
    hi: float | None = 1.0

    @property
    def name(self) -> str:
        return (
            self.source_column
            if self.level_value is None
            else f"{self.source_column}_{self.level_value}"
        )

    def value(self) -> Column:
        """Return the scaled value without clipping. It is null only if the bounds were fitted on empty data."""
        if self.lo is None:
            return lit(None).cast("double")
        if self.level_value is None:
            raw = zero_filled(self.source_column)
        else:
            raw = col(self.source_column).eqNullSafe(self.level_value).cast("double")
        return (
            raw
            if (self.lo, self.hi) == (0.0, 1.0)
            else (raw - self.lo) / (self.hi - self.lo or 1.0)
        )


def _get_one_hot_source_column(entry: ModelInput) -> str | None:
    """Return the categorical source column if ``entry`` is an unscaled 0/1 indicator, otherwise None."""
    return (
        entry.source_column
        if entry.level_value is not None and (entry.lo, entry.hi) == (0.0, 1.0)
        else None
    )


def _one_hot_array(column: str, levels: Sequence[str]) -> Column:
    """One-hot encode ``column`` as an array. The expression tree does not grow with the number of levels."""
    levels_array = from_json(lit(json.dumps(levels)), "array<string>")
    index = coalesce(array_position(levels_array, col(column)), lit(0)).cast("int")
    runs = (0.0, index - 1), (1.0, least(index, lit(1))), (0.0, len(levels) - index)
    return concat(*[array_repeat(lit(flag), length) for flag, length in runs])


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessor that holds a model's inputs in feature vector order."""

    inputs: tuple[ModelInput, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "Preparation":
        """Fit min-max bounds for the numeric columns, followed by one indicator per categorical level."""
        return cls(
            fit_min_max_bounds(df, numeric_cols)
            + fit_category_levels(df, categorical_cols)
        )

    @property
    def names(self) -> list[str]:
        return [entry.name for entry in self.inputs]

    @property
    def source_columns(self) -> list[str]:
        return list(dict.fromkeys(entry.source_column for entry in self.inputs))

    @cached_property
    def _vector(self) -> Column:
        feature_arrays = [
            (
                _one_hot_array(column, [entry.level_value for entry in entries])
                if column
                else array(*map(ModelInput.value, entries))
            )
            for column, entries in groupby(self.inputs, _get_one_hot_source_column)
        ]
        return concat(array().cast("array<double>"), *feature_arrays)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the assembled feature vector as ``VECTOR_COL``."""
        require_columns(df, self.source_columns, "the model")
        return df.withColumn(VECTOR_COL, self._vector)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise to a DataFrame with one row per model input."""
        rows = [
            (position, *astuple(entry)) for position, entry in enumerate(self.inputs)
        ]
        return create_local_df(spark, rows, f"position int, {INPUT_SCHEMA}")

    @classmethod
    def from_table(cls, saved_df: DataFrame) -> "Preparation":
        """Deserialise a DataFrame produced by ``as_table``."""
        return cls(
            tuple(ModelInput(*fields) for _, *fields in sorted(saved_df.collect()))
        )


def fit_min_max_bounds(df: DataFrame, columns: Sequence[str]) -> tuple[ModelInput, ...]:
    """Compute each column's minimum and maximum after filling missing values with 0."""
    filled_df = df.select(*[zero_filled(name).alias(name) for name in columns])
    min_values, max_values = filled_df.agg(
        array(*map(F.min, columns)), array(*map(F.max, columns))
    ).first()
    return tuple(
        ModelInput(name, None, lo, hi)
        for name, lo, hi in zip(columns, min_values, max_values)
    )


def fit_category_levels(
    df: DataFrame, columns: Sequence[str]
) -> tuple[ModelInput, ...]:
    """Return one indicator per distinct non-null value of each column, sorted by name.

    The levels are collected to the driver, for use by a model that has one weight per level.
    """
    if not columns:
        return ()
    indicators = (
        ModelInput(level.column_name, level.level_value)
        for level in count_category_values(df, columns).collect()
    )
    return tuple(sorted(indicators, key=lambda indicator: indicator.name))


def build_level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same levels as ``fit_category_levels`` in the ``Preparation.as_table`` schema, without collecting."""
    levels_df = count_category_values(df, columns).withColumn(
        "name", concat_ws("_", "column_name", "level_value")
    )
    return with_rank(levels_df, [], ["name", "column_name"], "rank").select(
        (col("rank") - 1).cast("int").alias("position"),
        col("column_name").alias("source_column"),
        "level_value",
        lit(0.0).alias("lo"),
        lit(1.0).alias("hi"),
    )


def one_hot_encode_long(
    df: DataFrame, key: str, columns: Sequence[str], levels_df: DataFrame
) -> DataFrame:
    """One-hot encode in long format, with one ``flag`` per input row and ``indicator_name``.

    ``levels_df`` is the output of ``build_level_table``.
    """
    unpivoted_df = df.unpivot(key, list(columns), "source_column", "value")
    return unpivoted_df.join(broadcast_if_small(levels_df), "source_column").select(
        key,
        concat_ws("_", "source_column", "level_value").alias("indicator_name"),
        col("value").eqNullSafe(col("level_value")).cast("int").alias("flag"),
    )


def _build_input_check_aggs(
    column: str, entries: Sequence[ModelInput]
) -> dict[str, object]:
    levels = [entry.level_value for entry in entries if entry.level_value is not None]
    if levels:
        conditions = {
            "missing": col(column).isNull(),
            "unseen": ~col(column).isin(levels),
        }
    else:
        filled = zero_filled(column)
        lo = entries[0].lo
        hi = entries[0].hi
        conditions = {
            "missing": nan_to_null(column).isNull(),
            "below_range": filled < lo,
            "above_range": filled > hi,
        }
    return {
        check: count_if(conditions[check]) if check in conditions else 0
        for check in INPUT_CHECKS
    }


def check_inputs(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Count each feature's missing values, unseen categories and values outside the fitted bounds."""
    require_columns(df, preparation.source_columns, "the model")
    feature_aggs = [
        {
            "feature": name,
            **_build_input_check_aggs(
                name,
                [entry for entry in preparation.inputs if entry.source_column == name],
            ),
        }
        for name in preparation.source_columns
    ]
    return df.agg(stack_rows(feature_aggs))
