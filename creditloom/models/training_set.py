"""Training set construction. Everything is fitted on training rows only, to prevent leakage from hold-out data."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from creditloom.columns import NOMINAL_FEATURES, NUMERIC_FEATURES, VECTOR_COL
from creditloom.functions.draws import uniform
from creditloom.operators.oversampling import (
    select_original_samples,
    synthetic_row_count,
)
from creditloom.operators.preparation import (
    ModelInput,
    Preparation,
    fit_min_max_bounds,
    fit_category_levels,
)
from creditloom.operators.sampling import (
    ClassCounts,
    FitConcurrencyLimiter,
    repartition_for_training,
    tasks_per_pass,
)
from creditloom.settings import DEFAULT_SETTINGS, Settings

SAMPLE_KEY = ("synthetic", "sample_no")

# Fraction of training customers used as the validation set for early stopping.
VALIDATION_SHARE = 0.2


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``rows`` with a ``label`` and a ``VECTOR_COL``, and the preprocessing that produced them.

    ``validation`` holds the raw rows of a subset of the same customers; ``without_validation`` excludes them.
    """

    preparation: Preparation
    rows: DataFrame
    counts: ClassCounts
    validation: DataFrame
    budget: FitConcurrencyLimiter
    settings: Settings = DEFAULT_SETTINGS

    @property
    def width(self) -> int:
        return len(self.preparation.inputs)

    def features(self) -> DataFrame:
        """Return the ``label`` and ``features`` columns that MLlib expects."""
        return self.rows.select("label", array_to_vector(VECTOR_COL).alias("features"))

    def narrowed_to(self, feature_names: Collection[str]) -> "TrainingSet":
        """Return a copy with only the named features."""
        selected_inputs = {
            index: model_input
            for index, model_input in enumerate(self.preparation.inputs)
            if model_input.name in feature_names
        }
        if not selected_inputs:
            raise ValueError("A model needs at least one input.")
        selected_df = self.rows.withColumn(
            VECTOR_COL, array(*[col(VECTOR_COL)[index] for index in selected_inputs])
        )
        return replace(
            self,
            preparation=Preparation(tuple(selected_inputs.values())),
            rows=selected_df,
        )

    def without_validation(self) -> "TrainingSet":
        """Return a copy without the validation customers or any synthetic rows derived from them."""
        train_df = self.rows
        for source_row_id in (
            coalesce("parent_id", "sample_no"),
            coalesce("neighbour_id", "sample_no"),
        ):
            train_df = train_df.join(
                self.validation.select("row_id"), source_row_id == col("row_id"), "anti"
            )
        train_df = repartition_for_training(
            train_df, self.counts.total, SAMPLE_KEY, tasks_per_pass
        )
        return replace(self, rows=train_df, counts=ClassCounts.of(train_df))


def _build_training_set(
    train_df: DataFrame,
    preparation: Preparation,
    samples_df: DataFrame,
    counts: ClassCounts,
    settings: Settings,
) -> TrainingSet:
    selected_df = samples_df.select(
        *SAMPLE_KEY, "parent_id", "neighbour_id", "label", VECTOR_COL
    )
    repartitioned_df = repartition_for_training(
        selected_df, counts.total, SAMPLE_KEY, tasks_per_pass
    )
    validation_df = train_df.filter(
        uniform(settings.seed, "validation", "id_number") < VALIDATION_SHARE
    )
    return TrainingSet(
        preparation,
        repartitioned_df,
        counts,
        validation_df,
        FitConcurrencyLimiter(train_df.sparkSession, counts.total),
        settings,
    )


def build_unbalanced_training_set(
    labelled_df: DataFrame, preparation: Preparation
) -> TrainingSet:
    """Preprocess labelled rows into a training set without class balancing."""
    samples_df = select_original_samples(preparation.apply(labelled_df), "row_id")
    return _build_training_set(
        labelled_df,
        preparation,
        samples_df,
        ClassCounts.of(labelled_df),
        DEFAULT_SETTINGS,
    )


def build_balanced_training_set(
    train_df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    nominal: Sequence[str] = NOMINAL_FEATURES,
    indicators: tuple[ModelInput, ...] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainingSet:
    """Fit and apply preprocessing on ``train_df``, then balance the classes with k-means SMOTE.

    Rows must have a unique ``row_id``, an ``id_number`` and a ``label``. Pass ``indicators`` to use predefined
    category levels, such as those from a list of candidate or selected features.
    """
    original_counts = ClassCounts.of(train_df).require_both()
    levels = (
        fit_category_levels(train_df, nominal) if indicators is None else indicators
    )
    preparation = Preparation(fit_min_max_bounds(train_df, numeric) + levels)
    balanced_counts = ClassCounts(
        original_counts.goods,
        original_counts.bads + synthetic_row_count(original_counts),
    )
    return _build_training_set(
        train_df,
        preparation,
        settings.balanced(preparation.apply(train_df), original_counts),
        balanced_counts,
        settings,
    )
