"""Feature importance for a saved model by mean ablation: replacing one feature at a time with its mean.

Each task scores all variants of a row together, so rows are sent to Python once and never duplicated per feature.
Only a few aggregates per feature are shuffled, plus the distinct scores of the labelled rows for the AUC.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    when,
)

from creditloom.columns import VECTOR_COL
from creditloom.functions.bands import RISK_TIERS
from creditloom.functions.vectors import to_matrix
from creditloom.models.artifacts import SavedModel
from creditloom.operators import roc
from creditloom.operators.preparation import Preparation
from creditloom.sources.tables import create_local_df

# Smaller shifts are floating-point error in the mean of a constant feature.
MIN_SCORE_SHIFT = 1e-12

# Index of the variant with no ablation. It is followed by one variant per feature.
_BASELINE_VARIANT = 0


def _input_means(customers_df: DataFrame, preparation: Preparation) -> np.ndarray:
    exploded_df = preparation.apply(customers_df).select(
        posexplode(VECTOR_COL).alias("position", "value")
    )
    means = dict(exploded_df.groupBy("position").agg(avg("value")).collect())
    return np.array(
        [means.get(position, 0.0) for position in range(len(preparation.inputs))]
    )


def _score_variants(
    customers_df: DataFrame,
    model: SavedModel,
    means: np.ndarray,
    *passthrough_cols: str
) -> DataFrame:
    """Return the baseline (``original``) and ablated (``held``) probability per customer and ``variant``."""
    source_cols = np.array(
        [model_input.source_column for model_input in model.preparation.inputs]
    )
    masks = [
        np.zeros(len(source_cols), bool),
        *[source_cols == feature for feature in model.preparation.source_columns],
    ]
    forward = model.network.forward_pass()

    # Run a full forward pass per variant, so that rows differing only in the ablated feature tie exactly.
    @arrow_udf("array<double>")
    def variant_probabilities(vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors)
        scores = np.column_stack(
            [forward(np.where(mask, means, values)) for mask in masks]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, len(masks)), scores.ravel()
        )

    scored_df = model.preparation.apply(customers_df).select(
        *passthrough_cols, variant_probabilities(VECTOR_COL).alias("scores")
    )
    with_baseline_df = scored_df.withColumn(
        "original", col("scores")[_BASELINE_VARIANT]
    )
    return with_baseline_df.select(
        *passthrough_cols,
        "original",
        posexplode_outer("scores").alias("variant", "held")
    )


def feature_ablation_effects(
    model: SavedModel, customers_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Measure how ablating each feature changes scores and risk tiers on ``customers_df`` and AUC on ``labelled_df``.

    All levels of a categorical feature are ablated together, each set to its frequency among the customers. Shifts
    are 0 if there are no customers, and AUCs are null unless both classes are present. Ties are ranked by name.
    """
    means = _input_means(customers_df, model.preparation)
    shifts_df = (
        _score_variants(customers_df, model, means)
        .groupBy("variant")
        .agg(
            avg(F.abs(col("held") - col("original"))).alias("shift"),
            count_if(RISK_TIERS.label("held") != RISK_TIERS.label("original")).alias(
                "changes"
            ),
        )
    )
    auc_df = roc.roc_auc(
        roc.count_labels_by_score(
            _score_variants(labelled_df, model, means, "label"), "variant", "held"
        ),
        "variant",
    )
    variants = enumerate([None, *model.preparation.source_columns])
    features_df = create_local_df(
        customers_df.sparkSession, variants, "variant int, feature string"
    )

    # From here on there is one row per variant.
    is_baseline = col("variant") == _BASELINE_VARIANT
    return (
        features_df.join(shifts_df, "variant", "left")
        .join(auc_df, "variant", "left")
        .withColumn(
            "base_auc",
            F.max(when(is_baseline, col("roc_auc"))).over(Window.partitionBy()),
        )
        .filter(~is_baseline)
        .withColumn(
            "mean_shift",
            when(col("shift") >= MIN_SCORE_SHIFT, col("shift")).otherwise(0.0),
        )
        .select(
            "feature",
            "mean_shift",
            coalesce("changes", lit(0)).alias("tier_changes"),
            row_number()
            .over(Window.orderBy(desc("mean_shift"), "feature"))
            .alias("importance_rank"),
            "base_auc",
            col("roc_auc").alias("held_auc"),
        )
    )
