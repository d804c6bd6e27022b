"""Select numeric features by the significance of their correlation with the default label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    java_method,
    lit,
    posexplode,
    product,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from creditloom.functions.numbers import zero_filled
from creditloom.sources.tables import create_local_df

SIGNIFICANCE = 0.05

# P-values below this are reported as 0.
MIN_P_VALUE = 1e-300


def _two_sided_p_value(unexplained_ratio: Column, degrees_of_freedom: Column) -> Column:
    """Compute the t-test p-value from ``1 - r^2`` with the incomplete beta function in Spark's bundled Commons Math."""
    beta_class = lit("org.apache.commons.math3.special.Beta")
    p_value = java_method(
        beta_class,
        lit("regularizedBeta"),
        unexplained_ratio,
        degrees_of_freedom / 2,
        lit(0.5),
    )
    return when(unexplained_ratio.isNotNull(), p_value.cast("double"))


def pearson_filter(
    df: DataFrame, feature_cols: Sequence[str], significance: float = SIGNIFICANCE
) -> DataFrame:
    """Return each feature's Pearson correlation with ``label``, its t-test, and a ``kept`` flag if significant.

    Missing values are treated as 0. With a binary label, r can be derived from the per-class means and
    variances. Unlike ``1 - r * r``, the within-class sum of squares stays exact when the correlation is perfect.
    """
    values_df = df.select(
        "label",
        posexplode(array(*map(zero_filled, feature_cols))).alias("position", "value"),
    )
    # Merging partial moments introduces rounding error, which must not give a constant column non-zero variance.
    is_constant = F.min("value") == F.max("value")
    class_stats_df = values_df.groupBy("position", "label").agg(
        count("*").alias("rows"),
        when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
        when(is_constant, 0.0).otherwise(var_pop("value")).alias("variance"),
    )
    class_size = col("rows")
    mean_diff = F.sum(col("mean") * (2 * col("label") - 1))
    feature_stats_df = class_stats_df.groupBy("position").agg(
        F.sum(class_size).alias("n"),
        F.sum(class_size * col("variance")).alias("within"),
        when(
            count("*") == 2, mean_diff * sqrt(product(class_size) / F.sum(class_size))
        ).alias("contrast"),
    )

    n, ss_within, contrast, p_value = map(col, ("n", "within", "contrast", "p_value"))
    ss_total = when(n >= 3, ss_within + contrast * contrast)
    features_df = create_local_df(
        df.sparkSession, enumerate(feature_cols), "position int, feature string"
    )
    results_df = features_df.join(feature_stats_df, "position", "left").select(
        "feature",
        coalesce(n, lit(0)).alias("n"),
        try_divide(contrast, sqrt(ss_total)).alias("r"),
        (contrast * sqrt(try_divide(n - 2, ss_within))).alias("t_stat"),
        _two_sided_p_value(try_divide(ss_within, ss_total), n - 2).alias("p_value"),
    )
    return results_df.withColumns(
        {
            "p_value": when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
            "kept": (p_value <= significance).eqNullSafe(True),
        }
    )
