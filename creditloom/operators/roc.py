"""Per-group ROC curves and AUC for a score against a binary ``label``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lead,
    lit,
    max_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from creditloom.functions.codes import predicted_status
from creditloom.functions.numbers import sum_or_zero
from creditloom.functions.vectors import vector_literal
from creditloom.operators.metrics import OUTCOMES
from creditloom.operators.ordering import (
    RANGE_COL,
    with_running_totals,
    with_value_ranges,
)
from creditloom.runtime import checkpoint

# Number of quantiles per class in the approximate curve. Including the sketch's own rank error,
# this keeps TPR and FPR within 0.0004 of their exact values.
SKETCH_POINTS = 2_000
SKETCH_ACCURACY = 10_000


def count_labels_by_score(
    scored_df: DataFrame, group_col: str, score_col: str
) -> DataFrame:
    """Count ``bads`` and ``goods`` per distinct score, checkpointed as input to the exact ROC curve and AUC."""
    counts_df = scored_df.groupBy(group_col, col(score_col).alias("threshold")).agg(
        count_if(col("label") == 1).alias("bads"),
        count_if(col("label") == 0).alias("goods"),
    )
    return with_value_ranges(checkpoint(counts_df), -col("threshold"))


def confusion_counts_at_cutoff(
    counts_df: DataFrame, group_col: str, cutoff: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix without rescanning the scores. Scores above ``cutoff`` predict a default."""
    prediction = predicted_status("threshold", cutoff)
    outcome_aggs = [
        sum_or_zero(
            when(prediction == predicted, col("bads" if actual else "goods"))
        ).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return counts_df.groupBy(group_col).agg(*outcome_aggs)


def _with_cumulative_counts(
    counts_df: DataFrame, group_col: str, **sum_exprs: Column
) -> DataFrame:
    return with_running_totals(counts_df, [group_col], [desc("threshold")], sum_exprs)


def roc_auc(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact AUC per group, or null if either class is absent.

    AUC is the probability that a defaulter scores higher than a non-defaulter, with ties counting as half.
    """
    # Count pairs as decimals: they can overflow a long, and equal AUCs must compare equal.
    count_type = "decimal(18,0)"
    twice_concordant = F.sum(
        col("goods").cast(count_type) * (2 * col("tp") - col("bads")).cast(count_type)
    )
    total_pairs = F.sum("bads").cast(count_type) * F.sum("goods").cast(count_type)
    auc = try_divide(twice_concordant.cast("double"), 2 * total_pairs.cast("double"))
    return (
        _with_cumulative_counts(counts_df, group_col, tp=col("bads"))
        .groupBy(group_col)
        .agg(auc.alias("roc_auc"))
    )


def roc_curve(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Return the exact ROC curve: the origin as point 0, then one point per distinct score in descending order.

    ``is_corner`` marks the points to keep when simplifying the curve: the endpoints, and any point whose
    label counts differ from the next point's.
    """
    step = struct("bads", "goods")
    range_totals_df = counts_df.groupBy(group_col, RANGE_COL).agg(
        F.sum("bads").alias("bads"),
        F.sum("goods").alias("goods"),
        max_by(step, "threshold").alias("opening"),
    )
    group_window = Window.partitionBy(group_col)
    range_stats_df = range_totals_df.select(
        group_col,
        RANGE_COL,
        F.sum("bads").over(group_window).alias("all_bads"),
        F.sum("goods").over(group_window).alias("all_goods"),
        lead("opening").over(group_window.orderBy(RANGE_COL)).alias("next_opening"),
    )
    points_df = _with_cumulative_counts(
        counts_df.join(range_stats_df, [group_col, RANGE_COL]),
        group_col,
        point_no=lit(1),
        tp=col("bads"),
        fp=col("goods"),
    )
    range_window = Window.partitionBy(group_col, RANGE_COL).orderBy(desc("threshold"))
    next_step = coalesce(lead(step).over(range_window), col("next_opening"))
    is_first = col("point_no") == 1
    flagged_df = points_df.withColumn(
        "is_corner", is_first | ~step.eqNullSafe(next_step)
    )

    # Emit the first point twice, once as the origin, to avoid a second pass over the counts.
    is_origin = explode(when(is_first, lit([True, False])).otherwise(lit([False])))
    origin_values = {"point_no": 0, "threshold": None, "tp": 0, "fp": 0}
    curve_df = flagged_df.withColumn("origin", is_origin).withColumns(
        {
            name: when(col("origin"), value).otherwise(col(name))
            for name, value in origin_values.items()
        }
    )
    return curve_df.select(
        group_col,
        *origin_values,
        try_divide("tp", "all_bads").alias("tpr"),
        try_divide("fp", "all_goods").alias("fpr"),
        "is_corner",
    )


def roc_sketch(scored_df: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Approximate the AUC and the TPR at each integer FPR percentage in a single pass.

    Each class is summarised by a mergeable quantile sketch, so the input is never sorted and shuffle
    size does not grow with the row count. Groups missing either class are dropped.
    """
    probabilities = vector_literal(
        (i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)
    )
    sketches_df = scored_df.groupBy(group_col, "label").agg(
        percentile_approx(score_col, probabilities, SKETCH_ACCURACY).alias("quantiles"),
        count("*").alias("rows"),
    )
    group_window = Window.partitionBy(group_col)
    both_classes_df = sketches_df.withColumns(
        {
            "evaluated": F.sum("rows").over(group_window),
            "classes": count("*").over(group_window),
        }
    ).filter(col("classes") == 2)
    counts_df = (
        both_classes_df.withColumn("threshold", explode("quantiles"))
        .groupBy(group_col, "evaluated", "threshold")
        .agg(
            count_if(col("label") == 1).alias("bads"),
            count_if(col("label") == 0).alias("goods"),
        )
    )

    bads, goods, tp, fp = map(col, ("bads", "goods", "tp", "fp"))
    running_window = group_window.orderBy(desc("threshold"))
    segments_df = (
        counts_df.withColumns(
            {
                "tp": F.sum(bads).over(running_window),
                "fp": F.sum(goods).over(running_window),
            }
        )
        .filter(goods > 0)
        .withColumn(
            "roc_auc",
            F.sum(goods * (tp - bads / 2)).over(group_window) / SKETCH_POINTS**2,
        )
    )
    # Each segment covers the FPR percentages in [start, end), and the last segment also includes 100.
    points_per_percent = SKETCH_POINTS // 100
    target_fp = col("fpr_pct") * points_per_percent
    candidate_percents = sequence(
        floor((fp - goods) / points_per_percent), floor(fp / points_per_percent)
    )
    fpr_grid_df = segments_df.withColumn("fpr_pct", explode(candidate_percents)).filter(
        (target_fp >= fp - goods) & ((target_fp < fp) | (fp == SKETCH_POINTS))
    )
    tpr = (tp - bads * (fp - target_fp) / goods) / SKETCH_POINTS
    return fpr_grid_df.select(
        group_col, col("fpr_pct").cast("int"), tpr.alias("tpr"), "roc_auc", "evaluated"
    )
