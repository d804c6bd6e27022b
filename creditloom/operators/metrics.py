"""Binary classification metrics.

The input has a 0/1 ``label`` and a ``predicted_status`` or ``default_prob``. It is aggregated to a few
counts per group in a single pass, and every report is derived from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from creditloom.functions.bands import RISK_TIERS, Bands
from creditloom.functions.codes import predicted_status
from creditloom.functions.numbers import sum_columns, ratio_or_zero
from creditloom.operators.tables import fill_grid, stack_rows
from creditloom.runtime import checkpoint

# The (actual, predicted) labels for each confusion matrix cell; 1 is a default.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

CUTOFF_PERCENTS = tuple(range(5, 100, 5))


def outcome_counts(prediction_col: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregate expressions for a predicted label column."""
    return [
        count_if((col("label") == actual) & (prediction_col == predicted)).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def count_outcomes(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of confusion matrix counts per group."""
    return predictions_df.groupBy(*group_cols).agg(
        *outcome_counts(col("predicted_status"))
    )


def with_rates(outcomes_df: DataFrame) -> DataFrame:
    """Add accuracy, F1 for the defaulter class, and hard-label AUC (the mean recall of both classes)."""
    tp, fp, tn, fn = map(col, OUTCOMES)
    return outcomes_df.withColumns(
        {
            "accuracy": try_divide(tp + tn, sum_columns(OUTCOMES)),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "hard_label_auc": (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
        }
    )


def confusion_matrix(
    outcomes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the outcome counts into four rows per group, keyed by ``actual`` and ``predicted``."""
    cells = (
        {"actual": actual, "predicted": predicted, "row_count": col(name)}
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return outcomes_df.select(*group_cols, stack_rows(cells))


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def classification_report(
    outcomes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and support for both classes, with macro and weighted averages."""
    tp, fp, tn, fn = map(col, OUTCOMES)
    neg_scores = _class_scores(tn, fn, fp)
    pos_scores = _class_scores(tp, fp, fn)
    num_neg, num_pos = tn + fp, tp + fn
    macro = {name: (neg_scores[name] + pos_scores[name]) / 2 for name in neg_scores}
    weighted = {
        name: ratio_or_zero(
            neg_scores[name] * num_neg + pos_scores[name] * num_pos, num_neg + num_pos
        )
        for name in neg_scores
    }
    report_rows = [
        {"report_line": "0", **neg_scores, "support": num_neg},
        {"report_line": "1", **pos_scores, "support": num_pos},
        {"report_line": "macro", **macro, "support": num_neg + num_pos},
        {"report_line": "weighted", **weighted, "support": num_neg + num_pos},
    ]
    return outcomes_df.select(*group_cols, stack_rows(report_rows))


def evaluate_cutoffs(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    cutoff_percents: Sequence[int] = CUTOFF_PERCENTS,
) -> DataFrame:
    """Compute confusion matrix counts, precision and recall at each probability cut-off.

    A probability at or above the cut-off predicts a default. Each row is counted once, under the highest
    cut-off it meets, and a cumulative sum gives the counts for lower cut-offs.
    """
    cutoff_exprs = [
        when(
            predicted_status("default_prob", percent / 100, tie_defaults=True) == 1,
            percent,
        )
        for percent in sorted(cutoff_percents, reverse=True)
    ]
    counts_df = scored_df.groupBy(
        *group_cols, coalesce(*cutoff_exprs).alias("cutoff_pct")
    ).agg(
        count_if(col("label") == 1).alias("bads"),
        count_if(col("label") == 0).alias("goods"),
    )
    grid_df = fill_grid(
        counts_df,
        group_cols,
        [{"cutoff_pct": percent} for percent in cutoff_percents],
        {"bads": 0, "goods": 0},
        F.sum("bads").alias("all_bads"),
        F.sum("goods").alias("all_goods"),
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("cutoff_pct"))
    cumulative_df = grid_df.withColumns(
        {"tp": F.sum("bads").over(window), "fp": F.sum("goods").over(window)}
    )
    tp, fp = col("tp"), col("fp")
    return cumulative_df.select(
        *group_cols,
        "cutoff_pct",
        tp,
        fp,
        (col("all_goods") - fp).alias("tn"),
        (col("all_bads") - tp).alias("fn"),
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, "all_bads").alias("recall_score"),
    )


def default_rate_by_tier(
    scored_df: DataFrame, group_cols: Sequence[str] = (), tiers: Bands = RISK_TIERS
) -> DataFrame:
    """Return the observed default rate and mean predicted probability for each risk tier."""
    tier_stats_df = scored_df.groupBy(
        *group_cols, tiers.label("default_prob").alias("risk_category")
    ).agg(
        count("*").alias("evaluated"),
        F.sum("label").alias("defaulters"),
        avg("label").alias("default_rate"),
        avg("default_prob").alias("avg_default_prob"),
    )
    fill_values = {
        "evaluated": 0,
        "defaulters": 0,
        "default_rate": None,
        "avg_default_prob": None,
    }
    return fill_grid(
        tier_stats_df,
        group_cols,
        tiers.numbered("tier_no", "risk_category"),
        fill_values,
    )


def flag_best_candidate(
    report_df: DataFrame, score_col: str, candidate_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for the rows of the candidate with the highest non-null score.

    Ties are broken by ascending ``candidate_col``.
    """
    checkpointed_df = checkpoint(report_df)
    best_row = (
        checkpointed_df.dropna(subset=[score_col])
        .orderBy(desc(score_col), candidate_col)
        .first()
    )
    return checkpointed_df.withColumn(
        flag_col,
        (
            lit(False)
            if best_row is None
            else col(candidate_col) == best_row[candidate_col]
        ),
    )
