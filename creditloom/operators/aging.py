"""Delinquency over time: roll rates between aging states and default labels for cardholder cohorts."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    trunc,
    when,
)

from creditloom.functions.bands import Bands
from creditloom.operators.labels import default_labels

# Boundaries are in 30-day periods past due; labels are in days.
AGING_STATES = Bands((-math.inf, 0, 1, 2, math.inf), ("current", "30", "60", "90+"))


def roll_rates(cards: DataFrame) -> DataFrame:
    """Count month-to-month state transitions as ``cards``, with their share of the starting state as ``roll_rate``.

    A card's monthly state is based on its worst aging, or is ``unknown`` if aging is missing. A card with no row
    in the next calendar month moves to ``absent``, even if it reappears. No transition starts in the latest month.
    """
    month = trunc("report_month", "month")
    from_month = col("from_month")
    state = coalesce(AGING_STATES.label(F.max("ag")), lit("unknown"))
    # Aggregate first so the window processes one row per card and month, regardless of duplicates.
    states_df = cards.groupBy("card_id", month.alias("from_month")).agg(
        state.alias("from_state")
    )
    window = Window.partitionBy("card_id").orderBy(from_month)
    next_state = when(
        lead(from_month).over(window) == add_months(from_month, 1),
        lead("from_state").over(window),
    )
    transitions_df = (
        states_df.withColumn("to_state", coalesce(next_state, lit("absent")))
        .groupBy("from_month", "from_state", "to_state")
        .agg(count("*").alias("cards"))
        .filter(from_month < cards.select(F.max(month)).scalar())
    )
    from_state_total = F.sum("cards").over(
        Window.partitionBy("from_month", "from_state")
    )
    return transitions_df.withColumn("roll_rate", col("cards") / from_state_total)


def label_holder_cohort(
    earlier_cards: DataFrame, later_cards: DataFrame, grace: int = 0
) -> DataFrame:
    """Return the ``label`` of each cardholder in ``later_cards``, excluding those who had already defaulted.

    ``known_before`` indicates whether the cardholder appears in ``earlier_cards``.
    """
    earlier_labels_df = default_labels(earlier_cards, grace).select(
        "person_id", col("label").alias("earlier_label")
    )
    return (
        default_labels(later_cards, grace)
        .join(earlier_labels_df, "person_id", "left")
        .filter(~col("earlier_label").eqNullSafe(1))
        .select("person_id", "label", isnotnull("earlier_label").alias("known_before"))
    )
