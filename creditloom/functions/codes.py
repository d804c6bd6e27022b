"""Conversions between aging, default flags, labels, predictions and category codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, isnan, lit, try_element_at, when

from creditloom.columns import LABEL_CODES
from creditloom.functions.numbers import as_column


def encode_category(value: Column | str, codes: Mapping) -> Column:
    """Map a category to its code by exact match. Unknown values return null."""
    code_map = create_map(*[lit(item) for entry in codes.items() for item in entry])
    return try_element_at(code_map, as_column(value))


def default_flag(aging: Column | str, grace: int = 0) -> Column:
    """Return ``Yes`` if aging (30-day periods past due) exceeds ``grace``, else ``No``. Missing aging gives ``No``."""
    periods_past_due = as_column(aging)
    return when((periods_past_due > grace) & ~isnan(periods_past_due), "Yes").otherwise(
        "No"
    )


def encode_label(defaulter: Column | str) -> Column:
    """Encode ``Yes`` as 1, ``No`` as 0 and anything else as null, regardless of class frequency."""
    return encode_category(defaulter, LABEL_CODES)


def predicted_status(
    score: Column | str, cutoff: float = 0.5, tie_defaults: bool = False
) -> Column:
    """Return 1 if the score exceeds ``cutoff``, else 0. ``tie_defaults`` makes the cutoff inclusive."""
    score_col = as_column(score)
    return (score_col >= cutoff if tie_defaults else score_col > cutoff).cast("int")
