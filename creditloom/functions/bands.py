"""Labelled bins for salaries and default probabilities."""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import when

from creditloom.functions.numbers import as_column


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled intervals ``(lo, hi]``. Missing and out-of-range values map to null.

    A value on an edge falls in the lower band, as lending policy requires. This is the
    opposite of MLlib's ``Bucketizer``. ``include_lowest`` makes the first edge inclusive.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                f"{len(self.labels)} bands need {len(self.labels) + 1} edges."
            )
        if any(lo >= hi for lo, hi in pairwise(self.edges)):
            raise ValueError("Band edges must rise.")

    def label(self, value: Column | str) -> Column:
        """Return the label of the band containing ``value``."""
        value_col = as_column(value)
        lower_bound = self.edges[0]
        band = when(
            (
                value_col < lower_bound
                if self.include_lowest
                else value_col <= lower_bound
            ),
            None,
        )
        for upper_bound, label in zip(self.edges[1:], self.labels):
            band = band.when(value_col <= upper_bound, label)
        return band

    def numbered(self, number_col: str, label_col: str) -> list[dict]:
        """Return one report row per band, numbered from 1."""
        return [
            {number_col: number, label_col: label}
            for number, label in enumerate(self.labels, 1)
        ]


# Brackets for a cardholder's declared salary; labels are in thousands.
SALARY_BRACKETS = Bands(
    (-1, 20_000, 25_000, 30_000, 35_000, 40_000, 45_000, 50_000, math.inf),
    ("<=20", "21-25", "26-30", "31-35", "36-40", "41-45", "46-50", ">=50"),
)

# Estimated income bands, the rows of the limit policy matrix; labels are in thousands.
SALARY_BANDS = Bands(
    (
        -1,
        20_000,
        30_000,
        40_000,
        50_000,
        60_000,
        70_000,
        80_000,
        90_000,
        100_000,
        math.inf,
    ),
    (
        "<=20",
        ">20>30",
        ">30>40",
        ">40>50",
        ">50>60",
        ">60>70",
        ">70>80",
        ">80>90",
        ">90>100",
        ">100",
    ),
)

# Default probability bands, the columns of the limit policy matrix.
RISK_BANDS = Bands((0, 0.6, 0.8, 1), ("Low-Medium", "High", "Very High"))

# Default probability tiers for reporting.
RISK_TIERS = Bands(
    (-1, 0.2, 0.4, 0.6, 0.8, math.inf),
    ("Very Low Risk", "Low Risk", "Medium Risk", "High Risk", "Very High Risk"),
)
