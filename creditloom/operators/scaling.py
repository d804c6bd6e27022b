"""Additional feature transformations: standardisation, L2 normalisation, quantile binning and categorical encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exists,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from creditloom.functions.codes import encode_category
from creditloom.functions.numbers import sum_columns, zero_filled
from creditloom.operators.ordering import with_running_totals, with_value_ranges
from creditloom.runtime import checkpoint

# Fixed integer codes for the known levels of each categorical feature.
CATEGORY_CODES = {
    "banking_group": {"Conventional": 1, "IBG": 2},
    "product_type": {"C": 1, "S": 2, "R": 3, "O": 4},
    "address_type": {"RESIDENCE": 1, "OFFICE": 2, "PERMANENT": 3, "TEMPORARY": 4},
}

# Accuracy for percentile_approx: the relative rank error of a bin edge is at most 1 / BIN_EDGE_ACCURACY.
BIN_EDGE_ACCURACY = 10_000


@dataclass(frozen=True)
class Standardiser:
    """Z-score scaler that stores each column's mean and population standard deviation."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardiser":
        """Compute each column's moments. A constant column is centred on its own value, so it scales to exactly 0."""
        agg_exprs = [
            struct(F.min(name), F.max(name), avg(name), stddev_pop(name))
            for name in columns
        ]
        stats = zip(columns, df.agg(*agg_exprs).first())
        return cls(
            {
                name: (lo, 1.0) if lo == hi else (mean, stddev)
                for name, (lo, hi, mean, stddev) in stats
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        return df.withColumns(
            {
                name: (col(name).cast("double") - mean) / stddev
                for name, (mean, stddev) in self.moments.items()
            }
        )


def l2_normalize(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Divide each row's values by their ``l2_norm``. Missing values are filled with 0, and all-zero rows stay zero."""
    filled = df.select(key, *[zero_filled(name).alias(name) for name in columns])
    with_norm = filled.withColumn(
        "l2_norm", sqrt(sum_columns(col(name) * col(name) for name in columns))
    )
    divisor = when(col("l2_norm") > 0, col("l2_norm")).otherwise(1.0)
    return with_norm.select(
        key, "l2_norm", *[(col(name) / divisor).alias(name) for name in columns]
    )


def encode_categories(
    codes: Mapping[str, Mapping[str, int]] = CATEGORY_CODES,
) -> list[Column]:
    """Return an integer-encoded ``<name>_code`` column for each feature in ``codes``."""
    return [
        encode_category(name, levels).alias(f"{name}_code")
        for name, levels in codes.items()
    ]


def _explode_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        posexplode(array(*map(zero_filled, columns))).alias("position", "value")
    )


def compute_exact_bin_edges(
    df: DataFrame, num_bins: Mapping[str, int]
) -> dict[str, list[float]]:
    """Compute exact inner edges of equal-frequency bins by linear interpolation, treating missing values as 0.

    Spark's exact ``percentile`` loads a whole column into one task. To avoid that, this counts each value,
    computes cumulative counts in parallel and collects only the two values around each edge.
    """
    max_rank = df.count() - 1
    if max_rank < 0:
        return {name: [] for name in num_bins}
    edge_ranks = {
        name: [divmod(max_rank * i, count) for i in range(1, count)]
        for name, count in num_bins.items()
    }
    ranks = sorted(
        {
            rank + offset
            for pairs in edge_ranks.values()
            for rank, _ in pairs
            for offset in (0, 1)
        }
    )

    counts = checkpoint(
        _explode_features(df, list(num_bins)).groupBy("position", "value").count()
    )
    ranked = with_running_totals(
        with_value_ranges(counts, col("value")),
        ["position"],
        ["value"],
        {"end": col("count")},
    )
    start = col("end") - col("count")
    end = col("end")
    contains_rank = exists(
        lit(ranks).cast("array<bigint>"), lambda rank: (start <= rank) & (rank < end)
    )
    boundary_rows = ranked.filter(contains_rank).collect()

    def interpolate_edge(position: int, rank: int, fraction: float) -> float:
        lower, upper = (
            min(
                row.value
                for row in boundary_rows
                if row.position == position and row.end > target_rank
            )
            for target_rank in (rank, min(rank + 1, max_rank))
        )
        return lower + (upper - lower) * fraction

    return {
        name: [
            interpolate_edge(position, rank, remainder / num_bins[name])
            for rank, remainder in edge_ranks[name]
        ]
        for position, name in enumerate(num_bins)
    }


def bin_number(col_name: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of edges at or below the column's value, treating missing values as 0."""
    value = zero_filled(col_name)
    return sum_columns([lit(0), *[(value >= edge).cast("int") for edge in edges]])


def compute_approx_bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Approximate each column's inner equal-frequency bin edges in one pass, using mergeable quantile sketches."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    quantiles = (
        _explode_features(df, columns)
        .groupBy("position")
        .agg(
            percentile_approx("value", probabilities, BIN_EDGE_ACCURACY).alias("edges"),
            F.count("*").alias("row_count"),
        )
    )
    return quantiles.select("*", posexplode("edges").alias("earlier", "edge")).select(
        lit(list(columns))[col("position")].alias("feature"),
        (col("earlier") + 1).alias("edge_no"),
        "edge",
        "row_count",
    )
