"""Data profiling: missing values, category frequencies and score distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    posexplode,
    when,
)

from creditloom.functions.numbers import nan_to_null
from creditloom.operators.ordering import with_rank
from creditloom.operators.tables import FLOAT_TYPES, broadcast_if_small, fill_grid


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and missing (null or NaN) count in a single scan."""
    names, dtypes = map(list, zip(*df.dtypes))
    non_missing_counts = [
        count(nan_to_null(name) if dtype in FLOAT_TYPES else name)
        for name, dtype in df.dtypes
    ]
    counts_df = df.agg(
        count("*").alias("rows"), array(*non_missing_counts).alias("present")
    )
    position = col("column_pos")
    return counts_df.select(
        "rows", posexplode("present").alias("column_pos", "non_missing")
    ).select(
        lit(names)[position].alias("column_name"),
        position,
        lit(dtypes)[position].alias("data_type"),
        "non_missing",
        (col("rows") - col("non_missing")).alias("missing"),
    )


def count_category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in the given string columns in a single scan."""
    unpivoted_df = df.select(*columns).unpivot(
        [], list(columns), "column_name", "level_value"
    )
    return (
        unpivoted_df.dropna()
        .groupBy("column_name", "level_value")
        .agg(count("*").alias("row_count"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``count_category_values`` with each column's values ranked by descending frequency."""
    order_by = [desc("row_count"), col("level_value")]
    ranked_df = with_rank(
        count_category_values(df, columns), ["column_name"], order_by, "count_rank"
    )
    return ranked_df.select(
        "column_name", "level_value", "row_count", col("count_rank").cast("int")
    )


def histogram(
    df: DataFrame, value_col: str, group_col: str, num_bins: int = 10
) -> DataFrame:
    """Count rows in equal-width bins between each group's minimum and maximum, including empty bins."""
    non_missing_df = df.select(group_col, value_col).dropna(subset=[value_col])
    margin = when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    bounds_df = non_missing_df.groupBy(group_col).agg(
        (F.min(value_col) - margin).alias("lo"), (F.max(value_col) + margin).alias("hi")
    )
    lo = col("lo")
    value_range = col("hi") - col("lo")
    bin_no = col("bin_no")
    bin_expr = least(
        floor((col(value_col) - lo) / value_range * num_bins), lit(num_bins - 1)
    ).cast("int")
    counts_df = (
        non_missing_df.join(broadcast_if_small(bounds_df), group_col)
        .groupBy(group_col, "lo", "hi", bin_expr.alias("bin_no"))
        .agg(count("*").alias("row_count"))
    )
    all_bins = [{"bin_no": i} for i in range(num_bins)]
    return fill_grid(
        counts_df, [group_col, "lo", "hi"], all_bins, {"row_count": 0}
    ).select(
        group_col,
        bin_no,
        (lo + bin_no * value_range / num_bins).alias("bin_lo"),
        (lo + (bin_no + 1) * value_range / num_bins).alias("bin_hi"),
        "row_count",
    )
