"""Running totals and ranks over groups of any size.

A window function sorts each group in a single task, and a group such as one model's scores or one class
of customers can be most of a table. To avoid that skew, these operators split the sort order into range
buckets, compute running totals within each bucket, and add the totals of preceding buckets as an offset.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, spark_partition_id

from creditloom.functions.draws import uniform
from creditloom.runtime import checkpoint, get_shuffle_partitions

RANGE_COL = "_range"

# Caps the number of bucket boundaries and of per-group offsets, which are summed in a single task.
MAX_RANGES = 10_000


def range_count(df: DataFrame) -> int:
    """Return the number of range buckets: several per shuffle partition, so hash partitioning stays balanced."""
    return min(4 * get_shuffle_partitions(df.sparkSession), MAX_RANGES)


def with_ranges(df: DataFrame, value: Column, boundaries: Sequence[float]) -> DataFrame:
    """Add ``RANGE_COL``: the number of ``boundaries`` (ascending, non-empty) at or below ``value``."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_value",
        outputCol=RANGE_COL,
    )
    # Adding zero normalises -0.0 to 0.0; the binary search would otherwise place it below 0.0.
    bucketed_df = bucketizer.transform(df.withColumn("_value", value + 0.0))
    return bucketed_df.withColumn(RANGE_COL, col(RANGE_COL).cast("int")).drop("_value")


def with_value_ranges(df: DataFrame, value: Column) -> DataFrame:
    """Add ``RANGE_COL``: the approximate quantile bucket of the double column ``value``, in ascending order.

    Scans ``df`` once to estimate the boundaries. They affect only how work is distributed, never the results.
    """
    num_ranges = range_count(df)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = df.select(value.alias("value")).approxQuantile(
        "value", probabilities, 0.25 / num_ranges
    )
    return with_ranges(df, value, sorted({0.0, *filter(math.isfinite, boundaries)}))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression in ``sum_exprs``.

    ``df`` must have a ``RANGE_COL`` that is non-decreasing along ``order_by``, and no nulls in ``group_cols``.
    """
    keys = [*group_cols, RANGE_COL]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
        .select(
            *keys,
            *[
                coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
                for name in sum_exprs
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(offsets_df, keys).withColumns(
        {
            name: col(name) + F.sum(expr).over(running_window)
            for name, expr in sum_exprs.items()
        }
    )


def with_shuffled_position(
    df: DataFrame, group_cols: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Add a 0-based ``position`` within each group, in a random order determined only by ``key`` and ``seed``."""
    random_value = uniform(seed, "order", key)
    bucketed_df = df.withColumn(RANGE_COL, floor(random_value * range_count(df)))
    numbered_df = with_running_totals(
        bucketed_df, group_cols, [random_value, key], {"position": lit(1)}
    )
    return numbered_df.withColumn("position", col("position") - 1).drop(RANGE_COL)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` can be any ordering without ties."""
    # Spark resamples the range boundaries on every evaluation, so checkpoint before the result is read twice.
    bucketed_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            RANGE_COL, spark_partition_id()
        )
    )
    return with_running_totals(
        bucketed_df, group_cols, order_by, {output_col: lit(1)}
    ).drop(RANGE_COL)
