"""DataFrame and column helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from creditloom.operators.tables import broadcast_if_small


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def bucket_index(value: Column, boundaries: Sequence) -> Column:
    """Count the ascending ``boundaries`` at or below ``value`` using binary search; 0 for null."""
    if not boundaries:
        return lit(0)
    boundary_array = lit(list(boundaries))
    steps = lit([1 << power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def tile_buckets(
    df: DataFrame, bucket_cols: Sequence[str], member_col: str, rows_per_slice: int
) -> DataFrame:
    """Tile oversized buckets so that each pair is still compared exactly once and no task holds a whole bucket.

    Each bucket is hash-partitioned into slices of about ``rows_per_slice`` rows. A row is assigned a ``slice`` and
    replicated to every tile ``(low_slice, high_slice)`` containing it. A small bucket has one slice and one tile.
    """
    slice_counts = df.groupBy(*bucket_cols).agg(
        ceil(count("*") / rows_per_slice).cast("int").alias("slices")
    )
    n_slices = coalesce("slices", lit(1))
    return (
        df.join(
            broadcast_if_small(slice_counts.filter(col("slices") > 1)),
            list(bucket_cols),
            "left",
        )
        .withColumn("slice", pmod(xxhash64(member_col), n_slices).cast("int"))
        .withColumn("other_slice", explode(sequence(lit(0), n_slices - 1)))
        .withColumns(
            {
                "low_slice": least("slice", "other_slice"),
                "high_slice": greatest("slice", "other_slice"),
            }
        )
        .drop("slices", "other_slice")
    )
