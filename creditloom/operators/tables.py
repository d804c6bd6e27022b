"""Generic DataFrame utilities shared by the lending operators."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    max_by,
    struct,
)

from creditloom.functions.numbers import nan_to_null
from creditloom.runtime import checkpoint

FLOAT_TYPES = ("float", "double")


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Raise a ``ValueError`` listing the missing columns, if there are any."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise ValueError(
            f"The input lacks columns that {required_by} needs: {', '.join(missing)}."
        )


def select_by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select columns by zero-based position, ignoring their headers, and rename them to the keys of ``positions``."""
    indexed = df.toDF(*[f"column_{position}" for position in range(len(df.columns))])
    return indexed.select(
        *[col(f"column_{position}").alias(name) for name, position in positions.items()]
    )


def select_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Select the given columns in schema order. Unknown columns are ignored unless ``strict`` is set."""
    if strict:
        require_columns(df, columns, "the selection")
    return df.select(*[name for name in df.columns if name in columns])


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype in FLOAT_TYPES}
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus ``extra_aggs`` computed over all the key's rows.

    Uses an aggregation instead of a window, so partial aggregation reduces skewed keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest"), *extra_aggs
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def lookup_join(
    df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str
) -> DataFrame:
    """Join ``df`` to ``lookup``, an aggregate with one row per string key. Null keys never match.

    ``df`` may be skewed on one key or on null. Adaptive query execution splits skewed partitions, but
    only if both sides of the join come directly from a shuffle, which an aggregate on the join key
    does not. Casting the join key to binary forces that shuffle on the lookup side. A lookup that is
    small at runtime is still broadcast.
    """
    keyed_lookup = lookup.withColumn("_key_bytes", col(lookup_key).cast("binary")).drop(
        lookup_key
    )
    return df.join(
        keyed_lookup, col(key).cast("binary") == col("_key_bytes"), how
    ).drop("_key_bytes")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force the next join of ``df`` to be a sort-merge join, regardless of either side's estimated size.

    Spark estimates size from compressed files and ignores rows added by ``explode``. This greatly
    underestimates repetitive data, and a broadcast would collect all of it on the driver.
    """
    return df.hint("merge")


def broadcast_if_small(summary: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Checkpoint a narrow summary and, if it has at most ``max_rows`` rows, broadcast it to avoid a shuffle.

    Without the hint, Spark learns the size only after it has started shuffling the other side of the join.
    Larger summaries use ``disable_broadcast``.
    """
    checkpointed = checkpoint(summary)
    return (
        broadcast(checkpointed)
        if checkpointed.count() <= max_rows
        else disable_broadcast(checkpointed)
    )


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that expands one row into ``rows``, each mapping names to literals or columns."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def fill_grid(
    agg_df: DataFrame,
    group_cols: Sequence[str],
    grid: Sequence[Mapping[str, object]],
    defaults: Mapping[str, object],
    *group_aggs: Column,
) -> DataFrame:
    """Expand each group to one row per entry of a fixed ``grid``, so that reports include entries with no data.

    ``agg_df`` is an aggregate with only a few rows per group, matched to the grid on their common columns.
    ``defaults`` maps its measure columns to the values used for unmatched grid entries. ``group_aggs`` are
    computed over all rows of a group, including those outside the grid. The input is scanned once, and if
    ``group_cols`` is empty the full grid is returned even for an empty input.
    """
    join_keys = [name for name in grid[0] if name in agg_df.columns]
    grouped = agg_df.groupBy(*group_cols).agg(
        *group_aggs, collect_list(struct(*join_keys, *defaults)).alias("_cells")
    )

    def matches_grid_row(cell: Column) -> Column:
        return reduce(operator.and_, [cell[name] == col(name) for name in join_keys])

    expanded = grouped.select("*", stack_rows(grid)).withColumn(
        "_cell", get(F.filter("_cells", matches_grid_row), 0)
    )
    measures = [
        coalesce(col("_cell")[name], lit(default)).alias(name)
        for name, default in defaults.items()
    ]
    return expanded.select(*grouped.columns[:-1], *grid[0], *measures)
