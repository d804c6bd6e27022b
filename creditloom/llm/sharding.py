"""Hilbert curve sharding for data skipping, so a filter on any of several columns can skip most files.

Each dimension is quantised by exact rank, which distributes skewed and string columns evenly over the grid.
Rows are numbered by the Hilbert index of their cell, then split into equal contiguous ranges. A cell that
contains a large fraction of the table is split across several shards.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from creditloom.llm.frames import bucket_index
from creditloom.operators.ordering import RANGE_COL, with_running_totals
from creditloom.runtime import run_concurrently, stage_as_parquet
from creditloom.sources.files import escape_glob

# These limit the number of cell boundaries and shard offsets sent to every task.
MAX_BITS = 12
MAX_SHARDS = 1_000_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute Hilbert indices for an array of cell coordinates with one row per dimension (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: each index bit is the parity of the bits read so far.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _bucket_by_weight(
    rows: DataFrame, order_by: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add each row's ``position`` and ``run``, the equal-weight bucket containing its cumulative weight midpoint."""
    # Spark resamples range bounds on every evaluation, so materialise the partitions before using them twice.
    partitioned = stage_as_parquet(
        rows.repartitionByRange(*order_by).withColumn(RANGE_COL, spark_partition_id())
    )
    total = partitioned.agg(F.sum("weight")).first()[0] or 1
    cumulative = with_running_totals(
        partitioned, [], order_by, {"reached": col("weight"), "position": lit(1)}
    )
    twice_midpoint = (2 * col("reached") - col("weight")).cast("decimal(20)")
    return cumulative.withColumn(
        "run",
        call_function("div", twice_midpoint * num_buckets, lit(2 * total)).cast("int"),
    )


def _cell(rows: DataFrame, dimension: str, bits: int) -> Column:
    """Map a dimension's values to quantile cells from 0 to ``2**bits - 1``. Nulls map to cell 0."""
    counts = (
        rows.filter(col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(count("*").alias("weight"))
    )
    bounds = sorted(
        _bucket_by_weight(counts, [dimension], 1 << bits)
        .groupBy("run")
        .agg(F.min(dimension))
        .collect()
    )
    cells = lit([0, *[cell for cell, _ in bounds]])
    return cells[
        bucket_index(col(dimension), [lower_bound for _, lower_bound in bounds])
    ]


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot``, a consecutive zero-based position within the shard.

    Shard sizes differ by at most one row. Given a ``weight`` column such as byte size, they are within one row's
    weight of the mean; null weights and weights below 1 count as 1. Nulls sort first in each dimension. Ties on
    the curve are broken by ``key``, nulls first, and duplicate rows get adjacent slots. With fewer rows than shards,
    some shards are empty. All columns are preserved, except that the three new ones overwrite any of the same name.
    """
    if not (
        1 <= bits <= MAX_BITS
        and 1 <= bits * len(dimensions) <= 63
        and 1 <= num_shards <= MAX_SHARDS
    ):
        raise ValueError(
            f"Use 1 to {MAX_BITS} bits per dimension, 1 to 63 in all, and 1 to {MAX_SHARDS} shards."
        )

    @arrow_udf("long")
    def curve_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                cells.flatten().to_numpy().reshape(-1, len(dimensions)).T, bits
            )
        )

    axes = [f"axis_{i}" for i in range(len(dimensions))]
    numbered = stage_as_parquet(
        rows.select(
            struct("*").alias("row"),
            col(key).alias("key"),
            monotonically_increasing_id().alias("row_number"),
            greatest(col(weight) if weight else lit(1), lit(1))
            .cast("long")
            .alias("weight"),
            *[
                col(dimension).alias(axis)
                for dimension, axis in zip(dimensions, axes, strict=True)
            ],
        )
    )
    cells = run_concurrently(
        rows.sparkSession, [partial(_cell, numbered, axis, bits) for axis in axes]
    )
    indexed = numbered.withColumn("curve_index", curve_index(array(*cells))).drop(*axes)
    sharded = _bucket_by_weight(
        indexed, ["curve_index", "key", "row_number"], num_shards
    ).withColumnRenamed("run", "shard")
    shard_offsets = sharded.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    row = (
        col("row")
        .withField("curve_index", col("curve_index"))
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first_position"))
    )
    return (
        sharded.join(broadcast(shard_offsets), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str, dimensions: Sequence[str]) -> DataFrame:
    """Write Parquet to a new ``path``, partitioned by shard with consecutive slots per file, and return a manifest.

    The manifest has each shard's ``n_rows`` and the minimum and maximum of every dimension. Parquet statistics
    record the same bounds, so Spark can skip row groups even without the manifest.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(
        escape_glob(path)
    )
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return written.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)
