"""Deterministic, key-based train/test splits and folds, independent of row order and file layout."""

import math
import threading
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from creditloom.functions.draws import uniform
from creditloom.operators.ordering import with_shuffled_position
from creditloom.runtime import checkpoint, run_concurrently

TEST_FRACTION = 0.3
NUM_FOLDS = 10

# Training makes many passes over the data. Below the minimum size, task scheduling overhead dominates; above
# the maximum, feature vectors put pressure on executor memory. In between, the partition count is fixed.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 250_000
DEFAULT_NUM_PARTITIONS = 64

# Rows needed to amortise task overhead, since a solver iteration or boosted-tree level does little work per row.
ROWS_PER_PASS = MAX_PARTITION_ROWS // 4


class ClassCounts(NamedTuple):
    """Counts of non-defaulters (label 0) and defaulters (label 1), known in credit scoring as goods and bads."""

    goods: int
    bads: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        return cls(
            *df.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
        )

    @property
    def total(self) -> int:
        return self.goods + self.bads

    @property
    def balancing_weights(self) -> tuple[float | None, ...]:
        """Balanced class weights indexed by label, with None for an empty class."""
        return tuple(
            self.total / (2 * class_count) if class_count else None
            for class_count in self
        )

    def require_both(self) -> "ClassCounts":
        """Raise ``ValueError`` if either class is empty, since training needs both."""
        if not all(self):
            raise ValueError(
                f"Training needs both classes, but the train rows hold {self.goods:,} non-defaulters "
                f"and {self.bads:,} defaulters."
            )
        return self


def with_train_test_split(
    df: DataFrame,
    key: Column | str,
    test_fraction: float = TEST_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Add a ``subset`` column (``train`` or ``test``). Rows with the same ``key`` get the same subset."""
    return df.withColumn(
        "subset",
        when(uniform(seed, "split", key) < test_fraction, "test").otherwise("train"),
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the training set."""
    return df.filter(col("subset") == "train")


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the held-out test set."""
    return df.filter(col("subset") == "test")


def with_stratified_folds(
    df: DataFrame, key: str, num_folds: int = NUM_FOLDS, seed: int = 0
) -> DataFrame:
    """Assign ``fold_idx`` round-robin within each shuffled class, so per-class fold sizes differ by at most 1."""
    shuffled_df = with_shuffled_position(df, ["label"], key, seed)
    return shuffled_df.select(
        *df.columns, (col("position") % num_folds).cast("int").alias("fold_idx")
    )


def partitions_for(count: int) -> int:
    """Return the number of partitions for training on ``count`` rows.

    Cluster size is deliberately ignored, because MLlib's random sampling depends on the partition count.
    """
    return max(
        math.ceil(count / MAX_PARTITION_ROWS),
        min(math.ceil(count / MIN_PARTITION_ROWS), DEFAULT_NUM_PARTITIONS),
        2,
    )


def tasks_per_pass(count: int) -> int:
    """Return the number of tasks for each lightweight training pass over ``count`` rows."""
    return max(min(math.ceil(count / ROWS_PER_PASS), partitions_for(count)), 2)


class FitConcurrencyLimiter:
    """Limit concurrent fits on ``count`` rows to ``at_once``, enough to give every core a few tasks.

    Each fit caches its own representation of the data, so fits run sequentially once one saturates the
    cluster. Folds and candidate models share one semaphore: a caller releases its permit while it waits
    for nested fits.
    """

    def __init__(self, spark: SparkSession, count: int) -> None:
        self._spark = spark
        self.at_once = math.ceil(
            3 * spark.sparkContext.defaultParallelism / tasks_per_pass(count)
        )
        self._places = threading.Semaphore(self.at_once - 1)

    def run[T](self, fit_fns: Sequence[Callable[[], T]]) -> list[T]:
        """Run the fits within the concurrency limit and return their results in input order."""

        def run_with_permit(fit_fn: Callable[[], T]) -> T:
            with self._places:
                return fit_fn()

        self._places.release()
        try:
            return run_concurrently(
                self._spark,
                [partial(run_with_permit, fit_fn) for fit_fn in fit_fns],
                self.at_once,
            )
        finally:
            self._places.acquire()


def repartition_for_training(
    df: DataFrame,
    count: int,
    keys: Sequence[str],
    get_num_partitions: Callable[[int], int] = partitions_for,
) -> DataFrame:
    """Hash-partition ``count`` rows by their unique ``keys``, sort within partitions and checkpoint.

    MLlib seeds its sampling per partition, so this also makes training independent of the input layout.
    """
    return checkpoint(
        df.repartition(get_num_partitions(count), *keys).sortWithinPartitions(*keys)
    )


def ensure_parallelism(materialised_df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and checkpoint if there are far fewer partitions than cores to process them.

    Adaptive query execution sizes partitions by bytes, which can leave a single task scoring every row
    with a thousand trees.
    """
    target_partitions = min(
        partitions_for(materialised_df.count()),
        materialised_df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        checkpoint(materialised_df.repartition(target_partitions, key))
        if 2 * materialised_df.rdd.getNumPartitions() < target_partitions
        else materialised_df
    )
