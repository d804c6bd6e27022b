"""Run streaming queries over all available data and write to tables that persist across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.operators.tables import latest_per_key
from creditloom.sources import files
from creditloom.sources.outputs import Outputs
from creditloom.sources.stored_table import StoredTable

# Maximum files per micro-batch, which limits the work lost if a job is interrupted during a backlog.
FILES_PER_BATCH = 1_000

# Late rows must never be dropped, so state is never evicted. RocksDB keeps it off-heap, and changelog
# checkpointing makes each checkpoint proportional to the batch size rather than the total state size.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store options. A query copies them when it starts."""
    missing_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def for_each_batch(
    outputs: Outputs,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` on each micro-batch of new data. An interrupted batch is replayed on restart."""
    writer = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    with _use_state_store_defaults(outputs.spark):
        query = writer.start(checkpointLocation=outputs.path(f"checkpoints/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_into_table(
    outputs: Outputs,
    name: str,
    stream_df: DataFrame,
    changes: Callable[[DataFrame, int], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert each micro-batch's ``changes`` into a ``StoredTable`` and return the table's contents.

    A replayed batch is written again, but the table's ``merge`` function makes the write idempotent.
    """
    spark = outputs.spark
    table = StoredTable(spark, outputs.path(name), merge)
    for_each_batch(
        outputs,
        name,
        stream_df,
        lambda batch_df, batch_id: table.upsert(changes(batch_df, batch_id)),
    )
    return (
        table.read()
        if table.exists()
        else changes(spark.createDataFrame([], stream_df.schema), 0)
    )


def upsert_totals(
    outputs: Outputs,
    name: str,
    stream_df: DataFrame,
    keys: Sequence[str],
    compute_totals: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
) -> DataFrame:
    """Upsert each micro-batch's updated totals into a stored table, keeping the latest version per key."""
    merged_df = merge_into_table(
        outputs,
        name,
        stream_df,
        changes=lambda batch_df, batch_id: compute_totals(
            batch_df, batch_id
        ).withColumn("batch_no", lit(batch_id).cast("bigint")),
        merge=lambda versions_df: latest_per_key(versions_df, keys, ["batch_no"]),
    )
    return merged_df.drop("batch_no")


def append_and_read_history(
    outputs: Outputs, name: str, batch_df: DataFrame, batch_id: int, period_col: str
) -> DataFrame:
    """Write a batch partitioned by ``period_col`` and return the full history of the affected partitions.

    This acts as on-disk state, of which each batch reads only the partitions it needs. A replayed batch
    overwrites its previous output.
    """
    spark = outputs.spark
    batch_dir = outputs.path(f"{name}/{batch_id}")
    rebalanced_df = batch_df.withColumn("period", col(period_col)).hint(
        "rebalance", "period"
    )
    rebalanced_df.write.partitionBy("period").parquet(batch_dir, mode="overwrite")
    affected_partitions = [
        path.rpartition("/")[2]
        for path in files.glob_paths(spark, batch_dir, "period=*")
    ]
    reader = spark.read.schema(batch_df.schema)
    return reader.parquet(
        *[
            f"{files.escape_glob(outputs.path(name))}/*/{partition}"
            for partition in affected_partitions
        ]
    )
