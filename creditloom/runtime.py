"""Spark session utilities: shared storage, reliable checkpoints and concurrent actions."""

import atexit
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.files import escape_glob

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
AS_OF_ENV_VAR = "CREDITLOOM_AS_OF"

_checkpoint_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("creditloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # HotSpot does not JIT-compile larger methods, and a stage with many features can reach this limit.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # Folds and iterations reuse the same plans, and each compiles more than the default 100 cached classes.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # ICU case mappings take many seconds to initialise per JVM; Java's built-in ones have no startup cost.
            "spark.sql.icu.caseMappings.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def resolve_reporting_date(as_of: date | None) -> date:
    """Return ``as_of``, falling back to the environment variable set by the scheduler.

    Jobs never default to the system clock, so a missing date cannot cause pricing on the wrong months.
    """
    if as_of is None and AS_OF_ENV_VAR not in os.environ:
        raise ValueError(
            f"Say which day to report on: pass as_of or set {AS_OF_ENV_VAR} to YYYY-MM-DD."
        )
    return as_of or date.fromisoformat(os.environ[AS_OF_ENV_VAR])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory
    that is removed when the process exits.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="creditloom-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is cheap to reuse and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` like ``checkpoint``, but as Parquet for compression and column pruning."""
    path = new_shared_path(df.sparkSession, "staged")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def broadcast_object(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a function that deserialises it on the executors.

    A plain broadcast pickles the object's class by reference, which could require executors to import it.
    """
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
