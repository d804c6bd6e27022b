"""Read the bank's Parquet tables and build small DataFrames from constants or fitted values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw files, lines or text and repartition it with ``spread`` for parallel parsing."""
    return spread(read_table(spark, data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files by its first column so that it uses all cores.

    Parsing costs far more than a shuffle, and Spark may not split such files. A table with more splits
    than cores is returned unchanged, which bounds the shuffle size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = (
        len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() > parallelism
    )
    return df if has_enough_splits else df.repartition(parallelism, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read a source table as a stream that picks up new files as they arrive."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path if files.is_folder(spark, path) else table_path(data_dir, f"{{{name}}}")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has exact size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
