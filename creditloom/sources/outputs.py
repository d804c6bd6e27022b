"""Manage a job's output directory of tables, exports and reports."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.runtime import new_shared_path, run_concurrently
from creditloom.sources import files
from creditloom.sources.delimited import read_delimited, write_delimited
from creditloom.sources.files import escape_glob

PUBLISHED_MARKER = "_PUBLISHED"


class Outputs:
    """Named outputs under one directory. Writing to an existing name overwrites only that output.

    Each write method reads its output back and returns it, so downstream steps use the stored data
    instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, "run")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the Parquet table stored under ``name``."""
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(name)))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.read(name, df.schema)

    def tables(self, **named_dfs: DataFrame) -> dict[str, DataFrame]:
        """Write several independent Parquet tables concurrently."""
        writes = [partial(self.table, name, df) for name, df in named_dfs.items()]
        return dict(zip(named_dfs, run_concurrently(self.spark, writes)))

    def append(self, load_id: int, **named_dfs: DataFrame) -> dict[str, DataFrame]:
        """Write a ``load`` partition to each table. Retries are idempotent, as they overwrite the same partition."""
        written_dfs = self.tables(
            **{f"{name}/load={load_id}": df for name, df in named_dfs.items()}
        )
        return dict(zip(named_dfs, written_dfs.values()))

    def appended(self, name: str) -> DataFrame:
        """Read all ``load`` partitions of a table."""
        return self.spark.read.parquet(escape_glob(self.path(name))).drop("load")

    @contextmanager
    def release(self, name: str) -> Iterator["Outputs"]:
        """Yield a new versioned directory and publish it atomically with a marker file if the block succeeds.

        Until then, readers see the previous release, so tables can be written once and validated in place.
        """
        draft = Outputs(
            self.spark,
            f"{self.path(name)}/{files.next_sequence_number(self.spark, self.path(name))}",
        )
        yield draft
        files.create_marker(self.spark, draft.path(PUBLISHED_MARKER))

    def published(self, release_name: str, name: str) -> DataFrame:
        """Read a table from the latest published release."""
        markers = files.glob_paths(
            self.spark, self.path(release_name), f"*/{PUBLISHED_MARKER}"
        )
        if not markers:
            raise FileNotFoundError(
                f"Nothing has been published in {self.path(release_name)} yet."
            )
        return self.spark.read.parquet(
            escape_glob(markers[-1].removesuffix(PUBLISHED_MARKER) + name)
        )

    def text(self, name: str, df: DataFrame, separator: str) -> DataFrame:
        """Write delimited text with a header."""
        write_delimited(df, self.path(name), separator)
        return read_delimited(
            self.spark, escape_glob(self.path(name)), df.schema, separator
        )
