"""Read and write CSV and TSV files with headers, round-tripping all strings losslessly."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat_ws,
    count,
    isnotnull,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from creditloom.operators.tables import broadcast_if_small
from creditloom.runtime import stage_as_parquet

COMMA = ","
TAB = "\t"

# Strings that upstream sources use for missing values.
NULL_MARKERS = ("", "NULL", "NA", "NaN")

# Stricter than a cast, which would also accept surrounding whitespace, "5d", "0x1p3" and "Infinity".
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A([+-]?+[0-9]++)(?:\.0*+)?+\z"

# Quoted values may span lines, so files are not splittable. Cap their size, since one task reads each file.
ROWS_PER_FILE = 1_000_000

# Null is written as an empty field and an empty string as a pair of quotes. Spark reads both as null unless
# nullValue is set, so use a sentinel made of Unicode noncharacters, which should not occur in real text.
_NULL_SENTINEL = "\ufdd0\ufdd1"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, separator: str) -> None:
    """Write a directory of delimited files in parallel, overwriting any existing output."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", sep=separator, lineSep="\n")


def _strict_reader(spark: SparkSession, separator: str) -> DataFrameReader:
    """Return a reader that fails on a mismatched header or malformed line instead of producing nulls."""
    return spark.read.options(
        **_CSV_OPTIONS,
        sep=separator,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
        enforceSchema=False,
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, separator: str
) -> DataFrame:
    """Read the output of ``write_delimited`` with an explicit schema so that IDs remain strings."""
    return _strict_reader(spark, separator).csv(
        path, schema, multiLine=True, lineSep="\n"
    )


def _cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to a string, double or integer type, returning null if it is missing or invalid."""
    if data_type == "string":
        return null_if_missing(field)
    if data_type == "double":
        number = when(field.rlike(DECIMAL_PATTERN), field.cast("double"))
        return when(F.abs(number) < math.inf, number)
    return regexp_extract(field, _INTEGER_PATTERN, 1).try_cast(data_type)


def _with_record_number(df: DataFrame) -> DataFrame:
    """Add a zero-based ``record_no``, ordered by file name and position. Only one row per file split is sorted."""
    window = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, 0)
    splits_df = df.groupBy("split").agg(
        count("*").alias("records"), F.max("place").alias("last")
    )
    offsets_df = splits_df.select(
        "split", (F.sum("records").over(window) - 1 - F.col("last")).alias("offset")
    )
    return df.join(broadcast_if_small(offsets_df), "split").withColumn(
        "record_no", F.col("place") + F.col("offset")
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    separator: str,
    types: Mapping[str, str],
    key_col: str,
    multiline: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read delimited files by header name and return the valid rows and the rejected rows with a ``reason``.

    Columns use the declared ``types`` and default to string; there is no schema inference. The integer ``key_col``
    is kept if present, and otherwise generated by numbering all records by file name and line. The read fails if
    headers differ between files. Unless ``multiline`` is set, a large file is split across multiple tasks.
    """
    reader = _strict_reader(spark, separator).options(
        multiLine=multiline, mode="PERMISSIVE"
    )
    columns = reader.csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, "_malformed"]]
    )
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord="_malformed")
    column_types = {
        name: "bigint" if name == key_col else types.get(name, "string")
        for name in columns
    }
    cast_cols = {
        name: _cast_field(F.col(name), data_type)
        for name, data_type in column_types.items()
    }
    cast_failures = [
        col.isNull() & null_if_missing(F.col(name)).isNotNull()
        for name, col in cast_cols.items()
    ]
    reason = when(isnotnull("_malformed"), "field_count").when(
        array_max(array(*cast_failures)), "bad_number"
    )
    if key_col in columns:
        reason = reason.when(cast_cols[key_col].isNull(), "no_key")
    staged_df = stage_as_parquet(
        raw_df.withColumn("_reason", reason).select(
            struct(*[col.alias(name) for name, col in cast_cols.items()]).alias(
                "fields"
            ),
            F.col("_reason").alias("reason"),
            when(
                isnotnull("_reason"),
                coalesce("_malformed", concat_ws(separator, *columns)),
            ).alias("raw_line"),
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
        )
    )
    is_valid = F.col("reason").isNull()
    if key_col in columns:
        valid_df = staged_df.filter(is_valid).select("fields.*")
    else:
        valid_df = (
            _with_record_number(staged_df)
            .filter(is_valid)
            .select(F.col("record_no").alias(key_col), "fields.*")
        )
    return valid_df, staged_df.filter(~is_valid).select(
        "split.file_path", "raw_line", "reason"
    )


def null_if_missing(field: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return when(~field.isin(*NULL_MARKERS), field)
