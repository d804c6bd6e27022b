"""Shared assertions, test utilities and reference implementations."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import NOMINAL_FEATURES, NUMERIC_FEATURES
from creditloom.plans.inputs_sql import LABELLED_CUSTOMERS
from tests.datasets import REQUIRED_COLUMNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in REQUIRED_COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def prepare_labelled_inputs(
    data_dir: str, numeric: Sequence[str] = NUMERIC_FEATURES, labelled_only: bool = True
) -> pd.DataFrame:
    """Build reference model inputs with pandas, indexed by ``row_id``.

    The columns are min-max scaled numeric features, one-hot features sorted by name, and ``label``.
    """
    customers = (
        run_sql("SELECT * FROM customer_extract ORDER BY row_id", data_dir)
        .to_pandas()
        .set_index("row_id")
    )
    labels = (
        run_sql(f"SELECT row_id, label FROM {LABELLED_CUSTOMERS} ORDER BY 1", data_dir)
        .to_pandas()
        .set_index("row_id")
    )
    numeric_pdf = customers[list(numeric)].astype(float).fillna(0)
    lo = numeric_pdf.loc[labels.index].min()
    hi = numeric_pdf.loc[labels.index].max()
    one_hot_pdf = pd.get_dummies(customers[list(NOMINAL_FEATURES)], dtype=float)
    observed_cols = sorted(one_hot_pdf.columns[one_hot_pdf.loc[labels.index].any()])
    inputs = ((numeric_pdf - lo) / (hi - lo).replace(0, 1)).join(
        one_hot_pdf[observed_cols]
    )
    return inputs.join(labels, how="inner" if labelled_only else "left")


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in row if not isinstance(value, float | list)
        ],
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def to_pandas(df: DataFrame, index: str | None = None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index).sort_index() if index else pdf


def read_output(output_dir: Path, name: str) -> pd.DataFrame:
    """Read a job's Parquet output without Spark."""
    return pd.read_parquet(output_dir / name)


def find_latest_release(releases_dir: Path) -> Path:
    """Find the directory of the latest published release without Spark."""
    return max(releases_dir.glob("*/_PUBLISHED")).parent


def brute_force_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every defaulter with every non-defaulter."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    matrix = np.sqrt(sum((column[:, None] - column) ** 2 for column in vectors.T))
    np.fill_diagonal(matrix, np.inf)
    return matrix


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
