"""Test data generators: edge-case variants of the bank's tables and synthetic customers with a known default signal."""

import random
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.columns import NOMINAL_FEATURES, NUMERIC_CANDIDATES

# Non-nullable columns per table. The ID column, if any, comes first.
REQUIRED_COLUMNS = {
    "card_portfolio": ("card_id", "report_month"),
    "card_workbooks": (
        "workbook_id",
        "file_name",
        "sheet_name",
        "uploaded_at",
        "file_bytes",
    ),
    "card_baseline": ("baseline_id",),
    "customer_extract": ("row_id",),
    "customer_feed": ("line_id", "file_name", "file_date", "arrived_at", "raw_line"),
    "account_profiles": ("profile_id", "account_num", "updated_at"),
    "product_holdings": ("holding_id", "account_num"),
    "customer_deposits": (),
    "account_transactions": ("txn_id", "posted_at"),
    "score_log": ("score_id", "model_name", "scored_at"),
    "model_artifacts": ("model_name", "inputs", "weights", "biases"),
    "limit_policies": ("policy_name",),
}

TABLES_ALLOWING_DUPLICATES = (
    "card_portfolio",
    "product_holdings",
    "customer_deposits",
    "account_transactions",
)

# Synthetic, deliberately malformed test values.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "--",
    "NaN",
    "NULL",
    '"',
    '""',
    'say "x", y',
    "a\tb",
    "a\nb",
    "a\r\nb",
    "a\r",
    "\\",
    "#1",
    " lead",
    "trail ",
    "é中\U0001f600",
    "￮",
    "000000000000\n",
    "000000000000\U0001f600",
    "0000000000001  ",
    "0000000000001 ",
]

EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.float64(): [
        float("nan"),
        -0.0,
        0.0,
        -1.0,
        -0.4,
        0.2,
        0.5,
        0.6,
        0.8,
        1.0,
        1.5,
        20_000.0,
        40_000.0,
        1e12,
    ],
    pa.int32(): [-1, 0, 1, 2**31 - 1],
    pa.int64(): [-1, 0, 20_000, 50_000, 2**40],
    pa.date32(): [
        date(1500, 3, 1),
        date(2000, 2, 29),
        date(2024, 6, 30),
        date(2024, 7, 15),
        date(2024, 7, 16),
    ],
    pa.timestamp("us"): [
        datetime(2024, 1, 1),
        datetime(2024, 6, 30, 23, 59, 59, 999_999),
        datetime(2024, 7, 1),
    ],
    pa.decimal128(14, 2): [Decimal("999999999999.99"), Decimal("-0.01")],
    pa.bool_(): [True, False],
}

HOT_KEYS = {
    "account_num": "00010000000000",
    "id_number": "0000000000000",
    "cnic": "00000-0000000-0",
}


def read(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    """Write a copy of the dataset in which every table except ``model_artifacts`` is empty."""
    for name in REQUIRED_COLUMNS:
        table = read(source_dir, name)
        pq.write_table(
            table if name == "model_artifacts" else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> str:
    """Copy the dataset into multi-file tables, adding 50% more rows with nulls, edge cases, duplicates and hot keys."""
    for name in REQUIRED_COLUMNS:
        table = read(source_dir, name)
        rows = table.to_pylist()
        rng = random.Random(name)
        if name not in ("model_artifacts", "card_workbooks"):
            rows += _generate_edge_case_rows(
                name, table.schema, rng.sample(rows, len(rows) // 2), rng
            )
        rng.shuffle(rows)
        write_parts(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{name}.parquet",
            range(3),
            of=3,
        )
    return str(target_dir)


def _generate_edge_case_rows(
    name: str, schema: pa.Schema, source_rows: list[dict], rng: random.Random
) -> list[dict]:
    rows = []
    for i, source_row in enumerate(source_rows):
        row = source_row | {
            key: value
            for key, value in HOT_KEYS.items()
            if key in source_row and rng.random() < 0.6
        }
        for field in schema:
            if rng.random() < 0.08:
                nullable = field.name not in REQUIRED_COLUMNS[name]
                row[field.name] = (
                    None
                    if nullable and rng.random() < 0.4
                    else rng.choice(EDGE_CASE_VALUES[field.type])
                )
        if name == "limit_policies":
            row["policy_name"] = f"partial_{i % 20}"
        elif REQUIRED_COLUMNS[name]:
            row[REQUIRED_COLUMNS[name][0]] = 10**15 + i if i % 2 else -i - 1
        rows += [row] * (
            rng.choice([1, 1, 3]) if name in TABLES_ALLOWING_DUPLICATES else 1
        )
    return rows


def write_parts(
    table: pa.Table, target_dir: Path, parts: Iterable[int], of: int
) -> None:
    """Split a table into ``of`` slices and write the selected ``parts`` as Parquet files in ``target_dir``."""
    target_dir.mkdir(parents=True, exist_ok=True)
    rows_per_part = -(-table.num_rows // of)
    for part in parts:
        pq.write_table(
            table.slice(part * rows_per_part, rows_per_part),
            target_dir / f"part-{part}.parquet",
        )


def many_defaulters(source_dir: str, target_dir: Path) -> str:
    """Write the source customers and cards with synthetic labels that give a default rate of about 40%."""
    pq.write_table(
        read(source_dir, "customer_extract"), target_dir / "customer_extract.parquet"
    )
    person_ids = (
        read(source_dir, "card_portfolio")["cnic"]
        .to_pandas()
        .str.replace("-", "")
        .dropna()
        .unique()
    )
    aging = (np.arange(len(person_ids)) % 5 < 2).astype("int32")
    cards = pa.table(
        {
            "cnic": person_ids,
            "ag": aging,
            "mth_basic_salary": [30_000] * len(person_ids),
        }
    )
    pq.write_table(cards, target_dir / "card_portfolio.parquet")
    baseline = read(source_dir, "card_baseline").drop_columns("defaulter")
    labels = np.where(np.arange(len(baseline)) % 9 < 4, "Yes", "No")
    pq.write_table(
        baseline.append_column("defaulter", [labels]),
        target_dir / "card_baseline.parquet",
    )
    return str(target_dir)


def write_synthetic_signal_dataset(target_dir: Path, num_customers: int = 900) -> str:
    """Write synthetic customers for whom low age and low balance predict default. Other features are noise or missing.

    A third of the rows are duplicates of one customer, and some customers have no card or no ID.
    """
    rng = np.random.default_rng(0)
    numeric_cols = {
        name: rng.lognormal(size=num_customers) for name in NUMERIC_CANDIDATES
    }
    numeric_cols |= {
        "now_age": rng.uniform(20, 70, num_customers),
        "avg_deposit_bal": rng.uniform(0, 1e5, num_customers),
    }
    numeric_cols |= {
        "no_of_policies": np.zeros(num_customers),
        "sm_debit": np.full(num_customers, np.nan),
    }
    nominal_cols = {
        name: rng.choice(["a", "A ", "", None], num_customers)
        for name in NOMINAL_FEATURES
    }
    person_ids = [f"{i:013d}" for i in range(num_customers)]
    extract = pa.table(
        {
            "account_num": person_ids,
            "id_number": [*person_ids[:-2], "", None],
            **nominal_cols,
            **numeric_cols,
        }
    )
    extract = extract.take([*range(num_customers), *[0] * (num_customers // 2)])
    extract = extract.append_column("nationality", extract["gender"]).add_column(
        0, "row_id", [range(len(extract))]
    )
    pq.write_table(extract, target_dir / "customer_extract.parquet")

    latent_risk = (
        rng.logistic(size=num_customers)
        - numeric_cols["now_age"] / 5
        - numeric_cols["avg_deposit_bal"] / 1e4
    )
    cards = pa.table(
        {
            "cnic": person_ids,
            "ag": (latent_risk > -9).astype("int32"),
            "mth_basic_salary": [30_000] * num_customers,
        }
    )
    pq.write_table(
        cards.slice(0, num_customers - 20), target_dir / "card_portfolio.parquet"
    )
    return str(target_dir)
