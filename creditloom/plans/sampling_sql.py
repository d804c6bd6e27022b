"""Brute-force DuckDB SQL equivalent of the exact nearest-neighbour search."""

from creditloom.columns import BASELINE_FEATURES
from creditloom.plans.inputs_sql import BASELINE, format_each

MINORITY_NEIGHBOURS = f"""
WITH defaulters AS (SELECT * FROM {BASELINE} WHERE label = 1)
SELECT baseline_id,
       (row_number() OVER (PARTITION BY baseline_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, distance
FROM (
    SELECT a.baseline_id, b.baseline_id AS neighbour_id,
           sqrt({format_each("(a.{0}::DOUBLE - b.{0}) ** 2", BASELINE_FEATURES, " + ")}) AS distance
    FROM defaulters a JOIN defaulters b ON a.baseline_id <> b.baseline_id
)
QUALIFY neighbour_rank <= 5
"""
