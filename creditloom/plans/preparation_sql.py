"""DuckDB SQL equivalents of the encoding, scaling and binning jobs."""

from creditloom.columns import BASELINE_FEATURES, NOMINAL_FEATURES, NUMERIC_FEATURES
from creditloom.plans.inputs_sql import (
    BASELINE,
    FILL_ZERO,
    LABELLED_CUSTOMERS,
    format_each,
)

_FILLED_FEATURES = format_each(FILL_ZERO + " AS {0}", NUMERIC_FEATURES)

_ONE_HOT_TEMPLATE = """
SELECT row_id, '{0}_' || level AS indicator_name, ({0} IS NOT DISTINCT FROM level)::INT AS flag
FROM (SELECT *, unnest((SELECT list(DISTINCT {0}) FROM labelled)) AS level FROM customer_extract)
WHERE level IS NOT NULL
"""

ONE_HOT_ENCODE = f"WITH labelled AS {LABELLED_CUSTOMERS} {format_each(_ONE_HOT_TEMPLATE, NOMINAL_FEATURES, ' UNION ALL ')}"

MIN_MAX_SCALE = f"""
WITH filled AS (SELECT row_id, {_FILLED_FEATURES} FROM customer_extract),
bounds AS (
    SELECT {format_each("min({0}) AS lo_{0}, max({0}) AS hi_{0}", NUMERIC_FEATURES)}
    FROM filled SEMI JOIN {LABELLED_CUSTOMERS} USING (row_id)
)
SELECT row_id, {format_each("({0} - lo_{0}) / if(hi_{0} = lo_{0}, 1, hi_{0} - lo_{0}) AS {0}", NUMERIC_FEATURES)}
FROM filled, bounds
"""

_Z_SCORE_TEMPLATE = "if(min({0}) OVER () = max({0}) OVER (), 0, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()) AS {0}"

STANDARD_SCALE = f"SELECT baseline_id, {format_each(_Z_SCORE_TEMPLATE, BASELINE_FEATURES)} FROM {BASELINE}"


def _quantile_bin_sql(column: str, bins: int) -> str:
    """Return SQL for a column's bin number. An edge is <= a value iff its position is <= the value's last position."""
    last_position = f"(count(*) OVER (ORDER BY {FILL_ZERO.format(column)}) - 1)"
    edge_flags = (
        f"({last_position} * {bins} >= (count(*) OVER () - 1) * {edge})::INT"
        for edge in range(1, bins)
    )
    return f"{' + '.join(edge_flags)} AS {column}_bin"


QUANTILE_BINS = f"""
SELECT row_id, {_quantile_bin_sql("relationship", 3)}, {_quantile_bin_sql("account_op_age", 2)}, {_quantile_bin_sql("now_age", 2)} FROM customer_extract
"""

ROW_NORMALIZE = f"""
SELECT row_id, l2_norm, {format_each("if(l2_norm = 0, 0, {0} / l2_norm) AS {0}", NUMERIC_FEATURES)}
FROM (
    SELECT *, sqrt({format_each("{0} * {0}", NUMERIC_FEATURES, " + ")}) AS l2_norm
    FROM (SELECT row_id, {_FILLED_FEATURES} FROM customer_extract)
)
"""

MAP_CATEGORY_CODES = """
SELECT row_id, list_position(['Conventional', 'IBG'], banking_group) AS banking_group_code,
       list_position(['C', 'S', 'R', 'O'], product_type) AS product_type_code,
       list_position(['RESIDENCE', 'OFFICE', 'PERMANENT', 'TEMPORARY'], address_type) AS address_type_code
FROM customer_extract
"""
