"""DuckDB SQL equivalents of the profiling jobs."""

from creditloom.columns import NOMINAL_FEATURES
from creditloom.plans.inputs_sql import format_each

_TABLE_PROFILE_TEMPLATE = """
SELECT '{0}' AS table_name, column_name, (ordinal_position - 1)::INT AS column_pos,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END AS data_type,
       count(text) FILTER (c.data_type <> 'DOUBLE' OR text NOT LIKE '%nan') AS non_missing,
       (SELECT count(*) FROM {0}) - non_missing AS missing
FROM information_schema.columns c
LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {0}) ON COLUMNS(*) INTO NAME column_name VALUE text)
    USING (column_name)
WHERE c.table_name = '{0}' GROUP BY column_name, ordinal_position, c.data_type
"""

COLUMN_PROFILE = format_each(
    _TABLE_PROFILE_TEMPLATE, ("customer_extract", "card_baseline"), " UNION ALL "
)

_LEVELS_TEMPLATE = "SELECT '{0}' AS column_name, {0} AS level_value FROM customer_extract WHERE {0} IS NOT NULL"

CATEGORY_VALUE_COUNTS = f"""
SELECT column_name, level_value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level_value))::INT AS count_rank
FROM ({format_each(_LEVELS_TEMPLATE, ("nationality", *NOMINAL_FEATURES), " UNION ALL ")})
GROUP BY column_name, level_value
"""

PREDICTION_HISTOGRAM = """
WITH usable AS (SELECT model_name, default_prob AS p FROM score_log WHERE NOT isnan(default_prob)),
bins AS (
    SELECT model_name, min(p) - if(min(p) = max(p), 0.5, 0) AS lo, max(p) + if(min(p) = max(p), 0.5, 0) AS hi,
           unnest(range(10))::INT AS bin_no
    FROM usable GROUP BY model_name
)
SELECT b.model_name, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_lo, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_hi,
       count(p) AS row_count
FROM bins b LEFT JOIN usable u ON u.model_name = b.model_name AND least(floor((p - lo) / (hi - lo) * 10), 9) = bin_no
GROUP BY ALL
"""
