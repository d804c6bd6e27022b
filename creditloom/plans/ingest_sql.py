"""DuckDB reference queries for the customer feed jobs."""

from creditloom.columns import MODEL_FEATURES, NOMINAL_FEATURES, NUMERIC_FEATURES
from creditloom.plans.inputs_sql import NAN_TO_NULL, format_each
from creditloom.sources.customer_feed import LINE_STATUSES

_PARSED_LINES = r"""(
    SELECT *, CASE WHEN line = '' OR split_part(line, chr(9), 1) = 'account_num' THEN 'skipped'
                   WHEN len(fields) <> 34 THEN 'field_count'
                   WHEN fields[1] IS NULL THEN 'no_account'
                   WHEN len(list_filter(fields[7:], lambda f: NOT (
                       regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND coalesce(isfinite(try_cast(f AS DOUBLE)), f IS NULL)))) > 0 THEN 'bad_number'
                   ELSE 'accepted' END AS status
    FROM (
        SELECT *, list_transform(split(line, chr(9)), lambda f: if(f IN ('', 'NULL', 'NA', 'NaN'), NULL, f)) AS fields
        FROM (SELECT *, regexp_replace(raw_line, '\r\z', '') AS line FROM customer_feed)
    )
)"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {'DOUBLE' if name in NUMERIC_FEATURES else 'VARCHAR'}) AS {name}"
    for position, name in enumerate(("account_num", "id_number", *MODEL_FEATURES), 1)
)

INGEST_CUSTOMER_FEED = (
    f"SELECT line_id, {_TYPED_FIELDS} FROM {_PARSED_LINES} WHERE status = 'accepted'"
)

CUSTOMER_FEED_AUDIT = f"""
SELECT file_name, count(*) AS line_count,
       {format_each("count(*) FILTER (status = '{0}') AS {0}", LINE_STATUSES)},
       count(DISTINCT fields[1]) FILTER (status = 'accepted') AS accounts,
       max(arrived_at::DATE - file_date)::INT AS days_late
FROM {_PARSED_LINES} GROUP BY file_name
"""

UPSERT_CUSTOMER_EXTRACT = f"""
WITH delivered AS (
    SELECT line_id AS source_id, {_TYPED_FIELDS} FROM {_PARSED_LINES} WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_date DESC, line_id DESC) = 1
), stored AS (
    SELECT * FROM customer_extract WHERE account_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY row_id DESC) = 1
)
SELECT account_num, if(account_num IN (SELECT account_num FROM stored), 'updated', 'inserted') AS origin,
       * EXCLUDE (account_num)
FROM delivered
UNION ALL
SELECT account_num, 'kept', row_id, id_number, {", ".join(NOMINAL_FEATURES)}, {format_each(NAN_TO_NULL, NUMERIC_FEATURES)}
FROM stored ANTI JOIN delivered USING (account_num)
"""
