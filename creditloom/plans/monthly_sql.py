"""DuckDB SQL equivalent of the monthly scoring run (no retraining), for the production model as of 2024-07-15."""

from creditloom.plans.ingest_sql import UPSERT_CUSTOMER_EXTRACT
from creditloom.plans.limits_sql import with_limits
from creditloom.plans.scoring_sql import production_scores_sql

_SCORES = production_scores_sql(f"({UPSERT_CUSTOMER_EXTRACT})", "origin, source_id")

STORED_CUSTOMER_LIMITS = (
    f"SELECT account_num, * EXCLUDE (account_num) FROM {with_limits(_SCORES)}"
)
