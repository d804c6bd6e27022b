"""Streaming jobs that incrementally update labels, incomes, totals and limits as files arrive.

Use the same ``output_dir`` for every run of a job. Its checkpoint tracks which files have been
processed, so the job can resume after an interruption without skipping or duplicating any.
"""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from creditloom.functions.bands import SALARY_BANDS
from creditloom.functions.codes import default_flag
from creditloom.models.artifacts import PRODUCTION_MODEL, SCORE_COLUMNS
from creditloom.operators import income, ledger
from creditloom.operators.labels import with_person_id
from creditloom.operators.limits import set_limits
from creditloom.operators.tables import broadcast_if_small, latest_per_key
from creditloom.plans.income import proxy_income
from creditloom.plans.inputs import load_released_model
from creditloom.runtime import checkpoint, resolve_reporting_date
from creditloom.sources import customer_feed, files
from creditloom.sources.arrivals import table_version
from creditloom.sources.outputs import PUBLISHED_MARKER, Outputs
from creditloom.sources.tables import stream_table
from creditloom.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    upsert_totals,
    merge_into_table,
    append_and_read_history,
)


def _get_cached_incomes(outputs: Outputs, data_dir: str, as_of: date) -> DataFrame:
    """Return the month's income estimates, recomputing them only if the deposit files have changed."""
    spark = outputs.spark
    release_name = (
        f"incomes/{as_of:%Y_%m}_{table_version(spark, data_dir, 'customer_deposits')}"
    )
    if not files.glob_paths(spark, outputs.path(release_name), f"*/{PUBLISHED_MARKER}"):
        with outputs.release(release_name) as draft:
            draft.table("incomes", proxy_income(spark, data_dir, as_of=as_of))
    return outputs.published(release_name, "incomes")


def incremental_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = PRODUCTION_MODEL,
    as_of: date | None = None,
    artifacts: str | None = None,
    policy: DataFrame | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new customer files with a released model, append their limits and quarantine invalid lines."""
    outputs = Outputs(spark, output_dir)
    model = load_released_model(spark, data_dir, model_name, artifacts)
    get_incomes = cache(
        partial(_get_cached_incomes, outputs, data_dir, resolve_reporting_date(as_of))
    )
    feed_df = stream_table(spark, data_dir, "customer_feed", files_per_batch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(customer_feed.parse_feed(batch_df))
        scored_df = model.score(customer_feed.accepted_lines(parsed_df))
        decisions_df = set_limits(
            scored_df.select("line_id", "account_num", "id_number", *SCORE_COLUMNS),
            get_incomes(),
            policy,
        )
        outputs.append(
            batch_id,
            decisions=decisions_df,
            quarantined_lines=customer_feed.rejected_lines(parsed_df),
        )

    for_each_batch(outputs, "decisions", feed_df, process_batch)
    if not files.is_folder(spark, outputs.path("decisions")):
        process_batch(spark.createDataFrame([], feed_df.schema), 0)
    return outputs.appended("decisions")


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    return latest_per_key(
        scores, ["model_name", "account_num"], ["scored_at", "score_id"]
    )


def stream_current_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    policy: DataFrame | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the limit per account and model from the latest score. A late score never overwrites a newer one.

    Each limit uses the income estimate from the run in which its score arrived.
    """
    outputs = Outputs(spark, output_dir)
    get_incomes = cache(
        partial(_get_cached_incomes, outputs, data_dir, resolve_reporting_date(as_of))
    )
    score_log_df = stream_table(spark, data_dir, "score_log", files_per_batch).filter(
        col("account_num").isNotNull()
    )
    scores_df = score_log_df.select(
        "model_name", "account_num", "score_id", "scored_at", "default_prob"
    )

    def compute_limits(batch_df: DataFrame, _: int) -> DataFrame:
        return set_limits(_get_latest_scores(batch_df), get_incomes(), policy).drop(
            "salary_band", "risk_band", "multiplier"
        )

    return merge_into_table(
        outputs, "current_limits", scores_df, compute_limits, _get_latest_scores
    )


def stream_proxy_income(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each account's income estimate and salary band as balances arrive, including all late data.

    The six-month window depends on the as-of month, so each as-of month has its own table and checkpoint.
    """
    as_of = resolve_reporting_date(as_of)
    incomes_df = income.proxy_income(
        stream_table(spark, data_dir, "customer_deposits", files_per_batch), as_of
    )
    banded_df = incomes_df.withColumn("salary_band", SALARY_BANDS.label("est_salary"))
    return upsert_totals(
        Outputs(spark, output_dir), f"incomes_{as_of:%Y_%m}", banded_df, ["account_num"]
    )


def _aggregate_default_labels(rows: DataFrame) -> DataFrame:
    max_aging = F.max("worst_ag")
    return rows.groupBy("person_id").agg(
        max_aging.alias("worst_ag"),
        default_flag(max_aging).alias("defaulter"),
        F.min("first_default_month").alias("first_default_month"),
    )


def stream_default_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each cardholder's default label and first default month as card records arrive."""
    cards_df = with_person_id(
        stream_table(spark, data_dir, "card_portfolio", files_per_batch)
    ).select(
        "person_id",
        col("ag").alias("worst_ag"),
        when(default_flag("ag") == "Yes", col("report_month")).alias(
            "first_default_month"
        ),
    )
    outputs = Outputs(spark, output_dir)
    return merge_into_table(
        outputs,
        "current_labels",
        cards_df,
        lambda batch_df, _: _aggregate_default_labels(batch_df),
        _aggregate_default_labels,
    )


def stream_weekly_channel_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update weekly spending per account and channel, deduplicating redeliveries and including late postings.

    Redeliveries are exact duplicates, so they fall in the same week. Each micro-batch recomputes the totals for
    its accounts and channels from the stored transactions of the affected weeks.
    """
    outputs = Outputs(spark, output_dir)
    keys = ["account_num", "channel", "week_start"]

    def recompute_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        spending_df = checkpoint(ledger.spending_by_week(batch_df))
        history_df = append_and_read_history(
            outputs, "transactions", spending_df, batch_id, "week_start"
        )
        # With few keys, Spark pushes the broadcast join below the aggregation. With many, it joins in the same stage.
        return ledger.weekly_totals(history_df).join(
            broadcast_if_small(spending_df.select(keys)), keys, "semi"
        )

    stream_df = stream_table(spark, data_dir, "account_transactions", files_per_batch)
    transactions_df = stream_df.select(
        "txn_id", "account_num", "channel", "amount", "txn_ts"
    )
    return upsert_totals(
        outputs, "weekly_totals", transactions_df, keys, recompute_totals
    )
