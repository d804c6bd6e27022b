"""Input loaders shared by several jobs.

A job's optional ``customers`` and ``labels`` arguments override the bank's source tables. ``customers`` is the
output of ``upsert_customer_extract``, and ``labels`` that of ``refresh_default_labels`` or ``stream_default_labels``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import MODEL_FEATURES
from creditloom.models.artifacts import SavedModel
from creditloom.operators.labels import clean_baseline, default_labels, with_labels
from creditloom.operators.ordering import with_rank
from creditloom.operators.sampling import ensure_parallelism, with_train_test_split
from creditloom.operators.tables import require_columns
from creditloom.runtime import checkpoint
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources.tables import read_table, table_path


def load_customers(
    spark: SparkSession, data_dir: str, customers: DataFrame | None = None
) -> DataFrame:
    """Return ``customers``, defaulting to the customer extract.

    If ``customers`` has no ``row_id``, it is assigned by ranking on ``account_num``, assuming one row per account.
    """
    if customers is None:
        return read_table(spark, data_dir, "customer_extract")
    return (
        customers
        if "row_id" in customers.columns
        else with_rank(customers, [], ["account_num"], "row_id")
    )


def labelled_customers(
    spark: SparkSession,
    data_dir: str,
    how: str = "inner",
    grace: int = 0,
    customers: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Join customers to their default labels. A left join keeps customers without cards."""
    if labels is None:
        labels = default_labels(read_table(spark, data_dir, "card_portfolio"))
    return with_labels(load_customers(spark, data_dir, customers), labels, how, grace)


def load_modelling_data(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    settings: Settings = DEFAULT_SETTINGS,
    customers: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Load labelled customers with ``features`` and a train/test ``subset``, checkpointed for reuse in training."""
    labelled = labelled_customers(
        spark, data_dir, "inner", settings.grace, customers, labels
    )
    require_columns(labelled, features, "training")
    split = with_train_test_split(
        labelled, "id_number", settings.test_share, settings.seed
    )
    return ensure_parallelism(
        checkpoint(split.select("row_id", "id_number", "label", "subset", *features)),
        "row_id",
    )


def load_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card baseline dataset, dropping incomplete rows."""
    return clean_baseline(read_table(spark, data_dir, "card_baseline"))


def read_model_artifacts(
    spark: SparkSession, data_dir: str, artifacts: str | None
) -> DataFrame:
    """Read model artifacts from the ``artifacts`` path, defaulting to the ``model_artifacts`` table in ``data_dir``."""
    return spark.read.parquet(artifacts or table_path(data_dir, "model_artifacts"))


def load_released_model(
    spark: SparkSession, data_dir: str, model_name: str, artifacts: str | None
) -> SavedModel:
    """Load the named model from the table returned by ``read_model_artifacts``."""
    return SavedModel.load(read_model_artifacts(spark, data_dir, artifacts), model_name)
