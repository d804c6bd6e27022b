"""End-to-end jobs that train, save and apply a credit default model."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from creditloom.columns import (
    BASELINE_FEATURES,
    MODEL_NAME_COL,
    NOMINAL_FEATURES,
    NUMERIC_FEATURES,
    VECTOR_COL,
)
from creditloom.functions.vectors import pack_vector, unpack_vector
from creditloom.models import classifiers, comparison, logistic
from creditloom.models.artifacts import SCORE_COLUMNS, SavedModel
from creditloom.models.elimination import elimination_ranking
from creditloom.models.network import Network
from creditloom.models.training_set import (
    SAMPLE_KEY,
    TrainingSet,
    build_balanced_training_set,
)
from creditloom.operators import limits, metrics, roc
from creditloom.operators.aging import label_holder_cohort
from creditloom.operators.customer_view import DEMOGRAPHICS
from creditloom.operators.labels import (
    card_holders,
    default_labels,
    with_declared_salary,
    with_labels,
)
from creditloom.operators.ordering import with_rank
from creditloom.operators.oversampling import (
    balancing_report,
    synthetic_row_count,
    smote,
)
from creditloom.operators.preparation import Preparation
from creditloom.operators.profiling import profile_columns
from creditloom.operators.sampling import (
    ClassCounts,
    filter_test_rows,
    repartition_for_training,
    filter_train_rows,
    with_train_test_split,
)
from creditloom.operators.scaling import Standardiser
from creditloom.operators.tables import lookup_join
from creditloom.plans.features import customer_360
from creditloom.plans.income import get_or_estimate_incomes
from creditloom.plans.ingest import ingest_card_workbooks
from creditloom.plans.inputs import load_baseline, load_customers, load_modelling_data
from creditloom.plans.scoring import customer_scores
from creditloom.runtime import checkpoint, stage_as_parquet
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources.delimited import COMMA, TAB
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table

DEFAULT_MODEL_NAME = "mlp"

# Maximum absolute difference between the reloaded and fitted models' probabilities, allowing for rounding error.
RELOAD_TOLERANCE = 1e-9

# Customer view columns excluded from the features: keys, the label, and columns that would cause target leakage.
NON_FEATURE_COLUMNS = (
    "account_num",
    "id_number",
    "defaulter",
    "short_payments",
    "late_payments",
)

NUM_SELECTED_BASELINE_FEATURES = 20

_EVALUATION_COLUMNS = ("label", "default_prob", "predicted_status")


def save_network(
    model_name: str,
    scorer: classifiers.MllibScorer,
    preparation: Preparation,
    labelled: DataFrame,
    outputs: Outputs,
) -> tuple[SavedModel, DataFrame]:
    """Save a network with its preprocessing, check score parity, and return the reloaded model and its predictions."""
    model = SavedModel(
        model_name, preparation, Network.from_mllib(scorer.model), scorer.passes
    )
    reloaded = SavedModel.load(
        outputs.table("model_artifacts", model.as_table(outputs.spark)), model_name
    )
    output_cols = [
        "row_id",
        "id_number",
        "label",
        "subset",
        "default_prob",
        "predicted_status",
        "fitted_prob",
    ]
    predictions = checkpoint(
        reloaded.score(scorer.score(preparation.apply(labelled), "fitted_prob")).select(
            output_cols
        )
    )
    max_diff = predictions.agg(
        F.max(F.abs(col("default_prob") - col("fitted_prob")))
    ).first()[0]
    if max_diff is not None and not max_diff <= RELOAD_TOLERANCE:
        raise RuntimeError(
            f"The reloaded model {model_name!r} scores up to {max_diff} away from the fitted one."
        )
    return reloaded, predictions.drop("fitted_prob")


def _build_hold_out_reports(
    predictions: DataFrame, model_name: str
) -> dict[str, DataFrame]:
    test_predictions = filter_test_rows(predictions).withColumn(
        MODEL_NAME_COL, lit(model_name)
    )
    return comparison.build_full_reports(test_predictions, "default_prob")


def _train_and_release(
    model_name: str, training_set: TrainingSet, labelled: DataFrame, outputs: Outputs
) -> tuple[SavedModel, DataFrame]:
    """Fit, save and evaluate the network. Returns the reloaded model and its predictions for the labelled rows."""
    model, predictions = save_network(
        model_name,
        classifiers.fit_network(training_set),
        training_set.preparation,
        labelled,
        outputs,
    )
    outputs.tables(
        class_counts=balancing_report(training_set.rows),
        **_build_hold_out_reports(predictions, model_name),
    )
    return model, predictions


def _train_on_extract(
    outputs: Outputs,
    data_dir: str,
    model_name: str,
    selected_features: str | None,
    settings: Settings,
    customers: DataFrame | None,
    labels: DataFrame | None,
) -> tuple[SavedModel, DataFrame]:
    spark = outputs.spark
    outputs.text(
        "salary_brackets",
        card_holders(read_table(spark, data_dir, "card_portfolio"), settings.grace),
        COMMA,
    )
    numeric, indicators = NUMERIC_FEATURES, None
    if selected_features:
        features = Preparation.from_table(spark.read.parquet(selected_features)).inputs
        numeric = [
            feature.source_column for feature in features if feature.level_value is None
        ]
        indicators = tuple(
            feature for feature in features if feature.level_value is not None
        )
    labelled = load_modelling_data(
        spark, data_dir, [*NOMINAL_FEATURES, *numeric], settings, customers, labels
    )
    training_set = build_balanced_training_set(
        filter_train_rows(labelled), numeric, indicators=indicators, settings=settings
    )
    return _train_and_release(model_name, training_set, labelled, outputs)


def train_and_score_accounts(
    outputs: Outputs,
    model_name: str,
    accounts: DataFrame,
    labels: DataFrame,
    settings: Settings,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    nominal: Sequence[str] = NOMINAL_FEATURES,
) -> DataFrame:
    """Train and save a model on card holders' accounts, then score all accounts with the reloaded model.

    ``accounts`` must have one row per account. ``label`` and ``subset`` are populated only for card holders.
    """
    has_label = col("label").isNotNull()
    accounts = with_labels(accounts, labels, "left", settings.grace)
    accounts = with_train_test_split(
        accounts, "id_number", settings.test_share, settings.seed
    )
    accounts = stage_as_parquet(
        accounts.withColumn("subset", when(has_label, col("subset")))
    )

    # Generate a surrogate key: oversampling needs an integer row ID, and account numbers are strings.
    labelled = checkpoint(
        with_rank(accounts.filter(has_label), [], ["account_num"], "row_id")
    )
    training_set = build_balanced_training_set(
        filter_train_rows(labelled), numeric, nominal, settings=settings
    )
    model, _ = _train_and_release(model_name, training_set, labelled, outputs)
    return model.score(accounts)


def train_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    selected_features: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    customers: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Train, save, reload and evaluate the credit default model using the card portfolio and customer extract.

    Rows are split before anything is fitted, so the hold-out reports show real customers at the real
    default rate. ``selected_features`` is the path to a feature selection study's list, which overrides the
    standard features. Returns the reloaded model's prediction for every labelled row.
    """
    outputs = Outputs(spark, output_dir)
    _, predictions = _train_on_extract(
        outputs, data_dir, model_name, selected_features, settings, customers, labels
    )
    return predictions


def train_score_and_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    selected_features: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    customers: DataFrame | None = None,
    labels: DataFrame | None = None,
    as_of: date | None = None,
    policy: DataFrame | None = None,
    incomes: DataFrame | None = None,
) -> DataFrame:
    """Run the full lending pipeline: train, score every account with the reloaded model, and export limits."""
    outputs = Outputs(spark, output_dir)
    customers = load_customers(spark, data_dir, customers)
    incomes = get_or_estimate_incomes(incomes, spark, data_dir, as_of)
    model, _ = _train_on_extract(
        outputs, data_dir, model_name, selected_features, settings, customers, labels
    )
    scores = customer_scores(customers, model)
    decisions = stage_as_parquet(limits.set_limits(scores, incomes, policy))
    outputs.text("limits", decisions, TAB)
    cards = read_table(spark, data_dir, "card_portfolio")
    outputs.tables(
        scores_with_declared_salary=with_declared_salary(
            decisions.select(scores.columns), cards, settings.grace
        ),
        risk_summary=limits.risk_summary(decisions),
        decision_summary=limits.decision_summary(decisions),
    )
    return decisions


def train_from_source_systems(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Train on the customer view instead of the precomputed extract, and score every account in it."""
    outputs = Outputs(spark, output_dir)
    customer_view = customer_360(spark, data_dir, outputs.folder, as_of=as_of)
    numeric = customer_view.drop(*NON_FEATURE_COLUMNS, *DEMOGRAPHICS).columns
    accounts = customer_view.drop("defaulter")
    labels = default_labels(read_table(spark, data_dir, "card_portfolio"))
    scored = train_and_score_accounts(
        outputs, model_name, accounts, labels, settings, numeric, DEMOGRAPHICS
    )
    output_cols = [
        "account_num",
        "id_number",
        "label",
        "subset",
        "default_prob",
        "risk_category",
    ]
    return outputs.table("scores", scored.select(output_cols))


def _compare_test_sets(**predictions: DataFrame) -> dict[str, DataFrame]:
    """Compute accuracy, ROC AUC and the confusion matrix per test set, using each keyword name as ``test_set``."""
    tagged_dfs = [
        df.select(lit(name).alias("test_set"), *_EVALUATION_COLUMNS)
        for name, df in predictions.items()
    ]
    all_predictions = reduce(DataFrame.union, tagged_dfs)
    outcomes = checkpoint(metrics.count_outcomes(all_predictions, ["test_set"]))
    auc_scores = roc.roc_auc(
        roc.count_labels_by_score(all_predictions, "test_set", "default_prob"),
        "test_set",
    )
    return {
        "validation_summary": metrics.with_rates(outcomes).join(auc_scores, "test_set"),
        "validation_confusion_matrix": metrics.confusion_matrix(outcomes, ["test_set"]),
    }


def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    selected_features: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on earlier months of card data, then evaluate on new defaults in the uploaded workbooks.

    A random hold-out covers the training period and can overestimate performance, so both test sets are reported
    side by side. The workbooks are never used for fitting. Returns the scored customer rows of everyone in them
    with no prior default; ``earlier_subset`` is null for new card holders.
    """
    outputs = Outputs(spark, output_dir)
    later_cards = ingest_card_workbooks(spark, data_dir, outputs.folder)
    model, predictions = _train_on_extract(
        outputs, data_dir, model_name, selected_features, settings, None, None
    )
    holders = label_holder_cohort(
        read_table(spark, data_dir, "card_portfolio"), later_cards, settings.grace
    )
    cohort = lookup_join(
        load_customers(spark, data_dir), "id_number", holders, "person_id", "inner"
    )
    scored = model.score(
        with_train_test_split(cohort, "id_number", settings.test_share, settings.seed)
    ).select(
        "row_id",
        "id_number",
        when(col("known_before"), col("subset")).alias("earlier_subset"),
        col("label").alias("later_label"),
        *SCORE_COLUMNS,
    )
    later_scores = outputs.table("later_scores", scored)
    later_predictions = later_scores.withColumnRenamed("later_label", "label")
    outputs.tables(
        **_compare_test_sets(
            random_hold_out=filter_test_rows(predictions), later_month=later_predictions
        )
    )
    return later_scores


def baseline_logistic_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a benchmark logistic regression on the balanced, standardised baseline dataset.

    Writes the column profile, class counts, RFE ranking, significance tests and hold-out reports.
    """
    baseline = with_train_test_split(load_baseline(spark, data_dir), "baseline_id")
    train_df = filter_train_rows(baseline).withColumn(
        VECTOR_COL, pack_vector(BASELINE_FEATURES)
    )
    counts = ClassCounts.of(train_df).require_both()
    oversampled = smote(train_df, "baseline_id", counts).select(
        *SAMPLE_KEY, "label", VECTOR_COL
    )
    balanced = repartition_for_training(
        oversampled, counts.total + synthetic_row_count(counts), SAMPLE_KEY
    )

    features = balanced.select("label", *unpack_vector(VECTOR_COL, BASELINE_FEATURES))
    standardiser = Standardiser.fit(features, BASELINE_FEATURES)

    def standardise_features(df: DataFrame) -> DataFrame:
        return standardiser.apply(df).withColumn(
            VECTOR_COL, pack_vector(BASELINE_FEATURES)
        )

    problem = logistic.LogisticProblem(
        standardise_features(features), len(BASELINE_FEATURES)
    )
    scored = classifiers.predict(problem.network(), standardise_features(baseline))
    predictions = checkpoint(
        scored.select(
            "baseline_id", "label", "subset", "default_prob", "predicted_status"
        )
    )
    Outputs(spark, output_dir).tables(
        column_profile=profile_columns(read_table(spark, data_dir, "card_baseline")),
        class_counts=balancing_report(balanced),
        elimination_ranking=elimination_ranking(
            problem, BASELINE_FEATURES, NUM_SELECTED_BASELINE_FEATURES
        ),
        coefficient_significance=logistic.significance(balanced, BASELINE_FEATURES),
        **_build_hold_out_reports(predictions, "logistic"),
    )
    return predictions
