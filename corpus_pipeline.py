"""Five-stage pipeline from raw documents to packed training sequences, staged as Parquet between steps.

Every stage except the last preserves its input columns. See each stage's underlying operator for how it handles
null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from creditloom.llm import jobs
from creditloom.llm.frames import unique_column_name
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.packing import pack_documents
from creditloom.llm.paragraphs import remove_repeated_paragraphs
from creditloom.llm.surrogates import replace_personal_data
from creditloom.llm.toxicity import with_toxicity
from creditloom.runtime import stage_as_parquet


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``. Keeps null and blank texts."""
    score_col = unique_column_name(docs, "toxicity")
    scored_df = with_toxicity(docs, jobs.fit_toxicity_model(spark, sf_dir), score_col)
    return scored_df.filter(col(score_col) < jobs.TOXICITY_THRESHOLD).drop(score_col)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier text. Rows are kept even if their text becomes empty."""
    report_col = unique_column_name(docs, "removed")
    return _update_char_counts(
        remove_repeated_paragraphs(docs, report=report_col).drop(report_col)
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    report_col = unique_column_name(docs, "n_replaced")
    return _update_char_counts(
        replace_personal_data(docs, jobs.get_surrogate_key(spark), report_col).drop(
            report_col
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the segments with their token ids."""
    return pack_documents(docs, jobs.END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("pii", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result under ``spark.checkpoint.dir``."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
