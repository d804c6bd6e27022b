"""Jobs that run the corpus operators on a data directory with production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
)

from creditloom.llm.binary_codes import CodeSearch, embedding_components
from creditloom.llm.bpe import BytePairEncoding
from creditloom.llm.chosen_path import ChosenPath
from creditloom.llm.labelled import held_out
from creditloom.llm.near_duplicates import near_duplicate_components
from creditloom.llm.packing import pack_documents
from creditloom.llm.paragraphs import remove_repeated_paragraphs
from creditloom.llm.quality import fit_quality, with_quality
from creditloom.llm.sharding import assign_shards
from creditloom.llm.surrogates import replace_personal_data
from creditloom.llm.tokens import ID_BYTES
from creditloom.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from creditloom.sources.tables import read_for_parsing, read_table

END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# Spark redacts config values whose name contains "secret". The trial key is public and provides no security.
SURROGATE_KEY_SETTING = "spark.creditloom.surrogates.secret"
TRIAL_KEY = "for trial runs only"

log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_for_parsing(spark, data_dir, "documents")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the compression-based toxicity classifier on the corpus's training labels."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the surrogate key from the session config, falling back to the trial key with a warning."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning(
            "Surrogates use the public trial key. Set %s before releasing data.",
            SURROGATE_KEY_SETTING,
        )
    return key.encode()


def _apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    return _apply_threshold(
        with_toxicity(
            read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
        ),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag.

    ``n_chars`` is the only metadata feature, to avoid bias for or against an entire language or source.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    model = fit_quality(docs, labels, metadata=["n_chars"])
    return _apply_threshold(
        with_quality(read_documents(spark, data_dir), model), QUALITY_THRESHOLD
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicate_components(
        read_documents(spark, data_dir), 3, ChosenPath(similarity=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and component within its label, at a cosine similarity of at least 0.93."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), CodeSearch(cosine=0.93)
    )


def without_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs, keeping first occurrences, and report the spans removed from each original text."""
    deduplicated = remove_repeated_paragraphs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.withColumn("removed_chars", removed_chars)


def with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and report the replacement count per document."""
    return replace_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences and a checksum of its token ids."""
    pieces = pack_documents(read_documents(spark, data_dir), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shard_plan(spark: SparkSession, data_dir: str, *, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and clustering by language, source and size."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 16).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        "lang",
        "source",
    )
    return assign_shards(doc_metadata, ["lang", "source", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    encoding = BytePairEncoding(spark)
    return encoding.decode(
        encoding.encode(read_documents(spark, data_dir).select("doc_id", "text"))
    ).select(
        "doc_id",
        (length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
