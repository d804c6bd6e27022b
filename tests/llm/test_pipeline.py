"""Tests for the corpus pipeline. The injected toxic terms and email addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from creditloom.runtime import stage_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    expected_token_ids,
    make_toxic_text,
    make_text,
    reassemble_token_ids,
    with_conflicting_columns,
)

CLEAN_TEXTS = {doc_id: make_text(doc_id, 120) for doc_id in range(100, 260)}
TOXIC_TEXTS = {doc_id: make_toxic_text(doc_id) for doc_id in range(300, 360)}


def write_corpus(spark, data_dir, texts: dict) -> str:
    docs = make_documents(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = docs.select(
        "doc_id", docs.doc_id.isin(*TOXIC_TEXTS).cast("int").alias("toxic")
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    duplicates = {
        400: CLEAN_TEXTS[100],
        401: replace_words(CLEAN_TEXTS[101], 0, 1),
        402: f"{make_text('own', 200)}\n{CLEAN_TEXTS[102]}",
    }
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_TEXTS | TOXIC_TEXTS | duplicates
    )


def test_packed_sequences_exclude_toxic_and_duplicate_text(spark, corpus):
    assert reassemble_token_ids(
        corpus_pipeline.run(spark, corpus).collect()
    ) == expected_token_ids(CLEAN_TEXTS | {402: make_text("own", 200)})


def test_stages_preserve_schema_for_edge_case_rows(spark, corpus):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (9, "kim@example.org")])
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["n_chars", "toxicity", "removed", "n_replaced"], lit(None).cast("long")
        )
    )
    result_df = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage_as_parquet(stage(spark, result_df, corpus))
        assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert Counter(row[:2] for row in rows if row.doc_id != 9) == Counter(
        set(EDGE_CASE_ROWS) - {(None, make_text("twice", 80))}
    )
    assert all(
        row.n_chars == len(row.text) and "example" not in row.text
        for row in rows
        if row.text is not None
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []


@pytest.mark.parametrize("name", ["minhash_near_dedup", "substring_dedup", "pii"])
def test_stages_do_not_broadcast_without_row_count_check(spark, stored_plans, name):
    docs = stage_as_parquet(
        make_documents(
            spark, [(i, f"{CLEAN_TEXTS[100]} kim{i}@example.org") for i in range(20)]
        )
    )
    result_df = stage_as_parquet(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    assert result_df.count() == (1 if name == "minhash_near_dedup" else 20)
    assert stored_plans and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )
