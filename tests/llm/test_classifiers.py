"""Tests for the toxicity and quality classifiers. Toxic terms are synthetic placeholders."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from creditloom.llm import jobs
from creditloom.llm.labelled import StratifiedSample, held_out
from creditloom.llm.quality import fit_quality, margin_and_gradient, with_quality
from creditloom.llm.toxicity import fit_toxicity, with_toxicity
from creditloom.sources.tables import read_table, create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_toxic_text,
    make_text,
    with_conflicting_columns,
)

EDGE_CASE_LABELS = [(1, 1), (7, 0), (7, 1), (8, 0), (4, None), (None, 1)]
CLASSIFIERS = [(fit_toxicity, with_toxicity), (fit_quality, with_quality)]


def test_margin_matches_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(9, 5))
    values = rng.normal(size=9)
    delta = rng.normal(size=(9, 5)) * 1e-7
    margin, gradient = margin_and_gradient(parameters, values)
    pairs = itertools.combinations(parameters[:, 1:] * values[:, None], 2)
    assert margin == pytest.approx(
        parameters[:, 0] @ values + sum(left @ right for left, right in pairs)
    )
    assert margin_and_gradient(parameters + delta, values)[0] - margin == pytest.approx(
        (gradient * delta).sum(), rel=1e-4
    )


def test_factorisation_machine_learns_nonlinear_interaction(spark):
    rows = [
        (i, ["cat", "dog"][i % 2], ["x", "y"][i // 2 % 2], int(i % 4 in (0, 3)))
        for i in range(1_200)
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, site string, quality int"
    )
    scored_rows = with_quality(
        docs, fit_quality(docs, docs, metadata=["site"])
    ).collect()
    assert all(abs(row.score - row.quality) < 0.2 for row in scored_rows)


def test_detects_toxic_terms_anywhere_in_unseen_texts(spark):
    texts = [
        make_toxic_text(i) if i % 5 == 0 else make_text(i, 120) for i in range(400)
    ]
    docs = make_documents(spark, enumerate(texts))
    score = fit_toxicity(
        docs, docs.withColumn("toxic", col("doc_id") % 5 == 0)
    ).scorer()
    assert all(
        score(make_toxic_text(("new", i)).upper())
        > 0.5
        > score(make_text(("new", i), 120))
        for i in range(50)
    )
    assert (
        score(f"{make_text('calm', 5_000)} {make_toxic_text('late', 5_000)}")
        > 0.5
        > score(make_text("calm", 10_000))
    )
    assert score(None) == score("") < 0.1


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
@pytest.mark.parametrize("marks", [[], [(1, 0), (7, 0)], [(2, 1)], EDGE_CASE_LABELS])
def test_edge_case_rows_with_few_labels_get_valid_probabilities(
    spark, fit, score, marks
):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)).withColumn(
        "score", lit("mine")
    )
    model = fit(docs, create_local_df(spark, marks, "doc_id long, mark int"), "mark")
    scored_df = score(docs, model)
    rows = scored_df.collect()
    assert scored_df.columns == docs.columns and len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert score(docs.limit(0), model).collect() == []


def test_scores_rows_with_null_or_non_finite_metadata(spark):
    rows = [
        (i, "text", size, i % 2)
        for i, size in enumerate([None, math.nan, math.inf, -1e300, 0.0] * 4)
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, size double, quality int"
    )
    assert all(
        0 <= row.score <= 1
        for row in with_quality(
            docs, fit_quality(docs, docs, metadata=["size"])
        ).collect()
    )


def test_stratified_sample_is_capped_and_reweighted_to_class_counts(spark):
    docs = make_documents(spark, [(doc_id, "short") for doc_id in range(110)])
    sample_df = StratifiedSample(rows_per_class=20).draw(
        docs, docs.withColumn("mark", col("doc_id") < 10), "mark"
    )
    assert sorted(
        sample_df.groupBy("label").agg(count("*"), F.sum("weight")).collect()
    ) == [(0, 20, 100), (1, 10, 10)]


def test_training_labels_exclude_held_out_rows(spark, tiny):
    labels_df = read_table(spark, tiny, "labels")
    assert (
        labels_df.exceptAll(jobs.read_training_labels(spark, tiny)).count()
        == labels_df.filter(held_out()).count()
        > 0
    )


@pytest.mark.parametrize(
    ("job", "label", "least_f1"),
    [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.99)],
)
def test_held_out_f1_and_accuracy_meet_thresholds(spark, large, job, label, least_f1):
    held_out_df = (
        job(spark, large)
        .filter("held_out")
        .join(read_table(spark, large, "labels"), "doc_id")
    )
    y_true, y_pred = np.array(held_out_df.select(label, "predicted").collect()).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= least_f1
    assert (y_true == y_pred).mean() >= 0.98
