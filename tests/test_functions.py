import math
from dataclasses import replace
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, corr

from creditloom.functions import codes, dates, ids, numbers
from creditloom.functions.bands import RISK_BANDS, SALARY_BRACKETS, Bands
from creditloom.functions.draws import choice, uniform
from creditloom.sources.tables import create_local_df

NAN = math.nan


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_bands_include_upper_bound(evaluate):
    actual = evaluate(
        RISK_BANDS.label("x"),
        "double",
        [0.0, 1e-300, 0.6, 0.6000001, 0.8, 1.0, 1.1, NAN, None],
    )
    assert actual == [
        None,
        "Low-Medium",
        "Low-Medium",
        "High",
        "High",
        "Very High",
        None,
        None,
        None,
    ]


def test_unbounded_top_band_includes_large_values_but_not_nan(evaluate):
    actual = evaluate(
        SALARY_BRACKETS.label("x"), "double", [-1.0, 0.0, 50_000.0, 1e300, NAN]
    )
    assert actual == [None, "<=20", "46-50", ">=50", None]


def test_bands_optionally_include_lowest_bound(evaluate):
    assert evaluate(
        replace(RISK_BANDS, include_lowest=True).label("x"), "double", [0.0, -0.1]
    ) == ["Low-Medium", None]


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1), (0, 0, 1)])
def test_bands_reject_invalid_edges(edges):
    with pytest.raises(ValueError):
        Bands(edges, ("a", "b"))


def test_normalise_person_id_removes_only_ascii_hyphens(evaluate):
    actual = evaluate(
        ids.person_id("x"), "string", ["00000-0000001-1", "0–1 ", "--", None]
    )
    assert actual == ["0000000000011", "0–1 ", "", None]


def test_id_status(evaluate):
    twelve_digits = "0" * 12
    expected_statuses = {
        twelve_digits + "1": "digits",
        twelve_digits + "1  ": "digits",
        twelve_digits + "A": "other_characters",
        twelve_digits + "\n": "other_characters",
        twelve_digits + "١": "other_characters",
        twelve_digits + "\U0001f600": "other_characters",
        twelve_digits + " ": "wrong_length",
        twelve_digits + "1\n": "wrong_length",
        "  ": "missing",
        None: "missing",
    }
    assert evaluate(ids.id_status("x"), "string", expected_statuses) == list(
        expected_statuses.values()
    )


def test_missing_aging_is_not_flagged_as_default(evaluate):
    assert evaluate(codes.default_flag("x"), "double", [1.0, 0.0, -1.0, None, NAN]) == [
        "Yes",
        "No",
        "No",
        "No",
        "No",
    ]
    assert evaluate(codes.default_flag("x", grace=2), "int", [2, 3]) == ["No", "Yes"]


def test_cutoff_is_inclusive_only_with_tie_defaults(evaluate):
    assert evaluate(codes.predicted_status("x"), "double", [0.5, 0.51]) == [0, 1]
    assert evaluate(
        codes.predicted_status("x", tie_defaults=True), "double", [0.49, 0.5]
    ) == [0, 1]


def test_truncate_rounds_toward_zero(evaluate):
    actual = evaluate(
        numbers.truncate("x"), "double", [-7.9, -0.4, 7.9, 1e300, None, NAN]
    )
    assert list(map(repr, actual)) == ["-7.0", "0.0", "7.0", "1e+300", "None", "nan"]


def test_formats_percentages_and_counts(evaluate):
    actual = evaluate(
        numbers.format_percent("x", 1), "double", [41.0, 6.25, 18.75, 0.15, 100.0, None]
    )
    assert actual == ["41.0%", "6.2%", "18.8%", "0.2%", "100.0%", None]
    assert evaluate(numbers.format_count("x"), "bigint", [0, 999, 1_234_567]) == [
        "0",
        "999",
        "1,234,567",
    ]


def test_completed_years_increments_on_anniversary(evaluate):
    birth_dates = [
        date(1990, 7, 15),
        date(1990, 7, 16),
        date(2024, 7, 15),
        date(2024, 7, 16),
        None,
    ]
    assert evaluate(
        dates.completed_years("x", date(2024, 7, 15)), "date", birth_dates
    ) == [34, 33, 0, None, None]
    assert evaluate(
        dates.completed_years("x", date(2023, 2, 28)), "date", [date(2000, 2, 29)]
    ) == [22]


@given(st.dates(date(1990, 1, 1), date(2090, 1, 1)), st.integers(1, 24))
def test_period_counts_days_weeks_and_months_spanned(as_of, months):
    period = dates.Period.months_before(as_of, months)
    days = [period.start + timedelta(offset) for offset in range(period.days)]
    assert days[-1] + timedelta(1) == as_of.replace(day=1)
    assert len({(day.year, day.month) for day in days}) == months
    assert len({day.isocalendar()[:2] for day in days}) == period.weeks


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    draw_a = uniform(0, "a", "id")
    draw_b = uniform(0, "b", "id")
    choice_col = choice(5, 0, "c", "id")
    lo, hi, mean, correlation, distinct_choices = (
        spark.range(50_000).agg(
            F.min(draw_a),
            F.max(draw_a),
            avg(draw_a),
            corr(draw_a, draw_b),
            collect_set(choice_col),
        )
    ).first()
    assert 0 <= lo < hi < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)
    assert sorted(distinct_choices) == [0, 1, 2, 3, 4]
