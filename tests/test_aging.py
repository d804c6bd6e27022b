from datetime import date

from creditloom.operators.aging import label_holder_cohort, roll_rates
from creditloom.sources.tables import create_local_df
from tests.helpers import collect_sorted_tuples

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


def test_roll_rates_use_worst_monthly_delinquency_and_mark_missing_months_absent(spark):
    history = [
        (1, NOVEMBER, -1),
        (1, DECEMBER, 0),
        (1, date(2023, 12, 31), 1),
        (1, JANUARY, 7),
    ]
    history += [
        (2, NOVEMBER, 0),
        (2, NOVEMBER, 0),
        (2, JANUARY, 2),
        (3, DECEMBER, None),
        (3, JANUARY, 2),
    ]
    cards_df = create_local_df(
        spark, history, "card_id long, report_month date, ag int"
    )
    assert collect_sorted_tuples(roll_rates(cards_df)) == [
        (NOVEMBER, "current", "30", 1, 0.5),
        (NOVEMBER, "current", "absent", 1, 0.5),
        (DECEMBER, "30", "90+", 1, 1.0),
        (DECEMBER, "unknown", "60", 1, 1.0),
    ]
    assert (
        collect_sorted_tuples(
            roll_rates(cards_df.filter(cards_df.report_month == NOVEMBER))
        )
        == []
    )


def test_cohort_excludes_holders_with_prior_default(spark):
    schema = "cnic string, ag int"
    earlier_df = create_local_df(
        spark, [("1-1", 0), ("22", 1), ("33", None), ("44", 0)], schema
    )
    later_df = create_local_df(
        spark,
        [("11", 2), ("11", 0), ("22", 0), ("33", None), ("55", 1), ("--", 1)],
        schema,
    )
    assert collect_sorted_tuples(label_holder_cohort(earlier_df, later_df)) == [
        ("11", 1, True),
        ("33", 0, True),
        ("55", 1, False),
    ]
