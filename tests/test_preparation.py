from pyspark.sql.functions import format_string

from creditloom.columns import VECTOR_COL
from creditloom.operators.preparation import (
    Preparation,
    one_hot_encode_long,
    fit_category_levels,
    build_level_table,
)
from creditloom.sources.tables import create_local_df
from tests.helpers import collect_sorted_tuples


def test_one_hot_encodes_all_levels_of_high_cardinality_column(spark):
    train_df = spark.range(12_000).select(format_string("%05d", "id").alias("branch"))
    input_df = create_local_df(
        spark,
        enumerate(["00000", "11999", "unseen", None]),
        "row_id long, branch string",
    )
    levels_df = build_level_table(train_df, ["branch"])
    preparation = Preparation(fit_category_levels(train_df, ["branch"]))
    assert Preparation.from_table(levels_df) == preparation

    encoded_df = one_hot_encode_long(input_df, "row_id", ["branch"], levels_df)
    assert encoded_df.count() == 4 * 12_000
    assert collect_sorted_tuples(encoded_df.filter("flag = 1")) == [
        (0, "branch_00000", 1),
        (1, "branch_11999", 1),
    ]
    zeros = [0] * 11_999
    vectors = [
        vector
        for _, vector in collect_sorted_tuples(
            preparation.apply(input_df).select("row_id", VECTOR_COL)
        )
    ]
    assert vectors == [[1, *zeros], [*zeros, 1], [0, *zeros], [0, *zeros]]
