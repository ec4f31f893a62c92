"""Test that every join strategy produces the same book features without unnecessary shuffles of the ratings."""

import pytest
from pyspark.sql.functions import col

from shelfsignal.operators.encoding import TARGET_ENCODED_COLUMNS, BookEncoder
from shelfsignal.schema import ROW_KEY
from tests.support import get_executed_plan, collect_sorted_tuples


@pytest.fixture
def encoder(spark):
    totals = {f"{key}_rows": col("id") % 9 + 5 for key in TARGET_ENCODED_COLUMNS}
    totals |= {f"{key}_liked": col("id") % 4 + 1 for key in TARGET_ENCODED_COLUMNS}
    books = spark.range(3000).withColumns(
        {"item_pos": col("id"), "item_id": col("id").cast("string"), **totals}
    )
    return BookEncoder(books.drop("id"), prior=0.5, most=13)


@pytest.fixture
def rows(spark):
    """Return skewed ratings in which book 7 accounts for 90% of the rows."""
    return spark.range(6000).selectExpr(
        "if(id % 10 > 0, 7, id div 2) AS item_pos",
        "id AS rating_pos",
        "id % 50 AS user_pos",
        "if(id % 3 > 0, 'train', 'val') AS split",
        "int(id % 2) AS label",
    )


def test_joins_sorts_and_numbers_ratings_in_one_shuffle(encoder, rows, as_if_large):
    joined_df = encoder.encode(rows)
    ordered_df = encoder.encode_in_order(rows, rows, 6000)
    expected = [
        (row_no, *row)
        for row_no, row in enumerate(joined_df.orderBy(*ROW_KEY).collect())
    ]
    assert ordered_df.select("row_no", *joined_df.columns).collect() == expected
    assert "_carried" in get_executed_plan(
        ordered_df
    ) and "SortMergeJoin" not in get_executed_plan(ordered_df)


def test_totals_join_does_not_shuffle_hot_keys(encoder, rows, shuffled_keys):
    expected = []
    for item_pos, rating_pos, _, split, label in rows.collect():
        is_train = split == "train"
        expected.append(
            (
                rating_pos,
                (item_pos % 4 + 1 - is_train * label + 2.5)
                / (item_pos % 9 + 5 - is_train + 5),
            )
        )
    assert (
        collect_sorted_tuples(encoder.encode(rows).select("rating_pos", "item_te"))
        == expected
    )
    assert (
        0 < len(shuffled_keys["item_pos"]) <= 600 and 7 not in shuffled_keys["item_pos"]
    )
