"""Check that ratings queries avoid redundant joins and shuffle only the required columns."""

import re

import pytest

from shelfsignal.operators import joining, skew
from shelfsignal.operators.census import join_and_evaluate_rules
from shelfsignal.queries import cleaning, features, splitting
from shelfsignal.sources.tables import read_inputs
from tests.support import inputs, get_executed_plan, collect_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        cleaning.dropped_ratings,
        features.scale_age_year,
        splitting.approx_stratified_split,
        cleaning.fill_missing_values,
        cleaning.approx_distinct_counts,
    ],
)
def test_statistics_and_result_share_one_join(spark, tables, monkeypatch, query):
    join_keys = []

    def lookup_join_spy(rows, table, key, *args, **kwargs):
        join_keys.append(key)
        return skew.lookup_join(rows, table, key, *args, **kwargs)

    monkeypatch.setattr(joining, "lookup_join", lookup_join_spy)
    query(spark, tables.path)
    assert sorted(join_keys) == ["item_id", "user_id"]


def test_item_ids_and_dropped_row_positions_are_pruned_before_reader_shuffle(
    spark, tables, as_if_large
):
    result = join_and_evaluate_rules(read_inputs(spark, tables.path))
    (shuffled_cols,) = re.findall(
        r"Exchange hashpartitioning\(coalesce\(user_id.*\n.*Project \[(.*)\]",
        get_executed_plan(result),
    )
    assert not re.search(r"(^|, )(item_id|rating_pos)#\w+(,|$)", shuffled_cols)
    assert result.where("rules_passed = 3").select(
        "item_pos", "rating_pos"
    ).distinct().collect() == [(None, None)]


def test_ratings_with_frequent_user_ids_skip_reader_shuffle(spark, shuffled_keys):
    books = [(i, str(i), "Title", "Author", "2000", "Publisher") for i in range(3000)]
    readers = [(i, i, 20.0 + i % 50) for i in range(3000)]
    pairs = [
        (i % 7 if i % 5 else i // 2, i % 11 if i % 4 else i // 2) for i in range(6000)
    ]
    ratings = [(i, reader, str(book), 9.0) for i, (reader, book) in enumerate(pairs)]
    result = join_and_evaluate_rules(inputs(spark, books, ratings, readers)).select(
        "rating_pos", "user_pos", "item_pos", "age"
    )
    assert collect_sorted_tuples(result) == [
        (i, reader, book, 20.0 + reader % 50) for i, (reader, book) in enumerate(pairs)
    ]
    assert (
        0 < len(shuffled_keys["user_id"]) <= 1200 and min(shuffled_keys["user_id"]) >= 7
    )
