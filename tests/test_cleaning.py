import pytest

from shelfsignal.operators.census import estimate_median_year, join_and_evaluate_rules
from shelfsignal.operators.cleaning import RULE_NAMES, CleaningRules, clean_books
from shelfsignal.plans.cleaning import census_of, clean_ratings, get_dropped_rows
from shelfsignal.queries import cleaning
from shelfsignal.queries.cleaning_sql import (
    CLEANED_RATINGS,
    CLEANING_FUNNEL,
    CLEANING_CTES,
    IMPUTATION_VALUES,
)
from shelfsignal.sources.tables import read_inputs
from tests.support import (
    assert_same_rows,
    inputs,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)
from tests.worked_example import BOOKS, RATINGS, READERS


@pytest.fixture
def small(spark):
    return inputs(spark, BOOKS, RATINGS, READERS)


def test_dropped_rows_report_first_failed_rule(small):
    assert dict(
        get_dropped_rows(small, census_of(small))
        .select("rating_pos", "rule_name")
        .collect()
    ) == {
        5: "year_range",
        6: "age_range",
        7: "implicit_rating",
        8: "rating_range",
        9: "missing_value",
        13: "missing_value",
    }


def test_rules_are_configurable(small):
    rules = CleaningRules(ages=(100, 200), years=(0, 2000), liked_rating=9)
    assert tuple(rules.checks()) == RULE_NAMES
    cleaned = clean_ratings(small, census_of(small, rules))
    assert collect_sorted_tuples(cleaned.select("rating_pos", "label")) == [
        (4, 0),
        (5, 1),
        (6, 1),
        (12, 0),
    ]


def test_null_keys_are_counted_without_materializing_cross_product(spark):
    n = 2000
    books = [(i, None, "t", "a", "2000", "p") for i in range(n)]
    ratings = [(i, None, None, 9) for i in range(n)]
    null_key_inputs = inputs(
        spark, books, ratings, [(i, None, i if i % 2 else None) for i in range(n)]
    )
    stats = census_of(null_key_inputs)
    assert join_and_evaluate_rules(null_key_inputs).count() == 2 * n
    assert stats.fills["age"].value == pytest.approx(n / 2)
    assert stats.rows_left == [n**3, 0, 0, 0, 0, 0]
    assert clean_ratings(null_key_inputs, stats).count() == 0


def test_every_row_fails_age_rule_when_all_ages_are_missing(spark):
    stats = census_of(inputs(spark, BOOKS, RATINGS[2:4], [(0, 2, float("nan"))]))
    assert stats.fills == {"age": (None, 2), "pub_year": (None, 0)}
    assert stats.rows_left == [2, 2, 0, 0, 0, 0]


def test_mean_of_constant_column_is_exact(spark):
    ratings = [(i, i % 2, "01", 9) for i in range(2000)]
    stats = census_of(inputs(spark, BOOKS, ratings, [(0, 0, 30.1), (1, 1, None)]))
    assert (stats.fills["age"].value, stats.bounds["age"]) == (30.1, (30.1, 30.1))


@pytest.mark.parametrize(
    ("ages", "years"),
    [
        pytest.param(
            [None, 20, 900], ["1950", None, "2000", "2020"], id="mean age out of range"
        ),
        pytest.param(
            [None, 20, 30], ["0", None, "0", "0", "2020"], id="median year out of range"
        ),
        pytest.param(
            [None, 20, 900],
            ["1999.25", None, "1999.5", "1999.75", "2020"],
            id="fractional median",
        ),
        pytest.param(
            [None, 20, 30],
            ["9000", None, "7000", "8000", "-3", "2020"],
            id="median beyond the slots",
        ),
        pytest.param(
            [None, 20, float("inf")], ["junk", None], id="infinite mean and no year"
        ),
    ],
)
def test_cleaning_stats_match_stepwise_reference_sql(
    spark, tables, tmp_path, ages, years
):
    pairs = [
        (reader, book)
        for reader in range(len(ages))
        for book in range(reader, len(years))
    ]
    edge_case_tables = tables.replacing(
        tmp_path,
        books=[
            {"item_pos": i, "item_id": str(i), "year_raw": year}
            for i, year in enumerate(years)
        ],
        readers=[
            {"user_pos": i, "user_id": i, "age": age} for i, age in enumerate(ages)
        ],
        ratings=[
            {
                "rating_pos": i,
                "user_id": reader,
                "item_id": str(book),
                "rating": 7 + i % 2,
            }
            for i, (reader, book) in enumerate(pairs)
        ],
    )
    rating_inputs = read_inputs(spark, edge_case_tables.path)
    expected = edge_case_tables.sql(CLEANED_RATINGS)
    stats = census_of(rating_inputs)
    evaluated_df = join_and_evaluate_rules(rating_inputs)
    imputation = (
        edge_case_tables.sql(IMPUTATION_VALUES)
        .astype(object)
        .replace(float("nan"), None)
        .iloc[0]
    )
    assert [*stats.fills["age"], *stats.fills["pub_year"]] == pytest.approx(
        imputation.tolist()
    )
    assert (
        stats.rows_left[1:]
        == edge_case_tables.sql(CLEANING_FUNNEL)
        .sort_values("step_no")
        .rows_after.tolist()
    )
    assert stats.label_counts == expected.label.value_counts().to_dict()
    for column, bounds in stats.bounds.items():
        assert bounds == (
            min(expected[column], default=None),
            max(expected[column], default=None),
        )
    assert_same_rows(
        stats.clean(evaluated_df), expected[stats.clean(evaluated_df).columns]
    )
    assert (
        estimate_median_year(evaluated_df, 100).first().n_years
        == stats.rows_left[4] - imputation.n_year_missing
    )


def test_rule_filters_are_pushed_down_to_ratings_scan(spark, larger_tables):
    rating_inputs = read_inputs(spark, larger_tables.path)
    plan = get_executed_plan(
        clean_ratings(rating_inputs, census_of(rating_inputs), with_names=False)
    )
    assert "PushedFilters: [IsNotNull(rating)" in plan
    assert "title" not in plan and "publisher" not in plan


def test_only_finite_decimal_numbers_parse_as_years(spark):
    valid = {
        " 1999 ": 1999,
        "\v+2001.0\r\n": 2001,
        "1.999e3": 1999,
        "0": 0,
        "-5": -5,
        ".5": 0.5,
        "5.": 5,
    }
    invalid = [
        None,
        "",
        ".",
        "1999d",
        "1999f",
        "1_998",
        "nan",
        "Infinity",
        "1e999",
        "0x10",
        "1 9",
        "١٩٩٩",
        "\xa01999",
    ]
    books = table(
        spark,
        "books",
        [(0, "id", None, None, text, None) for text in [*valid, *invalid]],
    )
    assert dict(
        clean_books(books).select("year_raw", "pub_year").collect()
    ) == valid | dict.fromkeys(invalid)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    cleaned = tables.sql(CLEANED_RATINGS)
    estimates = cleaning.approx_distinct_counts(spark, tables.path).collect()
    assert [row.column_name for row in estimates] == [
        "user_id",
        "item_id",
        "author",
        "publisher",
    ]
    for column, n_rows, n_distinct in estimates:
        assert n_rows == len(cleaned)
        assert n_distinct == pytest.approx(cleaned[column].nunique(), rel=0.05)


def test_approx_median_is_an_observed_year_within_rank_tolerance(spark, larger_tables):
    query = f"{CLEANING_CTES} SELECT given_year FROM checked WHERE early_rule IS NULL"
    years = larger_tables.sql(query).given_year.dropna()
    n_years, median = cleaning.approx_year_median(spark, larger_tables.path).first()
    assert n_years == len(years) and (years == median).any()
    assert max((years < median).sum(), (years > median).sum()) <= 0.501 * n_years + 1
