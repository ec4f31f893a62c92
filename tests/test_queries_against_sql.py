import re

import pytest

from shelfsignal.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    splitting,
    splitting_sql,
    streams,
    streams_sql,
)
from shelfsignal.sources import storage
from shelfsignal.sources.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan

SQL_BY_QUERY = {
    cleaning.input_preview: cleaning_sql.INPUT_PREVIEW,
    cleaning.book_catalogue: cleaning_sql.BOOK_CATALOGUE,
    cleaning.join_ratings: cleaning_sql.JOINED_RATINGS,
    cleaning.join_losses: cleaning_sql.JOIN_LOSSES,
    cleaning.null_profile: cleaning_sql.NULL_PROFILE,
    cleaning.fill_missing_values: cleaning_sql.IMPUTED_VALUES,
    cleaning.imputation_values: cleaning_sql.IMPUTATION_VALUES,
    cleaning.clean_ratings: cleaning_sql.CLEANED_RATINGS,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.dropped_ratings: cleaning_sql.DROPPED_RATINGS,
    cleaning.class_distribution: cleaning_sql.CLASS_DISTRIBUTION,
    splitting.stratified_split: splitting_sql.STRATIFIED_SPLIT,
    splitting.split_summary: splitting_sql.SPLIT_SUMMARY,
    splitting.table_shapes: splitting_sql.TABLE_SHAPES,
    splitting.train_prior: splitting_sql.TRAIN_PRIOR,
    splitting.class_weights: splitting_sql.CLASS_WEIGHTS,
    splitting.distinct_counts: splitting_sql.DISTINCT_COUNTS,
    splitting.cold_start_coverage: splitting_sql.COLD_START_COVERAGE,
    features.scale_age_year: features_sql.SCALED_AGE_AND_YEAR,
    features.scale_with_train_bounds: features_sql.SCALED_BY_TRAIN_BOUNDS,
    features.user_history_train: features_sql.HISTORY_IN_CATALOGUE_ORDER,
    features.user_history_file_order: features_sql.HISTORY_IN_ARRIVAL_ORDER,
    features.user_final_state: features_sql.READER_FINAL_STATES,
    features.user_history_holdout: features_sql.HELD_OUT_HISTORY,
    features.author_encoding: features_sql.AUTHOR_ENCODING,
    features.publisher_encoding: features_sql.PUBLISHER_ENCODING,
    features.item_encoding: features_sql.ITEM_ENCODING,
    features.top_liked_authors: features_sql.TOP_LIKED_AUTHORS,
    features.leave_one_out_encodings: features_sql.LEAVE_ONE_OUT_ENCODINGS,
    features.holdout_encodings: features_sql.HELD_OUT_ENCODINGS,
    features.prepare_feature_table: features_sql.FEATURE_TABLE,
    features.model_input_vectors: features_sql.MODEL_INPUT_VECTORS,
    features.ordered_feature_export: features_sql.ORDERED_FEATURES,
    features.feature_preview: features_sql.FEATURE_PREVIEW,
    streams.stream_user_history: streams_sql.READER_HISTORY,
    streams.stream_user_state: streams_sql.READER_STATES,
    streams.stream_key_encodings: streams_sql.KEY_ENCODINGS,
}
SLOW_OPERATOR_PATTERN = re.compile("Cartesian|NestedLoop|EvalPython")


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or collected during the test."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df, *args: plans.append(get_executed_plan(df)) or action(
            df, *args
        )

    for target, name in (
        (storage, "write_parquet"),
        (df_class, "collect"),
        (df_class, "toArrow"),
    ):
        monkeypatch.setattr(target, name, with_plan_capture(getattr(target, name)))
    return plans


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_without_python_udfs_or_cross_joins(
    spark, tables, executed_plans, query
):
    assert_same_rows(query(spark, tables.path), tables.sql(SQL_BY_QUERY[query]))
    assert not SLOW_OPERATOR_PATTERN.findall("".join(executed_plans))


def test_cross_join_is_detected_upstream_of_materialized_table(spark, executed_plans):
    pairs_df = materialize(
        spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs"
    )
    assert SLOW_OPERATOR_PATTERN.search(
        "".join(executed_plans)
    ) and not SLOW_OPERATOR_PATTERN.search(get_executed_plan(pairs_df))


def test_feature_table_matches_sql_on_larger_tables(spark, larger_tables):
    result = features.prepare_feature_table(spark, larger_tables.path)
    assert_same_rows(result, larger_tables.sql(features_sql.FEATURE_TABLE))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.join_ratings,
        cleaning.null_profile,
        features.user_history_holdout,
        features.ordered_feature_export,
        streams.stream_user_history,
    ],
)
def test_large_data_code_paths_match_sql(spark, tables, as_if_large, query):
    assert_same_rows(query(spark, tables.path), tables.sql(SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    ("n_ratings", "query"),
    [
        (0, cleaning.join_losses),
        (0, cleaning.imputation_values),
        (0, cleaning.cleaning_funnel),
        (0, cleaning.class_distribution),
        (0, splitting.cold_start_coverage),
        (0, features.prepare_feature_table),
        (0, streams.stream_key_encodings),
        (1, splitting.class_weights),
        (1, features.scale_with_train_bounds),
        (1, features.model_input_vectors),
        (4, features.model_input_vectors),
    ],
)
def test_query_matches_sql_with_few_or_no_ratings(
    spark, tables, tmp_path, n_ratings, query
):
    ratings = [
        {"rating_pos": i, "user_id": -1, "item_id": "", "rating": 9.0}
        for i in range(n_ratings)
    ]
    small_tables = tables.replacing(tmp_path, ratings=ratings)
    assert_same_rows(
        query(spark, small_tables.path), small_tables.sql(SQL_BY_QUERY[query])
    )
