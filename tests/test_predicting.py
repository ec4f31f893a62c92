import pandas as pd

from shelfsignal.plans import predicting
from shelfsignal.queries import cleaning_sql, features_sql, predictions
from shelfsignal.schema import FEATURES
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_tuples


def get_valid_books(tables, books: pd.DataFrame) -> pd.DataFrame:
    books = books.dropna(subset="item_id").drop_duplicates("item_id")
    years = pd.Series(
        [
            brute_force.number(text and text.strip(" \t\n\r\v\f"))
            for text in books.year_raw
        ],
        books.index,
    )
    books = books.assign(
        pub_year=years.fillna(tables.sql(cleaning_sql.IMPUTATION_VALUES).year_median[0])
    )
    return books[books.pub_year.between(1900, 2026)].fillna(
        {"author": "Unknown", "publisher": "Unknown"}
    )


def with_probability(tables, df: pd.DataFrame, scored_features) -> pd.DataFrame:
    probabilities = brute_force.probabilities(tables.read("network_weights"), df)
    return df.assign(probability=probabilities[brute_force.best_model(scored_features)])


def test_landed_ratings_are_scored_using_training_statistics(
    spark, tables, scored_features
):
    landed = {
        kind: brute_force.accepted_records(tables.read("csv_files"), kind)
        for kind in brute_force.CSV_COLUMNS
    }
    books = pd.concat(
        [tables.read("books").sort_values("item_pos"), landed["books"]],
        ignore_index=True,
    )
    books = get_valid_books(tables, books)
    readers = pd.concat(
        [tables.read("readers").sort_values("user_pos"), landed["users"]]
    ).drop_duplicates("user_id")
    readers["age"] = readers.age.astype(float).fillna(
        tables.sql(cleaning_sql.IMPUTATION_VALUES).age_mean[0]
    )

    df = brute_force.label_ratings(landed["ratings"]).merge(
        books[["item_id", "author", "publisher", "pub_year"]]
    )
    df = brute_force.with_saved_features(
        tables, df.merge(readers[readers.age.between(5, 100)][["user_id", "age"]])
    )
    reader_states = tables.sql(features_sql.READER_FINAL_STATES).set_index("user_id")
    for name in ("prev_label", "like_rate"):
        df[name] = df.user_id.map(reader_states[name]).fillna(df[name])
    df = with_probability(tables, df, scored_features)
    df = df.assign(
        features=df[list(FEATURES)].to_numpy(float).tolist(),
        prediction=1 * (df.probability >= 0.5),
    )
    assert set(df.prev_label) == {0, 0.5, 1} and set(df.item_found) == {False, True}
    result = predictions.score_landed_ratings(spark, tables.path)
    assert_same_rows(result, df[result.columns])


def test_recommends_top_20_books_per_age(spark, tables, scored_features):
    books = get_valid_books(tables, tables.read("books").sort_values("item_pos"))
    candidates = brute_force.with_saved_features(
        tables, pd.concat(books.assign(age=age) for age in range(10, 101, 10))
    )
    ranked = with_probability(tables, candidates, scored_features).round(
        {"probability": 13}
    )
    ranked = ranked.sort_values(["probability", "item_pos"], ascending=[False, True])
    expected = ranked.assign(
        reader_age=ranked.age, place=ranked.groupby("age").cumcount() + 1
    ).query("place <= 20")
    result = predictions.recommend_for_new_readers(spark, tables.path)
    assert len(expected) == 200
    assert_same_rows(result, expected[result.columns])


def test_readers_without_landed_ratings_are_filtered_before_shuffle(spark):
    existing_df = spark.range(5000).selectExpr("id AS user_pos", "id % 2500 AS user_id")
    landed_df = spark.range(2000, 3000).selectExpr(
        "0L AS file_id", "id AS record_no", "id AS user_id"
    )
    rating_keys_df = spark.range(1400, 4000, 700).toDF("user_id")
    result = predicting._get_first_record_per_key(
        existing_df, landed_df, rating_keys_df, "user_id", "user_pos"
    )
    assert collect_sorted_tuples(result.select("user_id", "user_pos")) == [
        (1400, 1400),
        (2100, 2100),
        (2800, None),
    ]
