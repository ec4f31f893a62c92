import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, when

from shelfsignal.operators import encoding, history, scaling
from shelfsignal.schema import FEATURES
from shelfsignal.session import create_small_df
from tests.support import assert_same_rows

PRIOR = 3 / 5
# (user_id, item_pos, author, label, split) -> expected (prev_label, like_rate, author_te, item_te, item_popularity)
WORKED_EXAMPLE = [
    ((1, 1, "A", 1, "train"), (0.5, 3 / 5, 7 / 13, 4 / 7, 1.0)),
    ((2, 1, "A", 0, "train"), (0.5, 3 / 5, 8 / 13, 5 / 7, 1.0)),
    ((3, 1, "A", 1, "train"), (0.5, 3 / 5, 7 / 13, 4 / 7, 1.0)),
    ((1, 2, "A", 0, "train"), (1.0, 1.0, 8 / 13, 3 / 5, 0.5)),
    ((1, 3, "B", 1, "train"), (0.0, 1 / 2, 3 / 5, 3 / 5, 0.5)),
    ((2, 2, "A", 1, "val"), (0.0, 1 / 3, 4 / 7, 1 / 2, 0.5)),
    ((9, 9, "Z", 0, "test"), (0.5, 3 / 5, 3 / 5, 3 / 5, 0.0)),
    ((1, 0, "B", 0, "test"), (1.0, 3 / 5, 7 / 11, 3 / 5, 0.0)),
]


def test_features_match_worked_example(spark):
    schema = "rating_pos long, user_id long, item_pos long, author string, label int, split string"
    df = create_small_df(
        spark, [(i, *row) for i, (row, _) in enumerate(WORKED_EXAMPLE)], schema
    )
    keys = (
        "item_pos",
        col("item_pos").cast("string").alias("item_id"),
        "author",
        lit("P").alias("publisher"),
    )
    counts = df.groupBy(*keys).agg(
        *encoding.label_counts(when(col("split") == "train", col("label")))
    )
    totals = encoding.with_key_totals(counts, encoding.roll_up_all(counts))
    encoder = encoding.BookEncoder(totals, PRIOR, encoding.most_rows(counts))
    features_df = encoder.encode(
        history.with_history(df, PRIOR, order=["item_pos", "rating_pos"])
    )

    columns = [
        "rating_pos",
        "prev_label",
        "like_rate",
        "author_te",
        "item_te",
        "item_popularity",
    ]
    expected = pd.DataFrame(
        [(i, *values) for i, (_, values) in enumerate(WORKED_EXAMPLE)], columns=columns
    )
    assert_same_rows(features_df.select(columns), expected)


def test_scaling_does_not_clip_or_divide_by_zero(spark):
    schema = "age double, pub_year double"
    bounds = scaling.fit_bounds(
        create_small_df(spark, [(5, 2000), (100, 2000)], schema)
    )
    scaled_df = scaling.with_scaled_columns(
        create_small_df(spark, [(5, 2000), (195, 1998)], schema), bounds
    )
    assert scaled_df.select("age_norm", "year_norm").collect() == [(0, 0), (2, -2)]
