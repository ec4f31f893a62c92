"""Data profiling reports for each pipeline stage, from the raw exports to the splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from shelfsignal.functions.numbers import sum_or_zero
from shelfsignal.functions.shapes import inline_rows
from shelfsignal.operators.census import CleaningStats, null_bit
from shelfsignal.operators.cleaning import RULE_NAMES
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.joining import with_match_counts, replace_nan_with_null
from shelfsignal.operators.ordering import first_rows
from shelfsignal.operators.splitting import SplitSizes
from shelfsignal.schema import (
    DATA_COLUMNS,
    FEATURES,
    HELD_OUT_SPLITS,
    LABEL_NAMES,
    LABELS,
    ROW_KEY,
    SPLITS,
)
from shelfsignal.session import create_small_df
from shelfsignal.sources.tables import RatingInputs

PREVIEW_ROWS = 5
PREVIEW_FEATURES = (
    "prev_label",
    "like_rate",
    "author_te",
    "item_te",
    "item_popularity",
)
# 2 ** 14 registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def table_shapes(
    inputs: RatingInputs, stats: CleaningStats, sizes: SplitSizes
) -> DataFrame:
    """Return row and data column counts for the input tables, their join and the three feature splits."""
    shapes, joined_columns = [], set()
    for name, df in inputs._asdict().items():
        columns = set(df.columns) - set(ROW_KEY)
        joined_columns |= columns
        shapes.append(
            df.agg(
                inline_rows(
                    [{"dataset": name, "n_rows": F.count("*"), "n_cols": len(columns)}]
                )
            )
        )
    derived_shapes = [("joined", stats.rows_left[0], len(joined_columns))]
    derived_shapes += [(split, sizes.n_rows(split), len(FEATURES)) for split in SPLITS]
    spark = inputs.ratings.sparkSession
    return union_all(
        *shapes,
        create_small_df(
            spark, derived_shapes, "dataset string, n_rows long, n_cols int"
        )
    )


def input_preview(inputs: RatingInputs, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` records of each input table."""
    previews = (
        first_rows(df, [position_col], n, "row_no").withColumn("dataset", lit(name))
        for (name, df), position_col in zip(
            replace_nan_with_null(inputs)._asdict().items(), ROW_KEY
        )
    )
    return union_all(*previews).select("dataset", "row_no", *DATA_COLUMNS)


def join_match_summary(inputs: RatingInputs) -> DataFrame:
    """Count ratings and joined rows by join outcome: no book, no reader, a single match or multiple matches."""
    multiplicity = col("n_books") * col("n_readers")
    outcomes = {
        "no_book": col("n_books") == 0,
        "no_reader": (col("n_books") > 0) & (col("n_readers") == 0),
        "single": multiplicity == 1,
        "multiplied": multiplicity > 1,
    }
    rows = (
        {
            "outcome": name,
            "n_ratings": count_if(condition),
            "n_joined": sum_or_zero(when(condition, multiplicity)),
        }
        for name, condition in outcomes.items()
    )
    return with_match_counts(inputs).agg(inline_rows(rows))


def null_profile(evaluated_df: DataFrame) -> DataFrame:
    """Count nulls per column from the output of ``join_and_evaluate_rules``, omitting columns with none."""
    null_counts = {
        name: when(col("gaps").bitwiseAND(null_bit(name)) != 0, col("copies"))
        for name in DATA_COLUMNS
    }
    rows = (
        {"column_name": name, "n_null": F.sum(count)}
        for name, count in null_counts.items()
    )
    return evaluated_df.agg(inline_rows(rows)).where("n_null > 0")


def feature_preview(features_df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the label-derived features of the first ``n`` rows, rounded half to even to three decimal places."""
    rounded_cols = (bround(name, 3).alias(name) for name in PREVIEW_FEATURES)
    return first_rows(features_df, ROW_KEY, n, "row_no").select(
        "row_no", *ROW_KEY, *rounded_cols
    )


def _percent(count: int, total: int) -> float:
    return 100 * count / total if total else 0.0


def imputation_values(spark: SparkSession, stats: CleaningStats) -> DataFrame:
    """Return the fill values for age and publication year, each with the number of imputed rows."""
    row = (*stats.fills["age"], *stats.fills["pub_year"])
    return create_small_df(
        spark,
        [row],
        "age_mean double, n_age_missing long, year_median double, n_year_missing long",
    )


def cleaning_funnel(spark: SparkSession, stats: CleaningStats) -> DataFrame:
    """Return the row counts before and after each cleaning rule."""
    row_counts = stats.rows_left
    steps = [
        (step_no, name, row_counts[step_no - 1], row_counts[step_no])
        for step_no, name in enumerate(RULE_NAMES, 1)
    ]
    return create_small_df(
        spark, steps, "step_no int, rule_name string, rows_before long, rows_after long"
    )


def class_distribution(spark: SparkSession, stats: CleaningStats) -> DataFrame:
    """Return the count and percentage of dislikes and likes among the cleaned rows."""
    counts = stats.label_counts
    rows = [
        (
            label,
            LABEL_NAMES[label],
            counts[label],
            _percent(counts[label], counts.total()),
        )
        for label in LABELS
    ]
    return create_small_df(
        spark, rows, "label int, label_name string, n_rows long, pct double"
    )


def split_summary(spark: SparkSession, sizes: SplitSizes) -> DataFrame:
    """Return each split's row count, like count and percentage of all rows."""
    rows = [
        (
            split,
            sizes.n_rows(split),
            sizes.n_rows(split, 1),
            _percent(sizes.n_rows(split), sizes.n_rows()),
        )
        for split in SPLITS
    ]
    return create_small_df(
        spark, rows, "split string, n_rows long, n_liked long, pct double"
    )


def train_prior(spark: SparkSession, sizes: SplitSizes) -> DataFrame:
    """Return the train split's row count, like count and prior like rate ``g``."""
    row = (sizes.n_rows("train"), sizes.n_rows("train", 1), sizes.prior)
    return create_small_df(spark, [row], "n_train long, n_liked long, g double")


def class_weights(spark: SparkSession, sizes: SplitSizes) -> DataFrame:
    """Return each label's train row count and class weight. The weight is null if the label is absent."""
    rows = [
        (label, sizes.n_rows("train", label), sizes.class_weights.get(label))
        for label in LABELS
    ]
    return create_small_df(spark, rows, "label int, n_rows long, weight double")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count of each column."""
    return df.agg(
        inline_rows(
            {"column_name": name, "n_distinct": count_distinct(name)}
            for name in columns
        )
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and HyperLogLog distinct count per column, in one pass that shuffles only the sketches."""
    # Hash the values first because the sketch ignores empty strings.
    sketches = {name: hll_sketch_agg(xxhash64(name), SKETCH_BITS) for name in columns}
    rows = (
        {
            "column_name": name,
            "n_rows": F.count("*"),
            "n_distinct": hll_sketch_estimate(sketch),
        }
        for name, sketch in sketches.items()
    )
    return df.agg(inline_rows(rows))


def count_rows_per_split(df: DataFrame, key: str) -> DataFrame:
    """Count rows per key, pivoted to one column per split."""
    splits_df = df.select(key, "split")
    return splits_df.groupBy(key).agg(
        *(count_if(col("split") == split).alias(split) for split in SPLITS)
    )


def cold_start_coverage(counts: DataFrame, key: str) -> DataFrame:
    """Count held-out rows and keys unseen in train, given ``count_rows_per_split`` output at ``key`` grain or finer."""
    key_counts = counts.groupBy(key).agg(
        *(F.sum(split).alias(split) for split in SPLITS)
    )
    is_unseen = col("train") == 0
    rows = (
        {
            "split": split,
            "column_name": key,
            "n_rows": sum_or_zero(split),
            "n_unseen_rows": sum_or_zero(when(is_unseen, col(split))),
            "n_unseen_keys": count_if(is_unseen & (col(split) > 0)),
        }
        for split in HELD_OUT_SPLITS
    )
    return key_counts.agg(inline_rows(rows))
