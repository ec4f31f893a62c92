"""Queries that join and clean the ratings and report data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfsignal.operators import joining, profiling
from shelfsignal.operators.catalogue import build_catalogue
from shelfsignal.operators.census import estimate_median_year, join_and_evaluate_rules
from shelfsignal.operators.cleaning import clean_books
from shelfsignal.operators.sizing import repartition_if_small
from shelfsignal.operators.skew import lookup_join
from shelfsignal.plans import exports
from shelfsignal.plans.cleaning import (
    NAME_COLUMNS,
    census_of,
    clean_with_stats,
    get_dropped_rows,
    impute_columns,
)
from shelfsignal.plans.ingestion import open_inputs
from shelfsignal.schema import DATA_COLUMNS, ROW_KEY
from shelfsignal.sources.scratch import scratch_path
from shelfsignal.sources.tables import read_table

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 2_000


def input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each input table."""
    return profiling.input_preview(open_inputs(spark, data_dir))


def book_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title search catalogue by deduplicating books on ``item_id``, keeping the first row."""
    return build_catalogue(read_table(spark, data_dir, "books"))


def join_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its book and reader."""
    return joining.join_inputs(open_inputs(spark, data_dir)).select(
        *ROW_KEY, *DATA_COLUMNS
    )


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and joined rows by join outcome: no book, no reader, single match or multiple matches."""
    return profiling.join_match_summary(open_inputs(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the joined data."""
    return profiling.null_profile(join_and_evaluate_rules(open_inputs(spark, data_dir)))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all joined rows, imputing missing ages with the mean and missing names with 'Unknown'."""
    imputed_df = impute_columns(open_inputs(spark, data_dir), (*ROW_KEY, *NAME_COLUMNS))
    return imputed_df.select(*ROW_KEY, "author", "publisher", "age", "age_was_missing")


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age and exact median year used for imputation, and the imputed row count for each."""
    return profiling.imputation_values(spark, census_of(open_inputs(spark, data_dir)))


def approx_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median year using a mergeable sketch, with a rank error of at most 0.05 percent."""
    return estimate_median_year(
        join_and_evaluate_rules(open_inputs(spark, data_dir)), MEDIAN_ACCURACY
    )


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid explicit ratings with imputed values and labels, and return the written table."""
    return exports.write_cleaned(
        open_inputs(spark, data_dir), scratch_path(spark, "cleaning")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after each cleaning rule."""
    return profiling.cleaning_funnel(spark, census_of(open_inputs(spark, data_dir)))


def dropped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each joined row dropped by cleaning, with the first rule it fails."""
    return get_dropped_rows(open_inputs(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dislikes and likes in the cleaned ratings."""
    return profiling.class_distribution(spark, census_of(open_inputs(spark, data_dir)))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readers, books, authors and publishers in the cleaned ratings."""
    inputs = open_inputs(spark, data_dir)
    cleaned_df, stats = clean_with_stats(inputs, ["item_pos", "rating_pos", "user_id"])
    cleaned_df = repartition_if_small(cleaned_df, "rating_pos")
    text_columns = ("item_id", *NAME_COLUMNS)
    books_df = clean_books(inputs.books).select("item_pos", *text_columns)
    enriched_df = lookup_join(
        cleaned_df, books_df, "item_pos", row_id="rating_pos", plain_scan=True
    )
    estimates_df = profiling.approx_distinct_counts(
        enriched_df, ["user_id", *text_columns]
    )
    # Duplicate book rows don't affect the sketches but would inflate the row count, so use the cleaning stats.
    return estimates_df.withColumn("n_rows", lit(stats.rows_left[-1]).cast("long"))
