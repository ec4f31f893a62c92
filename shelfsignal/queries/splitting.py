"""Queries that split the cleaned ratings into train, val and test, and profile the splits."""

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.operators import profiling
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.encoding import TARGET_ENCODED_COLUMNS
from shelfsignal.operators.splitting import (
    SplitSizes,
    StableSplitter,
    compute_split_sizes,
)
from shelfsignal.plans import reports
from shelfsignal.plans.cleaning import census_of, clean_with_stats
from shelfsignal.plans.ingestion import open_inputs
from shelfsignal.plans.preparation import prepare
from shelfsignal.schema import ROW_KEY
from shelfsignal.sources.scratch import materialize


def _get_split_sizes(spark: SparkSession, data_dir: str) -> SplitSizes:
    """Derive the exact split's sizes from the label counts, without assigning rows to splits."""
    return compute_split_sizes(census_of(open_inputs(spark, data_dir)).label_counts)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cleaned ratings to an exact, deterministic 70/20/10 split, stratified by label."""
    return prepare(spark, data_dir).split.rows.select(*ROW_KEY, "label", "split")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class approximately 70/20/10, with assignments that stay stable as rows are added or removed."""
    inputs = open_inputs(spark, data_dir)
    splitter = StableSplitter()
    cleaned_df, _ = clean_with_stats(inputs)
    return cleaned_df.select(
        *ROW_KEY, "label", splitter.split_of(splitter.draw()).alias("split")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, like count and share of each split."""
    return profiling.split_summary(spark, _get_split_sizes(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the three input tables, their join and the three model inputs."""
    inputs = open_inputs(spark, data_dir)
    stats = census_of(inputs)
    return profiling.table_shapes(
        inputs, stats, compute_split_sizes(stats.label_counts)
    )


def train_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train like rate ``g``, used as the smoothing prior and as the fallback for unseen keys."""
    return profiling.train_prior(spark, _get_split_sizes(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balanced class weights for training, with null for an absent class."""
    return profiling.class_weights(spark, _get_split_sizes(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct authors and publishers after cleaning, and distinct values of all four keys in train."""
    return reports.distinct_counts(prepare(spark, data_dir))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation and test rows that get default features because one of their keys is unseen in train."""
    pipeline = prepare(spark, data_dir)
    reader_counts_df, book_counts_df = (
        profiling.count_rows_per_split(pipeline.split.rows, key)
        for key in ("user_id", "item_pos")
    )
    book_counts_df = materialize(pipeline.with_book_keys(book_counts_df), "book-splits")
    book_coverage_dfs = (
        profiling.cold_start_coverage(book_counts_df, key)
        for key in TARGET_ENCODED_COLUMNS
    )
    return union_all(
        profiling.cold_start_coverage(reader_counts_df, "user_id"), *book_coverage_dfs
    )
