"""Queries for the eight individual model features and the full feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shelfsignal.operators import history, profiling, scaling
from shelfsignal.operators.encoding import TARGET_ENCODED_COLUMNS
from shelfsignal.operators.ordering import first_rows
from shelfsignal.plans import exports, reports
from shelfsignal.plans.cleaning import clean_with_stats
from shelfsignal.plans.ingestion import open_inputs
from shelfsignal.plans.preparation import PreparationSettings, prepare
from shelfsignal.schema import ARRIVAL_ORDER, HELD_OUT_SPLITS, ROW_KEY
from shelfsignal.sources.scratch import materialize, scratch_path

_HISTORY_COLUMNS = ("prev_label", "like_rate")


def scale_age_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale age and publication year to [0, 1], using bounds fitted on all cleaned ratings."""
    cleaned_df, stats = clean_with_stats(open_inputs(spark, data_dir))
    bounds = exports.store_bounds(spark, stats.bounds, scratch_path(spark, "scaling"))
    return scaling.with_scaled_columns(
        cleaned_df.select(*ROW_KEY, *scaling.SCALED_COLUMNS), bounds
    )


def scale_with_train_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale held-out ages and years using bounds fitted on train only, without clipping."""
    pipeline = prepare(spark, data_dir, PreparationSettings(scale_on_train=True))
    scaled_df = scaling.with_scaled_columns(
        pipeline.rows_of(*HELD_OUT_SPLITS), pipeline.bounds
    )
    return scaled_df.select(*ROW_KEY, "split", *scaling.SCALED_COLUMNS.values())


def user_history_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train rating with its reader's previous label and running like rate, computed in catalogue order."""
    return (
        prepare(spark, data_dir)
        .with_history("train")
        .select(*ROW_KEY, "user_id", "label", *_HISTORY_COLUMNS)
    )


def user_history_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train rating with its reader's previous label and running like rate, computed in arrival order."""
    pipeline = prepare(
        spark, data_dir, PreparationSettings(history_order=ARRIVAL_ORDER)
    )
    return pipeline.with_history("train").select(
        *ROW_KEY, "user_id", "label", *_HISTORY_COLUMNS
    )


def user_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each reader's train history into counts, a smoothed like rate and the last label."""
    return prepare(spark, data_dir).reader_states()


def user_history_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with its reader's final train state, or defaults for an unseen reader."""
    history_df = prepare(spark, data_dir).with_history(*HELD_OUT_SPLITS)
    return history_df.select(
        *ROW_KEY, "user_id", "split", "user_seen", *_HISTORY_COLUMNS
    )


def author_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's target encoding (smoothed like rate in train)."""
    return prepare(spark, data_dir).encoding_table("author")


def publisher_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's target encoding (smoothed like rate in train)."""
    return prepare(spark, data_dir).encoding_table("publisher")


def item_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's target encoding (smoothed like rate in train) and popularity."""
    return prepare(spark, data_dir).encoding_table("item_id")


def top_liked_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by target encoding. Smoothing keeps authors with few ratings from dominating."""
    return first_rows(
        author_encoding(spark, data_dir), [desc("author_te"), "author"], 20, "place"
    )


def leave_one_out_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train rating's three target encodings, computed without its own label."""
    pipeline = prepare(spark, data_dir)
    return pipeline.book_encoder.encode(pipeline.rows_of("train")).select(
        *ROW_KEY, "label", *TARGET_ENCODED_COLUMNS.values()
    )


def holdout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the train target encodings and book popularity to held-out ratings, with defaults for unseen keys."""
    pipeline = prepare(spark, data_dir)
    encoded_df = pipeline.book_encoder.encode(pipeline.rows_of(*HELD_OUT_SPLITS))
    return encoded_df.select(
        *ROW_KEY, "split", *TARGET_ENCODED_COLUMNS.values(), "item_popularity"
    )


def prepare_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features, label and split of every cleaned rating, and return the written table."""
    return exports.write_features(
        open_inputs(spark, data_dir), scratch_path(spark, "preparation")
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each row's feature vector, label and sample weight by split, and return the written table."""
    return exports.write_model_inputs(
        open_inputs(spark, data_dir), scratch_path(spark, "preparation")
    )


def ordered_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three splits' features together, numbered and sorted in catalogue order."""
    return exports.write_ordered_features(
        open_inputs(spark, data_dir), scratch_path(spark, "export")
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-derived features of the first five train rows, rounded half to even to three decimals."""
    pipeline = prepare(spark, data_dir)
    # History features depend only on preceding rows in this sort order, so the limit can be applied first.
    preview_df = materialize(
        pipeline.rows_of("train").orderBy(*ROW_KEY).limit(profiling.PREVIEW_ROWS),
        "first-rows",
    )
    preview_df = history.with_history(
        preview_df, pipeline.sizes.prior, n_rows=profiling.PREVIEW_ROWS
    )
    return profiling.feature_preview(pipeline.book_encoder.encode(preview_df))


def prepare_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and the ten data reports in one pipeline run, and return the report cells."""
    written_reports = exports.write_features_and_reports(
        open_inputs(spark, data_dir), scratch_path(spark, "preparation")
    )
    return reports.as_cells(written_reports)
