"""Queries that save a run with the best stored network and use it to score landed ratings or the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.plans import modelling, predicting
from shelfsignal.plans.ingestion import EXPORT_NAMES, open_inputs
from shelfsignal.sources.landing import land_files_by_kind, landed_file_id
from shelfsignal.sources.scratch import scratch_path
from shelfsignal.sources.tables import RatingInputs, read_table
from shelfsignal.sources.weights import read_networks


def _create_saved_run(spark: SparkSession, data_dir: str) -> tuple[RatingInputs, str]:
    inputs = open_inputs(spark, data_dir)
    run_dir = scratch_path(spark, "run")
    modelling.bundle_best_model(
        inputs,
        read_networks(spark, data_dir),
        f"{run_dir}/bundle",
        f"{run_dir}/rating_state",
    )
    return inputs, run_dir


def score_landed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered files, and write each valid rating's features, prediction and true label."""
    inputs, run_dir = _create_saved_run(spark, data_dir)
    paths = land_files_by_kind(
        read_table(spark, data_dir, "csv_files"),
        f"{run_dir}/landed",
        list(EXPORT_NAMES),
    )
    return predicting.score_landed_files(
        inputs, paths, run_dir, run_dir, landed_file_id
    )


def recommend_for_new_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 20 books by like probability for cold-start readers at each age 10, 20, ..., 100."""
    inputs, run_dir = _create_saved_run(spark, data_dir)
    return predicting.write_recommendations(inputs.books, run_dir, run_dir)
