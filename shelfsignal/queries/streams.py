"""Queries that backfill a streaming job from a full table in several batches and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.queries.requests import ANSWER_COLUMNS, save_stored_bundle
from shelfsignal.sources.scratch import scratch_path
from shelfsignal.sources.tables import read_table
from shelfsignal.streaming.backfill import backfill, backfill_files
from shelfsignal.streaming.ratings import (
    EncodingStream,
    RatingFileStream,
    ReaderHistoryStream,
    ReaderStateStream,
)
from shelfsignal.streaming.requests import AnswerStream, OutcomeStream


def answer_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming prediction service's responses to all logged requests."""
    job = AnswerStream(
        spark, save_stored_bundle(spark, data_dir), scratch_path(spark, "answers")
    )
    backfill(
        read_table(spark, data_dir, "predict_requests"),
        "request_id",
        scratch_path(spark, "inbox"),
        job.start,
    )
    return job.table.read().select(*ANSWER_COLUMNS)


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct requests by arrival hour and validation outcome."""
    job = OutcomeStream(spark, scratch_path(spark, "outcomes"))
    backfill(
        read_table(spark, data_dir, "predict_requests"),
        "request_id",
        scratch_path(spark, "inbox"),
        job.start,
    )
    return job.table.read()


def stream_ratings_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files as they land and return the explicit ratings with their labels."""
    job = RatingFileStream(spark, scratch_path(spark, "intake"))
    files = read_table(spark, data_dir, "csv_files").where("file_kind = 'ratings'")
    backfill_files(files, scratch_path(spark, "inbox"), job.start)
    return job.table.read()


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each explicit rating with the user's history as of its arrival."""
    job = ReaderHistoryStream(spark, scratch_path(spark, "reader-history"))
    backfill(
        read_table(spark, data_dir, "ratings"),
        "rating_pos",
        scratch_path(spark, "inbox"),
        job.start,
    )
    return job.table.read()


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's counts, smoothed like rate and latest label after all ratings are processed."""
    job = ReaderStateStream(spark, scratch_path(spark, "reader-states"))
    backfill(
        read_table(spark, data_dir, "ratings"),
        "rating_pos",
        scratch_path(spark, "inbox"),
        job.start,
    )
    return job.table.read()


def stream_key_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target encoding of every author, publisher and book after all ratings are processed."""
    job = EncodingStream(
        read_table(spark, data_dir, "books"), scratch_path(spark, "key-counts")
    )
    backfill(
        read_table(spark, data_dir, "ratings"),
        "rating_pos",
        scratch_path(spark, "inbox"),
        job.start,
    )
    return job.encodings()
