from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfsignal.queries import streams
from shelfsignal.sources.commits import AppendTable
from shelfsignal.streaming.backfill import split_into_deliveries
from shelfsignal.streaming.ratings import (
    EncodingStream,
    RatingFileStream,
    ReaderHistoryStream,
    ReaderStateStream,
)
from shelfsignal.streaming.requests import OutcomeStream
from shelfsignal.streaming.runner import read_stream
from tests import brute_force
from tests.odd_rows import make_request_body
from tests.support import assert_same_rows, table, collect_sorted_tuples


def test_streaming_responses_match_batch(spark, tables, expected_answers):
    assert_same_rows(
        streams.answer_request_stream(spark, tables.path), expected_answers
    )


def test_counts_request_outcomes_per_hour(spark, tables):
    request_log = tables.read("predict_requests")
    rows = (
        request_log.drop_duplicates()
        .dropna(subset="received_at")
        .merge(brute_force.parse_requests(request_log))
    )
    time = rows.received_at.dt
    keys = {
        "request_date": time.date,
        "request_hour": time.hour,
        "outcome": rows.error_code.fillna("valid"),
    }
    expected = (
        rows.assign(**keys).groupby(list(keys)).size().reset_index(name="n_requests")
    )
    assert_same_rows(streams.stream_request_outcomes(spark, tables.path), expected)


def test_rating_file_stream_matches_reference(spark, tables):
    expected = brute_force.label_ratings(
        brute_force.accepted_records(tables.read("csv_files"), "ratings")
    )
    assert_same_rows(streams.stream_ratings_files(spark, tables.path), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 100])
def test_backfill_batches_contain_every_row_once_in_order(spark, n_rows):
    batches = split_into_deliveries(spark.range(n_rows), "id")
    assert [
        row[0] for batch_df in batches for row in collect_sorted_tuples(batch_df)
    ] == list(range(n_rows))


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a helper that fails a query between its first commit and its checkpoint, then restarts it."""
    original_commit = AppendTable.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("power cut")

    def run_with_restart(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(AppendTable, "commit", commit_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


@pytest.fixture
def feed(spark, tmp_path, crash_and_restart):
    """Return a helper that runs a streaming job on each input batch, with a crash and restart on the second."""

    def run_batches(job, table_name, *batches):
        for batch_index, rows in enumerate(batches):
            table(spark, table_name, rows).write.mode("append").parquet(
                f"{tmp_path}/inbox"
            )
            stream_df = read_stream(spark, f"{tmp_path}/inbox", table_name)
            if batch_index == 1:
                crash_and_restart(lambda stream_df=stream_df: job.start(stream_df))
            else:
                job.start(stream_df).awaitTermination()
        return collect_sorted_tuples(job.table.read())

    return run_batches


def test_reader_state_recovers_from_crash_and_handles_out_of_order_ratings(
    spark, tmp_path, feed
):
    batches = [
        [(9, 1, "a", 2), (8, 2, "a", 9)],
        [(1, 1, "a", 9), (2, 1, "a", 0)],
        [(3, 1, "b", 8), (10, 2, None, 1)],
    ]
    job = ReaderStateStream(spark, f"{tmp_path}/out")
    assert feed(job, "ratings", *batches) == [(1, 3, 2, 3 / 5, 0), (2, 1, 1, 2 / 3, 1)]


def test_reader_history_recovers_from_crash_between_commits(spark, tmp_path, feed):
    batches = [
        [(1, 1, "a", 9)],
        [(3, 1, "a", 2), (2, 2, "a", 2)],
        [(5, 1, "b", 8), (4, 1, "b", 8)],
    ]
    assert feed(ReaderHistoryStream(spark, f"{tmp_path}/out"), "ratings", *batches) == [
        (1, 1, 1, 0, 0.5, None),
        (2, 2, 0, 0, 0.5, None),
        (3, 1, 0, 1, 1, 1),
        (4, 1, 1, 2, 0, 1 / 2),
        (5, 1, 1, 3, 1, 2 / 3),
    ]


def test_encoding_counts_recover_from_crash(spark, tmp_path, feed):
    books_df = table(
        spark,
        "books",
        [(0, "a", "T", None, "1999", "P"), (1, "a", "T", "Zed", "1999", "P")],
    )
    batches = [[(1, 1, "a", 9)], [(2, 1, "a", 2), (3, 1, "unknown", 9)]]
    assert feed(EncodingStream(books_df, f"{tmp_path}/out"), "ratings", *batches) == [
        ("author", "Unknown", 2, 1),
        ("author", "Zed", 2, 1),
        ("item_id", "a", 4, 2),
        ("publisher", "P", 4, 2),
    ]


def test_outcomes_count_late_requests_and_ignore_duplicates(spark, tmp_path, feed):
    old_ts = datetime(2020, 1, 1, 23, 59)
    new_ts = datetime(2026, 3, 8, 2, 30)
    valid_request = (1, new_ts, make_request_body())
    late_request = (2, old_ts, "{}")
    batches = [
        [valid_request] * 50,
        [late_request, valid_request],
        [late_request, (3, old_ts, "{}"), (4, None, "")],
    ]
    assert feed(
        OutcomeStream(spark, f"{tmp_path}/out"), "predict_requests", *batches
    ) == [
        (date(2020, 1, 1), 23, "missing_fields", 2),
        (date(2026, 3, 8), 2, "valid", 1),
    ]


def test_ingests_each_rating_file_exactly_once_and_stores_rejected_rows(
    spark, tmp_path, crash_and_restart
):
    (tmp_path / "in box").mkdir()
    job = RatingFileStream(spark, f"{tmp_path}/out")
    for file_id in (2, 1):
        (tmp_path / f"in box/{file_id}.csv").write_text(
            "User-ID,ISBN,Book-Rating\nx,a,9\n1,a,0\n1,a,8\n"
        )
        crash_and_restart(lambda: job.start(f"{tmp_path}/in box"))
    assert collect_sorted_tuples(job.table.read()) == [
        (1, 3, 1, "a", 8, 1),
        (2, 3, 1, "a", 8, 1),
    ]
    assert collect_sorted_tuples(job.rejects.read()) == [
        (1, 1, "x,a,9", "bad_number"),
        (2, 1, "x,a,9", "bad_number"),
    ]
