import json

import pytest

from shelfsignal import cli
from shelfsignal.plans.incremental import ItemStatistics, StoredCatalogue
from shelfsignal.queries import cleaning_sql, features_sql, streams_sql
from shelfsignal.streaming.ratings import (
    EncodingStream,
    RatingFileStream,
    ReaderHistoryStream,
    ReaderStateStream,
)
from shelfsignal.streaming.requests import OutcomeStream
from tests.odd_rows import LARGE_ID, TITLES
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize("job", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_help_prints_job_docstring(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__[:30] in capsys.readouterr().out


def test_clean_and_prepare_share_output_dir_and_respect_options(
    spark, tables, tmp_path
):
    cli.main(["clean", tables.path, str(tmp_path)])
    cli.main(
        [
            "prepare",
            tables.path,
            str(tmp_path),
            "--history-order",
            "arrival",
            "--scale-on",
            "train",
        ]
    )
    features = spark.read.parquet(f"{tmp_path}/features")
    for result, sql in [
        (spark.read.parquet(f"{tmp_path}/cleaned"), cleaning_sql.CLEANED_RATINGS),
        (features.where("split = 'train'"), features_sql.HISTORY_IN_ARRIVAL_ORDER),
        (features.where("split != 'train'"), features_sql.SCALED_BY_TRAIN_BOUNDS),
    ]:
        expected = tables.sql(sql)
        assert_same_rows(result.select(*expected.columns), expected)


def test_named_query_saves_result_and_refuses_to_overwrite(spark, tables, tmp_path):
    args = ["query", "book_catalogue", tables.path, "--save-to", f"{tmp_path}/result"]
    cli.main(args)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        tables.sql(cleaning_sql.BOOK_CATALOGUE),
    )
    with pytest.raises(FileExistsError):
        cli.main(args)


def test_single_prediction_matches_batch_prediction(
    spark, tables, expected_answers, tmp_path, capsys
):
    cli.main(
        [
            "rebundle",
            tables.path,
            f"{tables.path}/network_weights.parquet",
            f"{tmp_path}/bundle",
        ]
    )
    cli.main(["ask", f"{tmp_path}/bundle", TITLES[0], "Zed", "2001", "P", "25"])
    expected = expected_answers.set_index("request_id").loc[LARGE_ID]
    response = json.loads(capsys.readouterr().out)
    assert response["probabilitas_suka"] == pytest.approx(expected.probability)
    assert response["pesan_buku"] == expected.message


def test_merge_is_idempotent(spark, tables, tmp_path):
    stores = (
        StoredCatalogue(spark, f"{tmp_path}/catalogue"),
        ItemStatistics(spark, f"{tmp_path}/item_statistics"),
    )
    snapshots = []
    for _ in range(2):
        cli.main(
            ["merge", tables.path, f"{tables.path}/csv_files.parquet", str(tmp_path)]
        )
        snapshots.append(
            [collect_sorted_tuples(store.table.read()) for store in stores]
        )
    assert snapshots[0] == snapshots[1] and all(snapshots[0])


def test_rating_streams_process_available_data_and_stop(spark, tables, tmp_path):
    ratings_glob = f"{tables.path}/ratings.*"
    cli.main(["track-readers", ratings_glob, f"{tmp_path}/readers"])
    cli.main(["track-history", ratings_glob, f"{tmp_path}/history"])
    cli.main(["track-encodings", tables.path, ratings_glob, f"{tmp_path}/keys"])
    books = spark.read.parquet(f"{tables.path}/books.parquet")
    for result, sql in [
        (
            ReaderStateStream(spark, f"{tmp_path}/readers").table.read(),
            streams_sql.READER_STATES,
        ),
        (
            ReaderHistoryStream(spark, f"{tmp_path}/history").table.read(),
            streams_sql.READER_HISTORY,
        ),
        (
            EncodingStream(books, f"{tmp_path}/keys").encodings(),
            streams_sql.KEY_ENCODINGS,
        ),
    ]:
        assert_same_rows(result, tables.sql(sql))


def test_monitoring_and_file_ingestion(spark, tables, tmp_path):
    cli.main(["monitor", f"{tables.path}/predict_requests.*", f"{tmp_path}/outcomes"])
    n_requests = (
        OutcomeStream(spark, f"{tmp_path}/outcomes")
        .table.read()
        .groupBy()
        .sum("n_requests")
        .first()[0]
    )
    assert (
        n_requests
        == tables.read("predict_requests")
        .dropna(subset="received_at")
        .request_id.nunique()
    )

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/7.csv").write_text("User-ID,ISBN,Book-Rating\n1,a,8\n")
    cli.main(["take-in", f"{tmp_path}/inbox", f"{tmp_path}/intake"])
    assert collect_sorted_tuples(
        RatingFileStream(spark, f"{tmp_path}/intake").table.read()
    ) == [(7, 1, 1, "a", 8, 1)]
