import random

import pandas as pd
import pytest

from shelfsignal import cli
from shelfsignal.plans.csv_profile import profile_exports
from shelfsignal.plans.incremental import ItemStatistics, StoredCatalogue
from shelfsignal.plans.ingestion import EXPORT_NAMES, open_inputs
from shelfsignal.queries import loading
from shelfsignal.queries.cleaning_sql import BOOK_CATALOGUE
from shelfsignal.queries.features_sql import FEATURE_TABLE
from shelfsignal.sources import csv_files
from shelfsignal.sources.landing import land_files, landed_file_id
from tests import brute_force
from tests.odd_rows import CSV_FILES
from tests.support import (
    assert_same_rows,
    collect_as_pandas,
    table,
    collect_sorted_tuples,
)

BOOK_HEADER = "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher\n"
RATING_HEADER = "User-ID,ISBN,Book-Rating\n"


def make_multiline_csv_files(spark, n_records: int):
    """Generate well-formed synthetic book CSV files with embedded quotes, commas and line breaks."""
    rng, tokens = random.Random(5), [
        "a",
        "é",
        " ",
        '"',
        '"',
        ",",
        "\n",
        "\r\n",
        "\\",
        "#",
        "NA",
        "\0",
        "\uffff",
    ]

    def make_field() -> str:
        text = "".join(rng.choices(tokens, k=rng.randrange(4)))
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\n') or rng.random() < 0.3
            else text
        )

    def make_record() -> str:
        return ",".join(make_field() for _ in range(rng.randrange(7))) + rng.choice(
            ["\n", "\r\n"]
        )

    texts = [
        BOOK_HEADER + "".join(make_record() for _ in range(n))
        for n in (0, 3, n_records, n_records)
    ]
    texts += [text for kind, text in CSV_FILES if kind == "books"]
    return table(
        spark, "csv_files", [(i - 1, "books", text) for i, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("books", loading.load_books_csv),
        ("ratings", loading.load_ratings_csv),
        ("users", loading.load_readers_csv),
    ],
)
def test_csv_loaders_return_accepted_records(spark, tables, kind, query):
    assert_same_rows(
        query(spark, tables.path),
        brute_force.accepted_records(tables.read("csv_files"), kind),
    )


def test_load_report_accounts_for_every_file(spark, tables):
    files = tables.read("csv_files")
    records = pd.concat(
        brute_force.parse_csv_records(files, kind) for kind in brute_force.CSV_COLUMNS
    )
    counts = pd.crosstab(records.file_id, "n_" + records.status).reindex(
        files.file_id, fill_value=0
    )
    expected = files.merge(counts.assign(n_records=counts.sum(axis=1)).reset_index())
    result = loading.csv_load_report(spark, tables.path)
    assert_same_rows(result, expected[result.columns])


@pytest.mark.parametrize("own_task_bytes", [csv_files.OWN_TASK_BYTES, 150])
def test_multiline_parsing_matches_csv_module(spark, monkeypatch, own_task_bytes):
    monkeypatch.setattr(csv_files, "OWN_TASK_BYTES", own_task_bytes)
    files = make_multiline_csv_files(spark, 3000)
    records = csv_files.parse_texts(files, "books")
    assert_same_rows(
        records.drop("record"),
        brute_force.parse_csv_records(collect_as_pandas(files), "books"),
    )


def test_landed_files_are_unchanged_and_large_files_are_read_in_blocks(
    spark, tmp_path, monkeypatch, as_if_large
):
    files = make_multiline_csv_files(spark, 600)
    land_files(files, f"{tmp_path}/in box")
    for file in files.collect():
        assert (
            tmp_path / f"in box/{file.file_id}.csv"
        ).read_bytes() == file.csv_text.encode()

    monkeypatch.setattr(csv_files, "OWN_TASK_BYTES", len(BOOK_HEADER))
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 150)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        records = csv_files.parse_files(
            spark, f"{tmp_path}/in box", "books", landed_file_id
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        records.drop("record"),
        brute_force.parse_csv_records(collect_as_pandas(files), "books"),
    )


def test_read_strategies_agree_on_corrupt_files_and_unclosed_quote_rejects_one_record(
    spark, tmp_path, monkeypatch
):
    # These files are corrupted on purpose.
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        " ",
        '"',
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"\n',
    ]
    prefixes = ["", "\n", "\r\n\n", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\r\n"]
    texts = [
        BOOK_HEADER + '1,"stray\n' + "2,plain\n" * 98 + last
        for last in ('3,"A, B"\n', '3,5" disk', "3,end\r")
    ]
    texts += [
        rng.choice(prefixes) + BOOK_HEADER + "".join(rng.choices(tokens, k=size))
        for size in range(200)
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())

    results = []
    for own_task_bytes, whole_file_bytes in ((10_000, 10_000), (1, 10_000), (1, 1)):
        monkeypatch.setattr(csv_files, "OWN_TASK_BYTES", own_task_bytes)
        monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
        results.append(
            collect_sorted_tuples(
                csv_files.parse_files(spark, str(tmp_path), "books", landed_file_id)
            )
        )
    assert results[0] == results[1] == results[2]
    assert [row[-1] for row in results[0][:300]] == (
        ["unclosed_quote"] + ["accepted"] * 99
    ) * 3
    assert [row[3] for row in results[0][99:300:100]] == ["A, B", '5" disk', "end\r"]


def test_long_field_is_not_truncated(spark):
    title = 'say "hello",\r\n' * 100_000
    files = table(
        spark,
        "csv_files",
        [(1, "books", BOOK_HEADER + '1,"' + title.replace('"', '""') + '",A')],
    )
    assert csv_files.parse_texts(files, "books").select(
        "title", "author"
    ).collect() == [(title, "A")]


def test_exports_are_read_by_header_name_and_rejects_are_quarantined(spark, tmp_path):
    (tmp_path / "Books.csv").write_text(
        BOOK_HEADER.strip() + ",Cover\n007,T,A,1999,P,cover.png\n"
    )
    (tmp_path / "Books-Ratings.csv").write_text(
        RATING_HEADER + "1,007,9\nten,007,9\n1,007,9,x\n2,007,0\n"
    )
    (tmp_path / "Users.csv").write_text(
        'User-ID,Location,Age\n1,"here, there",30\n2,nowhere,NULL\n'
    )
    books, ratings, readers = open_inputs(spark, str(tmp_path), f"{tmp_path}/imported")
    assert collect_sorted_tuples(books) == [("007", "T", "A", "1999", "P", 0)]
    assert collect_sorted_tuples(ratings) == [(1, "007", 9, 0), (2, "007", 0, 1)]
    assert collect_sorted_tuples(readers) == [(1, 30, 0), (2, None, 1)]
    rejects = collect_sorted_tuples(
        csv_files.get_rejected_records(
            spark.read.parquet(f"{tmp_path}/imported/records/ratings")
        )
    )
    assert [row[1:] for row in rejects] == [
        (2, "ten,007,9", "bad_number"),
        (3, "1,007,9,x", "too_wide"),
    ]
    assert rejects[0][0].endswith("/Books-Ratings.csv")


def test_profile_includes_extra_columns_in_source_and_joined_stats(
    spark, tmp_path, capsys
):
    books = "1,T,A,1999,P,new\n1,,A,1999,P\n,Keyless\n2,Unread\n"
    (tmp_path / "Books.csv").write_text(f"{BOOK_HEADER.strip()},Note\n{books}")
    (tmp_path / "Books-Ratings.csv").write_text(
        RATING_HEADER.strip() + ",Note\n 7,1,9\n7,,N/A,x\nten,1,9\n8,1,5\n"
    )
    (tmp_path / "Users.csv").write_text(
        'User-ID,Location,Age,Joined\n07,"here, there",30\n7,,,2004\n9,a,1,b,c\n'
    )
    paths = {kind: f"{tmp_path}/{name}" for kind, name in EXPORT_NAMES.items()}
    profile = {
        (row.dataset, row.column_name): row[2:]
        for row in profile_exports(spark, paths).collect()
    }
    assert profile["books", "Note"] == (4, 6, 3, ["new", None, None, None])
    assert profile["ratings", "User-ID"] == (3, 4, 0, [" 7", "7", "8"])
    assert profile["users", "Location"] == (2, 4, 1, ["here, there", None])
    nulls = {
        "ISBN": 2,
        "Book-Title": 2,
        "Book-Author": 2,
        "Year-Of-Publication": 2,
        "Publisher": 2,
        "Note (books)": 4,
    }
    nulls |= {
        "User-ID": 0,
        "Book-Rating": 2,
        "Note (ratings)": 4,
        "Location": 3,
        "Age": 3,
        "Joined": 3,
    }
    joined_stats = {
        name: stats for (dataset, name), stats in profile.items() if dataset == "joined"
    }
    assert (
        joined_stats == {name: (6, 12, n_null, []) for name, n_null in nulls.items()}
        and len(profile) == 26
    )

    cli.main(["profile", str(tmp_path)])
    assert "here, there" in capsys.readouterr().out


def test_features_from_landed_files(spark, tables, tmp_path):
    def load_indexed_records(kind: str, position_col: str) -> list[dict]:
        records = brute_force.accepted_records(tables.read("csv_files"), kind)
        return records.assign(**{position_col: range(len(records))}).to_dict("records")

    imported_tables = tables.replacing(
        tmp_path,
        books=load_indexed_records("books", "item_pos"),
        ratings=load_indexed_records("ratings", "rating_pos"),
        readers=load_indexed_records("users", "user_pos"),
    )
    assert_same_rows(
        loading.csv_files_to_features(spark, tables.path),
        imported_tables.sql(FEATURE_TABLE),
    )


def test_catalogue_merge_keeps_first_row_per_book(spark, tables):
    new_books = brute_force.accepted_records(tables.read("csv_files"), "books")
    expected = (
        pd.concat([tables.sql(BOOK_CATALOGUE), new_books])
        .dropna(subset="item_id")
        .drop_duplicates("item_id")
    )
    result = loading.merge_catalogue_deliveries(spark, tables.path)
    assert_same_rows(result, expected[result.columns])


def test_catalogue_merge_is_idempotent(spark, tmp_path):
    for _ in range(2):
        catalogue = StoredCatalogue(spark, str(tmp_path))
        catalogue.start_from(table(spark, "books", [(0, "1", None, "A", "1999", "P")]))
        catalogue.merge(
            table(
                spark,
                "csv_files",
                [(4, "books", BOOK_HEADER + "1,Late\n2,New\n2,Newer\n,Keyless\n")],
            )
        )
        assert collect_sorted_tuples(catalogue.table.read()) == [
            ("1", None, "A", "P", None, None),
            ("2", "New", None, None, 4, 2),
        ]


def test_item_statistics_include_initial_and_incremental_ratings(spark, tables):
    new_ratings = brute_force.accepted_records(
        tables.read("csv_files"), "ratings"
    ).assign(new=1)
    ratings = brute_force.label_ratings(
        pd.concat([tables.read("ratings").assign(new=0), new_ratings])
    )
    expected = ratings.groupby("item_id").agg(
        n_rows=("label", "size"), n_liked=("label", "sum"), n_new=("new", "sum")
    )
    expected["item_te"] = (expected.n_liked + 5 * ratings.label.mean()) / (
        expected.n_rows + 5
    )
    log_counts = expected.eval("log(1 + n_rows)")
    expected["item_popularity"] = log_counts / log_counts.max()
    assert_same_rows(
        loading.upsert_item_statistics(spark, tables.path), expected.reset_index()
    )


def test_item_statistics_upsert_is_idempotent_per_file(spark, tmp_path):
    text = RATING_HEADER + "1,old,9\n1,new,2\n"
    for file_ids in ([1], [1], [1, 2]):
        statistics = ItemStatistics(spark, str(tmp_path))
        statistics.start_from(
            table(spark, "ratings", [(0, 1, "old", 3), (1, 1, "idle", 10)])
        )
        statistics.add(
            table(
                spark, "csv_files", [(file_id, "ratings", text) for file_id in file_ids]
            )
        )
    assert collect_sorted_tuples(statistics.table.read()) == [
        ("idle", 1, 1, 0),
        ("new", 2, 0, 2),
        ("old", 3, 2, 2),
    ]
