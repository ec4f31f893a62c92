import pytest

from shelfsignal.operators import catalogue, ordering, sizing
from tests.support import table, collect_sorted_tuples

UNIQUE_BOOKS = [
    (i, str(i), f"Title {i}", "Author", "2000", None) for i in range(100, 400)
]
FIRST_OCCURRENCES = [
    (1, "a", "First", None, "1", "P"),
    (2, None, "No number", "A", "2", "P"),
    (3, "b", "Twice", "A", "3", "P"),
]
LATER_DUPLICATES = [
    (9, "a", "Later", "A", "4", "P"),
    (8, None, None, "A", "5", "P"),
    FIRST_OCCURRENCES[2],
]


@pytest.mark.parametrize(("broadcast_bytes", "n_moved"), [(30_000, 6), (1, 306)])
def test_only_books_with_duplicate_ids_are_shuffled(
    spark, little_broadcast, monkeypatch, broadcast_bytes, n_moved
):
    shuffled_counts = []

    def first_per_key_spy(df, *args):
        shuffled_counts.append(df.count())
        return ordering.first_per_key(df, *args)

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(catalogue, "first_per_key", first_per_key_spy)
    catalogue_df = catalogue.build_catalogue(
        table(spark, "books", LATER_DUPLICATES + UNIQUE_BOOKS + FIRST_OCCURRENCES)
    )
    assert collect_sorted_tuples(catalogue_df) == [
        (*book[:4], book[5]) for book in FIRST_OCCURRENCES + UNIQUE_BOOKS
    ]
    assert shuffled_counts == [n_moved]
