"""Joins between ratings, books and readers.

Join keys are compared with exact, null-safe equality, and duplicate keys fan out. Operations that only count
joined rows track multiplicities instead of materializing every combination.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, count, isnull, lit

from shelfsignal.functions.numbers import nan_to_null
from shelfsignal.operators.sizing import repartition_if_small
from shelfsignal.operators.skew import lookup_join
from shelfsignal.sources.tables import RatingInputs


def replace_nan_with_null(inputs: RatingInputs) -> RatingInputs:
    """Replace NaN ratings and ages with null."""
    return inputs._replace(
        ratings=inputs.ratings.withColumn("rating", nan_to_null("rating")),
        readers=inputs.readers.withColumn("age", nan_to_null("age")),
    )


def _make_lookup_join(
    ratings: DataFrame, how: str, may_repeat: bool = True
) -> Callable[..., DataFrame]:
    """Return a null-safe ``lookup_join`` configured for DataFrames derived from ``ratings``."""
    return partial(
        lookup_join,
        how=how,
        row_id="rating_pos",
        null_safe=True,
        may_repeat=may_repeat,
        keys_like=ratings,
    )


def _join(
    books: DataFrame,
    ratings: DataFrame,
    readers: DataFrame,
    how: str,
    may_repeat: bool = True,
) -> DataFrame:
    join_fn = _make_lookup_join(ratings, how, may_repeat)
    # Join readers first: they add fewer bytes than books, which keeps the second shuffle smaller.
    with_readers = join_fn(
        repartition_if_small(ratings, "rating_pos"), readers, "user_id", plain_scan=True
    )
    return join_fn(with_readers, books, "item_id")


def join_inputs(inputs: RatingInputs) -> DataFrame:
    """Inner join books, ratings and readers, keeping all columns."""
    return _join(*replace_nan_with_null(inputs), "inner")


def join_collapsing_null_keys(
    inputs: RatingInputs,
    book_group_col: str,
    reduce_text_cols: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``join_inputs``, but each output row represents ``copies`` joined rows.

    Ratings with a null join key match every book or reader with a null key, so the output grows quadratically.
    Cleaning drops those rows and needs only their count and mean age. Null-key readers are therefore pre-aggregated
    into one row with an age and one without, and null-key books into one row per value of ``book_group_col``. All
    other rows have ``copies`` set to 1.

    Books are joined first. ``reduce_text_cols`` then derives numeric columns from the text, so the text does not
    need to be shuffled for the reader join.
    """
    books, ratings, readers = replace_nan_with_null(inputs)
    null_key_books = (
        books.where("item_id IS NULL")
        .groupBy("item_id", book_group_col)
        .agg(count("*").alias("n_books"))
    )
    null_key_readers = (
        readers.where("user_id IS NULL")
        .groupBy("user_id", isnull("age").alias("ageless"))
        .agg(avg("age").alias("age"), count("*").alias("n_readers"))
        .drop("ageless")
    )
    books = books.where("item_id IS NOT NULL").unionByName(
        null_key_books, allowMissingColumns=True
    )
    readers = readers.where("user_id IS NOT NULL").unionByName(
        null_key_readers, allowMissingColumns=True
    )
    join_fn = _make_lookup_join(ratings, "inner")
    with_books = join_fn(
        repartition_if_small(ratings, "rating_pos"), books, "item_id", plain_scan=True
    )
    joined_df = join_fn(
        reduce_text_cols(with_books), readers, "user_id", plain_scan=True
    )
    multiplicity = coalesce("n_books", lit(1)) * coalesce("n_readers", lit(1))
    return joined_df.withColumn("copies", multiplicity).drop("n_books", "n_readers")


def with_match_counts(inputs: RatingInputs) -> DataFrame:
    """Return one row per rating, with its match counts in ``n_books`` and ``n_readers``."""
    books, ratings, readers = replace_nan_with_null(inputs)
    books = books.groupBy("item_id").agg(count("*").alias("n_books"))
    readers = readers.groupBy("user_id").agg(count("*").alias("n_readers"))
    return _join(books, ratings, readers, "left", may_repeat=False).fillna(
        0, ["n_books", "n_readers"]
    )
