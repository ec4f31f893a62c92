"""Target encodings for authors, publishers and books, and book popularity, computed from the train split.

All features derive from count tables with ``n_rows`` and ``n_liked`` per key. Counts are additive, so they can be
computed once per book and rolled up, or updated incrementally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    log1p,
    struct,
    try_divide,
)

from shelfsignal.functions.numbers import double_literal
from shelfsignal.functions.shapes import inline_rows
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.ordering import with_running_totals
from shelfsignal.operators.skew import lookup_join
from shelfsignal.schema import ROW_KEY

# The output feature and smoothing strength (the weight of the prior, in rows) for each encoded column.
TARGET_ENCODED_COLUMNS = {
    "author": "author_te",
    "publisher": "publisher_te",
    "item_id": "item_te",
}
SMOOTHING = {"author": 10, "publisher": 10, "item_id": 5}


def label_counts(label: Column | str = "label") -> list[Column]:
    """Return the aggregate expressions ``n_rows`` and ``n_liked`` over the non-null labels."""
    return [
        F.count(label).alias("n_rows"),
        coalesce(F.sum(label), lit(0)).alias("n_liked"),
    ]


def roll_up(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum finer-grained counts by ``group_cols``, excluding keys with a zero row count."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_liked")]
    return counts.where(col("n_rows") > 0).groupBy(*group_cols).agg(*sum_exprs)


def _unpivot_keys(book_counts: DataFrame) -> DataFrame:
    keys = inline_rows(
        {"column_name": key, "key_value": col(key)} for key in TARGET_ENCODED_COLUMNS
    )
    return book_counts.select(keys, "n_rows", "n_liked")


def roll_up_all(book_counts: DataFrame) -> DataFrame:
    """Roll up author, publisher and book id counts in one aggregation, keyed by ``column_name`` and ``key_value``."""
    return roll_up(_unpivot_keys(book_counts), "column_name", "key_value")


def count_keys(book_counts: DataFrame) -> DataFrame:
    """Like ``roll_up_all``, but keep zero-count keys and flag keys found in multiple book rows as ``is_shared``."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_liked")]
    is_shared = (F.count("*") > 1).alias("is_shared")
    return (
        _unpivot_keys(book_counts)
        .groupBy("column_name", "key_value")
        .agg(*sum_exprs, is_shared)
    )


def select_key_counts(key_counts: DataFrame, key: str) -> DataFrame:
    """Select the ``roll_up`` result for one key column from the combined counts."""
    filtered_df = key_counts.where((col("column_name") == key) & (col("n_rows") > 0))
    return filtered_df.select(col("key_value").alias(key), "n_rows", "n_liked")


def compute_prior(counts: DataFrame) -> float | None:
    """Return the overall like rate of a count table."""
    return counts.agg(try_divide(F.sum("n_liked"), F.sum("n_rows"))).first()[0]


def most_rows(counts: DataFrame) -> int | None:
    """Return the maximum row count of any key, used to normalise popularity."""
    max_row = counts.select("n_rows").orderBy(desc("n_rows")).first()
    return max_row and max_row.n_rows


def smoothed_like_rate(
    n_liked: Column, n_rows: Column, prior: float | None, strength: Column | float
) -> Column:
    """Return the like rate smoothed towards the prior, using ``strength`` as the pseudo-count."""
    return (n_liked + double_literal(prior) * strength) / (n_rows + strength)


def popularity(n_rows: Column, max_count: int | None) -> Column:
    """Return the log of the count, normalised so that zero maps to 0 and ``max_count`` maps to 1."""
    return log1p(n_rows) / log1p(double_literal(max_count or 1))


def encoding_table(
    counts: DataFrame,
    key: str,
    prior: float | None,
    smoothing: Mapping[str, float] = SMOOTHING,
) -> DataFrame:
    """Add the target encoding for ``key`` to its count table."""
    return counts.withColumn(
        TARGET_ENCODED_COLUMNS[key],
        smoothed_like_rate(col("n_liked"), col("n_rows"), prior, smoothing[key]),
    )


def with_popularity(item_counts: DataFrame, max_count: int | None) -> DataFrame:
    """Add ``item_popularity`` to a table of counts per book."""
    return item_counts.withColumn(
        "item_popularity", popularity(col("n_rows"), max_count)
    )


def with_key_totals(book_counts: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Add the totals ``<key>_rows`` and ``<key>_liked`` for each book row's author, publisher and id.

    ``key_counts`` is the result of ``roll_up_all``. It may omit keys found in only one book row, as their totals equal
    that row's own counts. Joining at the book level leaves only one join against the much larger ratings table.
    """
    books = book_counts
    for key in TARGET_ENCODED_COLUMNS:
        fallback_cols = {f"{key}_rows": "n_rows", f"{key}_liked": "n_liked"}
        totals = select_key_counts(key_counts, key).toDF(key, *fallback_cols)
        books = lookup_join(
            books, totals, key, "left", row_id="item_pos", keys_like=book_counts
        )
        books = books.withColumns(
            {total: coalesce(total, count) for total, count in fallback_cols.items()}
        )
    return books.drop("author", "publisher", "n_rows", "n_liked")


@dataclass(frozen=True)
class BookEncoder:
    """Computes book features from the output of ``with_key_totals`` and the encoding parameters."""

    totals: DataFrame
    prior: float | None
    most: int | None
    smoothing: Mapping[str, float] = field(default_factory=SMOOTHING.copy)

    def encode(self, df: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        """Add ``item_id``, the three target encodings and popularity to rows with an assigned split.

        Train rows use leave-one-out encoding to prevent target leakage. Keys unseen in the train split
        have zero totals, so they get the prior and a popularity of 0.
        """
        joined_df = lookup_join(
            df,
            self.totals,
            "item_pos",
            row_id="rating_pos",
            keys_like=keys_like,
            plain_scan=True,
        )
        return self._features(joined_df, df.columns)

    def encode_in_order(
        self, df: DataFrame, rows_like: DataFrame, n_rows: int
    ) -> DataFrame:
        """Like ``encode``, but return the rows in catalogue order with a zero-based ``row_no``.

        Each book's totals sort just before its ratings and are forward-filled onto them, so a single shuffle of rows
        without book features both joins and sorts. See ``with_running_totals`` for the other arguments.
        """
        books = self.totals.select(
            "item_pos", struct(*self.totals.drop("item_pos").columns).alias("_book")
        )
        is_rating = isnull("_book")
        filled_df = with_running_totals(
            union_all(df, books),
            None,
            ROW_KEY,
            sums={"row_no": is_rating.cast("int")},
            lasts={"_totals": col("_book")},
            n_rows=n_rows,
            rows_like=union_all(rows_like, books),
        )
        return self._features(
            filled_df.where(is_rating).select("*", "_totals.*"), [*df.columns, "row_no"]
        )

    def _features(
        self, joined_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        excluded_rows = (col("split") == "train").cast("int")
        excluded_likes = excluded_rows * col("label")
        features = {"item_popularity": popularity(col("item_id_rows"), self.most)}
        for key, feature in TARGET_ENCODED_COLUMNS.items():
            n_liked = col(f"{key}_liked") - excluded_likes
            n_rows = col(f"{key}_rows") - excluded_rows
            features[feature] = smoothed_like_rate(
                n_liked, n_rows, self.prior, self.smoothing[key]
            )
        return joined_df.withColumns(features).select(
            *passthrough_cols, "item_id", *features
        )
