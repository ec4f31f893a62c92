"""Batch inference jobs that score ratings and books with a completed run's ``bundle`` and ``rating_state``."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, lit, xxhash64

from shelfsignal.models.scoring import predict_like_probability, with_prediction
from shelfsignal.operators import cleaning, history
from shelfsignal.operators.answers import with_encodings, with_vector
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.joining import replace_nan_with_null
from shelfsignal.operators.ordering import first_per_key, top_n_per_key
from shelfsignal.operators.screening import screen
from shelfsignal.operators.sizing import repartition_if_small
from shelfsignal.operators.skew import lookup_join
from shelfsignal.plans.ingestion import EXPORT_NAMES, load_files
from shelfsignal.plans.runs import run_in
from shelfsignal.session import run_concurrently
from shelfsignal.sources.bundle import ScoringBundle, load_bundle
from shelfsignal.sources.rating_state import RatingState, load_rating_state
from shelfsignal.sources.scratch import materialize
from shelfsignal.sources.storage import write_once
from shelfsignal.sources.tables import RatingInputs

READER_AGES = tuple(range(10, 101, 10))
NUM_RECOMMENDATIONS = 20
_RECORD_KEY = ("file_id", "record_no")


def _get_first_record_per_key(
    existing: DataFrame,
    landed: DataFrame,
    ratings: DataFrame,
    key: str,
    position_column: str,
) -> DataFrame:
    """Return the first record per key, preferring ``existing`` training inputs over ``landed`` records.

    An approximate pre-filter drops nearly all keys absent from ``ratings`` before the shuffle.
    """
    order_by = [col(position_column).asc_nulls_last(), *_RECORD_KEY]
    return first_per_key(
        screen(union_all(existing, landed).dropna(subset=key), ratings, key),
        [key],
        order_by,
    )


def _impute_and_filter(df: DataFrame, column: str, state: RatingState) -> DataFrame:
    """Impute missing age or pub_year with the saved value, then keep the rows that pass that column's rule."""
    imputed = cleaning.impute_nulls(df, column, state.fills[column])
    return imputed.where(state.rules.checks()[cleaning.IMPUTED_COLUMN_RULES[column]])


def _build_book_features(
    books: DataFrame, bundle: ScoringBundle, state: RatingState
) -> DataFrame:
    """Clean and filter already deduplicated books, replacing author and publisher with their encodings."""
    valid_books = materialize(
        _impute_and_filter(cleaning.clean_books(books, state.rules), "pub_year", state),
        "usable-books",
    )
    return with_encodings(valid_books, bundle.lookups, row_id="item_id").drop(
        "author", "publisher", "year_raw"
    )


def predict_ratings(
    existing: RatingInputs,
    landed: RatingInputs,
    bundle: ScoringBundle,
    state: RatingState,
) -> DataFrame:
    """Clean landed ratings and score them like held-out rows, returning predictions with their true labels.

    Ratings with no matching book or reader are dropped, and duplicates are kept. Each rating is scored independently.
    """
    # Landed records have no position column, so a hash of the record key is used to salt hot keys.
    ratings = cleaning.label_explicit_ratings(landed.ratings, state.rules).withColumn(
        "rating_pos", xxhash64(*_RECORD_KEY)
    )
    books = _get_first_record_per_key(
        existing.books, landed.books, ratings, "item_id", "item_pos"
    )
    books = _build_book_features(
        books.drop("item_pos", "title", *_RECORD_KEY), bundle, state
    )
    readers = _get_first_record_per_key(
        replace_nan_with_null(existing).readers,
        landed.readers,
        ratings,
        "user_id",
        "user_pos",
    )
    readers = _impute_and_filter(readers.select("user_id", "age"), "age", state)

    features = history.with_final_state(ratings, state.readers, bundle.lookups.prior)
    for table, key in ((readers, "user_id"), (books, "item_id")):
        features = lookup_join(
            features,
            materialize(table, key),
            key,
            row_id="rating_pos",
            keys_like=ratings,
        )
    features = with_vector(features, bundle.lookups)
    scored = with_prediction(
        features.withColumn("probability", predict_like_probability(bundle.network))
    )
    return scored.select(
        *_RECORD_KEY,
        "user_id",
        "item_id",
        "label",
        "features",
        "probability",
        "prediction",
    )


def score_landed_files(
    existing: RatingInputs,
    paths: Mapping[str, str],
    run_dir: str,
    output: str,
    identify: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Score CSV files with ``predict_ratings`` and write the result to ``<output>/landed_predictions``.

    See ``import_exports`` for ``paths`` and ``identify``. Rejected records are quarantined in
    ``<output>/records``. Only the books and readers tables of ``existing`` are read.
    """
    spark = existing.books.sparkSession
    bundle = load_bundle(spark, f"{run_dir}/bundle")
    state = load_rating_state(spark, f"{run_dir}/rating_state")

    def load(kind: str) -> DataFrame:
        return load_files(
            spark, paths[kind], kind, f"{output}/records/{kind}", identify
        )

    def build_predictions() -> DataFrame:
        landed = RatingInputs(
            *run_concurrently(spark, *(partial(load, kind) for kind in EXPORT_NAMES))
        )
        return predict_ratings(existing, landed, bundle, state)

    with run_in(
        output,
        "scoring",
        [
            existing.books,
            existing.readers,
            state.readers,
            spark.read.text(list(paths.values())),
        ],
    ):
        return write_once(spark, build_predictions, f"{output}/landed_predictions")


def recommend(
    books: DataFrame,
    bundle: ScoringBundle,
    state: RatingState,
    ages: Sequence[int],
    n: int,
) -> DataFrame:
    """Return the top ``n`` books by like probability for a cold-start reader of each age, including unrated books.

    Ties are broken by catalogue order.
    """
    catalogue = first_per_key(books.dropna(subset="item_id"), ["item_id"], ["item_pos"])
    candidates = repartition_if_small(
        materialize(_build_book_features(catalogue, bundle, state), "candidates"),
        "item_pos",
    )
    features = history.with_default_history(candidates, bundle.lookups.prior)
    features = with_vector(
        features.withColumn("age", explode(lit(sorted(set(ages))))), bundle.lookups
    )
    scored = features.withColumn(
        "probability", predict_like_probability(bundle.network)
    )
    top_books = top_n_per_key(
        scored, ["age"], [desc("probability"), "item_pos"], n, "place"
    )
    return top_books.select(
        col("age").alias("reader_age"), "place", "item_id", "title", "probability"
    )


def write_recommendations(
    books: DataFrame,
    run_dir: str,
    output: str,
    ages: Sequence[int] = READER_AGES,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Write the result of ``recommend`` to ``<output>/recommendations``."""
    spark = books.sparkSession
    bundle = load_bundle(spark, f"{run_dir}/bundle")
    state = load_rating_state(spark, f"{run_dir}/rating_state")
    with run_in(
        output, "recommending", [books, bundle.lookups.catalogue], (list(ages), n)
    ):
        return write_once(
            spark,
            partial(recommend, books, bundle, state, ages, n),
            f"{output}/recommendations",
        )
