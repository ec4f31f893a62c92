"""Feature pipeline over the three input tables, with lazily evaluated, cached stages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from shelfsignal.functions.numbers import double_literal
from shelfsignal.operators import cleaning, encoding, history, scaling
from shelfsignal.operators.census import (
    CleaningStats,
    join_and_evaluate_rules,
    compute_cleaning_stats,
)
from shelfsignal.operators.splitting import (
    SplitResult,
    SplitSizes,
    Splitter,
    StratifiedSplitter,
)
from shelfsignal.plans.cleaning import materialize_validated
from shelfsignal.plans.ingestion import open_inputs
from shelfsignal.schema import FEATURES, ROW_KEY, SPLITS
from shelfsignal.session import run_concurrently
from shelfsignal.sources.scratch import materialize
from shelfsignal.sources.tables import RatingInputs

FEATURE_TABLE_COLUMNS = (*ROW_KEY, "user_id", "item_id", "split", "label", *FEATURES)


@dataclass(frozen=True)
class PreparationSettings:
    """Configuration for building the feature table.

    Attributes:
        history_order: Sort columns for each reader's rating history.
        smoothing: Target encoding smoothing strength per key, i.e. the weight of the prior in rows.
        scale_on_train: Fit the age and year scaling bounds on train rows only, instead of on all cleaned rows.
    """

    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES
    splitter: Splitter = StratifiedSplitter()
    history_order: Sequence[str] = ROW_KEY
    smoothing: Mapping[str, float] = field(default_factory=encoding.SMOOTHING.copy)
    scale_on_train: bool = False


class Preparation:
    """Cleaning, splitting and feature engineering stages for one set of inputs.

    The ratings are joined once and materialized as a narrow numeric scratch table; text columns stay in the books
    table. Imputation values, split boundaries and scaling bounds are fitted on the scratch table and applied as
    literals, so every downstream stage starts from a plain scan.
    """

    def __init__(
        self,
        inputs: RatingInputs,
        settings: PreparationSettings = PreparationSettings(),
    ):
        self.spark = inputs.ratings.sparkSession
        self.inputs = inputs
        self.settings = settings

    @cached_property
    def joined(self) -> DataFrame:
        """Materialized ``join_and_evaluate_rules`` output, partitioned by ``may_stay`` for downstream pruning."""
        validated_df = join_and_evaluate_rules(
            self.inputs, self.settings.rules
        ).withColumn("draw", self.settings.splitter.draw())
        return materialize_validated(validated_df, (*ROW_KEY, "user_id", "draw"))

    @cached_property
    def census(self) -> CleaningStats:
        """Imputation values and cleaning statistics."""
        return compute_cleaning_stats(self.joined, self.settings.rules)

    @cached_property
    def split(self) -> SplitResult:
        """The cleaned rows, split into train, val and test."""
        return self.settings.splitter.divide(
            self.census.clean(self.joined.where("may_stay").drop("may_stay"))
        )

    @property
    def sizes(self) -> SplitSizes:
        """Row counts by split and label, with the prior and the class weights."""
        return self.split.sizes

    def rows_of(self, *splits: str) -> DataFrame:
        """Return the cleaned rows in the given splits."""
        df = self.split.rows
        return (
            df if set(splits) == set(SPLITS) else df.where(col("split").isin(*splits))
        )

    @cached_property
    def bounds(self) -> Mapping[str, scaling.Bounds]:
        """Min-max scaling bounds for age and year."""
        return (
            scaling.fit_bounds(self.rows_of("train"))
            if self.settings.scale_on_train
            else self.census.bounds
        )

    def with_book_keys(self, per_book_df: DataFrame) -> DataFrame:
        """Join author, publisher and book ID onto a DataFrame aggregated to one row per ``item_pos``."""
        books_df = cleaning.clean_books(self.inputs.books, self.settings.rules)
        return per_book_df.join(
            books_df.select("item_pos", *encoding.TARGET_ENCODED_COLUMNS), "item_pos"
        )

    @cached_property
    def book_counts(self) -> DataFrame:
        """Train row and like counts per book row with cleaned ratings in any split; the source of all encodings."""
        train_label = when(col("split") == "train", col("label")).alias("label")
        counts_df = (
            self.split.rows.select("item_pos", train_label)
            .groupBy("item_pos")
            .agg(*encoding.label_counts())
        )
        return materialize(self.with_book_keys(counts_df), "book-counts")

    @cached_property
    def most_ratings(self) -> int | None:
        """Maximum train row count of any book, used to normalize popularity."""
        return encoding.most_rows(encoding.roll_up(self.book_counts, "item_id"))

    def encoding_table(self, key: str) -> DataFrame:
        """Return train counts and target encodings by author, publisher or book ID, plus popularity for books."""
        counts_df = encoding.roll_up(self.book_counts, key)
        encoding_df = encoding.encoding_table(
            counts_df, key, self.sizes.prior, self.settings.smoothing
        )
        return (
            encoding.with_popularity(encoding_df, self.most_ratings)
            if key == "item_id"
            else encoding_df
        )

    @cached_property
    def key_counts(self) -> DataFrame:
        """Materialized counts for all authors, publishers and book IDs."""
        return materialize(
            encoding.count_keys(self.book_counts),
            "key-counts",
            partition_by=["column_name"],
        )

    def encoding_tables(self) -> dict[str, DataFrame]:
        """Return each key's ``encoding_table`` as a plain scan of ``key_counts``, which the feature table also uses."""
        counts = {
            key: encoding.select_key_counts(self.key_counts, key)
            for key in encoding.TARGET_ENCODED_COLUMNS
        }
        prior = self.sizes.prior
        tables = {
            key: encoding.encoding_table(
                counts[key], key, prior, self.settings.smoothing
            )
            for key in counts
        }
        return tables | {
            "item_id": encoding.with_popularity(
                tables["item_id"], encoding.most_rows(counts["item_id"])
            )
        }

    @cached_property
    def book_encoder(self) -> encoding.BookEncoder:
        """Encoder that adds book features to the split rows."""
        shared_keys_df = materialize(self.key_counts.where("is_shared"), "shared-keys")
        totals_df, max_ratings = run_concurrently(
            self.spark,
            lambda: materialize(
                encoding.with_key_totals(self.book_counts, shared_keys_df),
                "book-totals",
            ),
            lambda: encoding.most_rows(
                encoding.select_key_counts(self.key_counts, "item_id")
            ),
        )
        return encoding.BookEncoder(
            totals_df, self.sizes.prior, max_ratings, self.settings.smoothing
        )

    def reader_states(self) -> DataFrame:
        """Return each reader's state after their last train row."""
        return history.compute_final_states(
            self.rows_of("train"), self.settings.history_order
        )

    @cached_property
    def stored_reader_states(self) -> DataFrame:
        """Feature columns of ``reader_states``, materialized once for held-out rows and for saving."""
        return materialize(
            self.reader_states().select("user_id", "prev_label", "like_rate"),
            "reader-states",
        )

    def with_history(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits with reader history features added."""
        df = self.rows_of(*splits)
        prior = self.sizes.prior
        if "train" not in splits:
            return history.with_final_state(df, self.stored_reader_states, prior)
        n_rows = sum(self.sizes.n_rows(split) for split in splits)
        return history.with_history(df, prior, self.settings.history_order, n_rows)

    def with_other_features(
        self, df: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Add book and scaled features to split rows with history features. See ``lookup_join`` for ``keys_like``."""
        return scaling.with_scaled_columns(
            self.book_encoder.encode(df, keys_like), self.bounds
        ).select(*FEATURE_TABLE_COLUMNS)

    def features(self, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Build the feature table for the given splits. Held-out labels never leak into the features."""
        # Compute and cache the split first so the two threads below don't both compute it.
        base_df = self.rows_of(*splits)
        history_df, _ = run_concurrently(
            self.spark, lambda: self.with_history(*splits), lambda: self.book_encoder
        )
        return self.with_other_features(history_df, keys_like=base_df)

    def ordered_features(self) -> DataFrame:
        """Build the feature table for all splits in catalogue order, with a zero-based ``row_no``."""
        base_df, sizes = self.split
        history_df, encoder = run_concurrently(
            self.spark, lambda: self.with_history(*SPLITS), lambda: self.book_encoder
        )
        encoded_df = encoder.encode_in_order(history_df, base_df, sizes.n_rows())
        return scaling.with_scaled_columns(encoded_df, self.bounds).select(
            "row_no", *FEATURE_TABLE_COLUMNS
        )

    def model_inputs(self) -> DataFrame:
        """Return feature vectors with sample weights: the class weight for train rows, 1 otherwise."""
        weights = self.sizes.class_weights
        class_weight = when(
            col("label") == 1, double_literal(weights.get(1))
        ).otherwise(double_literal(weights.get(0)))
        weight = (
            when(col("split") == "train", class_weight).otherwise(1.0).alias("weight")
        )
        return self.features().select(
            *ROW_KEY, "split", array(*FEATURES).alias("features"), "label", weight
        )


def prepare(
    spark: SparkSession,
    data_dir: str,
    settings: PreparationSettings = PreparationSettings(),
) -> Preparation:
    """Create the feature pipeline for the Parquet tables or CSV exports in ``data_dir``."""
    return Preparation(open_inputs(spark, data_dir), settings)
