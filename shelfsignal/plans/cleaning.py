"""Pipeline that turns the three exports into cleaned ratings with their text columns.

Cleaning needs statistics over the full join. When they are available, Spark pushes each rule down to its table scan
and joins only valid rows. Otherwise, the join is materialized and the statistics are computed from it, which avoids
shuffling the ratings for a second join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from shelfsignal.operators import cleaning, joining
from shelfsignal.operators.census import (
    N_RULES,
    CLEANING_STATS_COLUMNS,
    CleaningStats,
    join_and_evaluate_rules,
    compute_cleaning_stats,
)
from shelfsignal.operators.cleaning import DEFAULT_RULES, CleaningRules
from shelfsignal.schema import ROW_KEY
from shelfsignal.session import CONCURRENT_WRITER_CONF, default_settings
from shelfsignal.sources.scratch import materialize
from shelfsignal.sources.tables import RatingInputs

NAME_COLUMNS = ("author", "publisher")
CLEANED_TABLE_COLUMNS = (
    *ROW_KEY,
    "user_id",
    "item_id",
    *NAME_COLUMNS,
    "pub_year",
    "age",
    "rating",
    "label",
)


def census_of(
    inputs: RatingInputs, rules: CleaningRules = DEFAULT_RULES
) -> CleaningStats:
    """Compute imputation values, row counts after each rule, and label counts and bounds for the valid rows."""
    return compute_cleaning_stats(join_and_evaluate_rules(inputs, rules), rules)


def materialize_validated(
    validated: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Materialize ``join_and_evaluate_rules`` output, partitioned by ``may_stay`` so later stages prune failed rows."""
    passes_rules = col("rules_passed") == N_RULES
    # Rows that fail a rule are only counted, so their identifying columns are set to null.
    masked_columns = (
        when(passes_rules, col(name)).alias(name) for name in keep_columns
    )
    projected = validated.select(
        *masked_columns, *CLEANING_STATS_COLUMNS, "gaps", passes_rules.alias("may_stay")
    )
    with default_settings(validated.sparkSession, CONCURRENT_WRITER_CONF):
        return materialize(projected, "joined", partition_by=["may_stay"])


def clean_with_stats(
    inputs: RatingInputs,
    keep_columns: Sequence[str] = ROW_KEY,
    rules: CleaningRules = DEFAULT_RULES,
) -> tuple[DataFrame, CleaningStats]:
    """Return the cleaned rows (age, year, label and ``keep_columns``) and cleaning statistics from a single join."""
    materialized = materialize_validated(
        join_and_evaluate_rules(inputs, rules), keep_columns
    )
    stats = compute_cleaning_stats(materialized, rules)
    return stats.clean(materialized.where("may_stay").drop("may_stay")), stats


def _join_for_cleaning(
    inputs: RatingInputs, rules: CleaningRules, with_names: bool
) -> DataFrame:
    books = cleaning.clean_books(inputs.books, rules)
    books = books.select(
        "item_pos", "item_id", "pub_year", *(NAME_COLUMNS if with_names else ())
    )
    return joining.join_inputs(inputs._replace(books=books))


def _impute_missing(joined: DataFrame, stats: CleaningStats) -> DataFrame:
    df = joined.withColumn("age_was_missing", isnull("age"))
    for column, fill in stats.fills.items():
        df = cleaning.impute_nulls(df, column, fill.value)
    return df


def _fit_and_impute(
    inputs: RatingInputs,
    rules: CleaningRules,
    keep_columns: Sequence[str],
    wanted: Column,
) -> DataFrame:
    """Return imputed age and year plus ``keep_columns`` for rows matching ``wanted``. Statistics use all rows."""
    joined = cleaning.with_label(
        _join_for_cleaning(
            inputs, rules, with_names=not set(NAME_COLUMNS).isdisjoint(keep_columns)
        ),
        rules,
    )
    validated = joined.withColumns(
        {"rules_passed": rules.count_passed(), "copies": lit(1), "wanted": wanted}
    )
    masked_columns = (
        when(col("wanted"), col(name)).alias(name) for name in keep_columns
    )
    materialized = materialize(
        validated.select(*masked_columns, *CLEANING_STATS_COLUMNS, "wanted"), "joined"
    )
    return _impute_missing(
        materialized.where("wanted").select(
            *keep_columns, *cleaning.IMPUTED_COLUMN_RULES
        ),
        compute_cleaning_stats(materialized, rules),
    )


def impute_ratings(
    inputs: RatingInputs, stats: CleaningStats, with_names: bool = True
) -> DataFrame:
    """Join the inputs, impute missing values and add ``age_was_missing``. Omitting name columns narrows the join."""
    return _impute_missing(_join_for_cleaning(inputs, stats.rules, with_names), stats)


def impute_columns(
    inputs: RatingInputs,
    keep_columns: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return age, year, ``age_was_missing`` and ``keep_columns`` like ``impute_ratings``, without precomputed stats."""
    return _fit_and_impute(inputs, rules, keep_columns, wanted=lit(True))


def clean_ratings(
    inputs: RatingInputs, stats: CleaningStats, with_names: bool = True
) -> DataFrame:
    """Return the imputed, labelled rows that pass every cleaning rule."""
    explicit = cleaning.label_explicit_ratings(inputs.ratings, stats.rules)
    cleaned = impute_ratings(
        inputs._replace(ratings=explicit), stats, with_names
    ).where(stats.rules.passes())
    return cleaned.select(
        *(name for name in CLEANED_TABLE_COLUMNS if name in cleaned.columns)
    )


def get_dropped_rows(
    inputs: RatingInputs, stats: CleaningStats | None = None
) -> DataFrame:
    """Return each joined row that cleaning drops, with the ``rule_name`` of the first rule it fails.

    If ``stats`` is omitted, it is computed from the same join using the default rules.
    """
    rules = stats.rules if stats else DEFAULT_RULES
    id_columns = (*ROW_KEY, "user_id", "item_id")
    if stats:
        imputed = impute_ratings(inputs, stats, with_names=False)
    else:
        imputed = _fit_and_impute(
            inputs,
            rules,
            (*id_columns, "rating"),
            wanted=rules.first_broken().isNotNull(),
        )
    return imputed.select(*id_columns, rules.first_broken().alias("rule_name")).where(
        isnotnull("rule_name")
    )
