"""Cleaning statistics for the joined data, computed in a single aggregation.

The imputed values depend on each other: the mean age determines whether users with a null age are kept, and therefore
which rows the median year is computed over. To avoid one scan per statistic, rows are aggregated once into groups
with the same cleaning outcome. The number of groups is bounded by the number of year buckets, not by the data size.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from shelfsignal.operators import cleaning
from shelfsignal.operators.cleaning import (
    DEFAULT_RULES,
    IMPUTED_COLUMN_RULES,
    RULE_NAMES,
    CleaningRules,
)
from shelfsignal.operators.joining import join_collapsing_null_keys
from shelfsignal.operators.ordering import exact_median
from shelfsignal.operators.scaling import Bounds
from shelfsignal.schema import BOOK_DETAIL_COLUMNS, DATA_COLUMNS, ROW_KEY
from shelfsignal.sources.tables import RatingInputs

N_RULES = len(RULE_NAMES)
N_RULES_BEFORE_AGE = RULE_NAMES.index("age_range")
N_RULES_BEFORE_YEAR = RULE_NAMES.index("year_range")
MAX_YEAR_BUCKET = 4000
# The columns of the joined data needed to compute cleaning statistics.
CLEANING_STATS_COLUMNS = ("age", "pub_year", "label", "rules_passed", "copies")


class Imputation(NamedTuple):
    """A column's fill value (None if there was no data to fit it on) and the number of rows to impute."""

    value: float | None
    n_rows: int


@dataclass(frozen=True)
class CleaningStats:
    """Fill values and summary statistics from cleaning one set of inputs.

    Attributes:
        fills: The mean ``age`` and the median ``pub_year``.
        rows_left: The number of joined rows, followed by the number remaining after each rule.
        label_counts: The number of cleaned rows per label.
        bounds: The bounds of ``age`` and ``pub_year`` over the cleaned rows.
    """

    rules: CleaningRules
    fills: Mapping[str, Imputation]
    rows_left: Sequence[int]
    label_counts: Counter
    bounds: Mapping[str, Bounds]

    def clean(self, evaluated_df: DataFrame) -> DataFrame:
        """Filter the output of ``join_and_evaluate_rules`` to valid rows and impute their nulls."""
        df = evaluated_df.where(col("rules_passed") == N_RULES).drop(
            "rules_passed", "gaps", "copies"
        )
        for column, fill in self.fills.items():
            is_valid_fill = self.rules.accepts(column, fill.value)
            df = (
                cleaning.impute_nulls(df, column, fill.value)
                if is_valid_fill
                else df.where(isnotnull(column))
            )
        return df


def null_bit(column: str) -> int:
    """Return the bit of the ``gaps`` bitmask that is set when ``column``, one of DATA_COLUMNS, is null."""
    return 1 << DATA_COLUMNS.index(column)


def _null_bitmask(columns: Sequence[str]) -> Column:
    return sum(when(isnull(name), null_bit(name)).otherwise(0) for name in columns)


def _evaluate_non_age_rules(rules: CleaningRules, with_books: DataFrame) -> DataFrame:
    """Evaluate rules on ratings joined to books but not yet users, and null out columns rejected rows don't need."""
    mask = col("book_gaps") + _null_bitmask(
        [name for name in DATA_COLUMNS if name not in (*BOOK_DETAIL_COLUMNS, "age")]
    )
    evaluated_df = with_books.withColumns(
        {"rules_passed": rules.count_passed(skip=["age_range"]), "gaps": mask}
    )
    reaches_year_rule = col("rules_passed") >= N_RULES_BEFORE_YEAR
    # Leave ``rating_pos`` itself intact, because the join uses it to distribute the rows of skewed user keys.
    source_by_target = {
        "item_pos": "item_pos",
        "pub_year": "pub_year",
        "kept_pos": "rating_pos",
    }
    return cleaning.with_label(evaluated_df, rules).withColumns(
        {
            target: when(reaches_year_rule, col(source))
            for target, source in source_by_target.items()
        }
    )


def join_and_evaluate_rules(
    inputs: RatingInputs, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Join the inputs into numeric columns with ``label``, a null bitmask ``gaps`` and pre-imputation ``rules_passed``.

    A row with a null join key represents ``copies`` rows and always fails the first rule. Rows rejected for their keys
    or their rating are retained only for counting, and have null ``item_pos``, ``rating_pos`` and ``pub_year``.
    """
    books_df = cleaning.clean_books(
        inputs.books.withColumn("book_gaps", _null_bitmask(BOOK_DETAIL_COLUMNS)), rules
    )
    books_df = books_df.select("item_pos", "item_id", "pub_year", "book_gaps")
    joined_df = join_collapsing_null_keys(
        inputs._replace(books=books_df),
        "book_gaps",
        partial(_evaluate_non_age_rules, rules),
    )
    rules_passed = least(
        "rules_passed", when(~rules.checks()["age_range"], N_RULES_BEFORE_AGE)
    )
    mask = col("gaps") + _null_bitmask(["age"])
    evaluated_df = joined_df.withColumns(
        {"rating_pos": col("kept_pos"), "rules_passed": rules_passed, "gaps": mask}
    )
    return evaluated_df.select(
        *ROW_KEY,
        "user_id",
        "age",
        "pub_year",
        "label",
        "rules_passed",
        "gaps",
        "copies",
    )


class _GroupStats(NamedTuple):
    """Aggregates over joined rows with the same cleaning outcome. A null column has bounds of None."""

    rules_passed: int
    label: int | None
    year_slot: float | None
    n_rows: int
    age_sum: float | None
    bounds: dict[str, Bounds]

    def lacks(self, column: str) -> bool:
        return self.bounds[column].min is None


def _year_bucket() -> Column:
    """Bucket by integer year. Values between two years, or beyond either limit, share a bucket ending in .5."""
    clamped_year = least(greatest("pub_year", lit(-0.5)), lit(MAX_YEAR_BUCKET + 0.5))
    include_in_median = isnotnull("pub_year") & (
        col("rules_passed") >= N_RULES_BEFORE_YEAR
    )
    return when(include_in_median, (floor(clamped_year) + ceil(clamped_year)) / 2)


def _collect_group_stats(evaluated_df: DataFrame) -> list[_GroupStats]:
    stats_df = evaluated_df.groupBy(
        "rules_passed", "label", _year_bucket().alias("year_slot"), isnull("age")
    ).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(col("age") * col("copies")).alias("age_sum"),
        *(
            array(F.min(column), F.max(column)).alias(column)
            for column in IMPUTED_COLUMN_RULES
        ),
    )
    groups = []
    for row in stats_df.collect():
        bounds = {column: Bounds(*row[column]) for column in IMPUTED_COLUMN_RULES}
        groups.append(
            _GroupStats(
                row.rules_passed,
                row.label,
                row.year_slot,
                row.n_rows,
                row.age_sum,
                bounds,
            )
        )
    return groups


def _count_rows(groups: Sequence[_GroupStats]) -> int:
    return sum(group.n_rows for group in groups)


def _filter_passing_groups(
    groups: Sequence[_GroupStats], n_rules: int
) -> list[_GroupStats]:
    return [group for group in groups if group.rules_passed >= n_rules]


def _merge_bounds(groups: Sequence[_GroupStats], column: str) -> Bounds:
    extrema = [bound for group in groups for bound in group.bounds[column]]
    return Bounds(min(extrema, default=None), max(extrema, default=None))


def _fit_mean_age(groups: Sequence[_GroupStats]) -> Imputation:
    """Compute the mean age, clamped to the observed range so that rounding cannot make a constant column vary."""
    non_null = [group for group in groups if not group.lacks("age")]
    n_missing = _count_rows(groups) - _count_rows(non_null)
    if not non_null:
        return Imputation(None, n_missing)
    mean = sum(sorted(group.age_sum for group in non_null)) / _count_rows(non_null)
    low, high = _merge_bounds(non_null, "age")
    return Imputation(
        mean if math.isnan(mean) else min(max(mean, low), high), n_missing
    )


def _fit_median_year(groups: Sequence[_GroupStats], df: DataFrame) -> Imputation:
    """Compute the median year from bucket counts, scanning ``df`` only if a middle bucket is not an integer year."""
    non_null = sorted(
        (group for group in groups if not group.lacks("pub_year")),
        key=lambda group: group.year_slot,
    )
    n_years = _count_rows(non_null)
    n_missing = _count_rows(groups) - n_years
    if not non_null:
        return Imputation(None, n_missing)
    cum_counts = list(accumulate(group.n_rows for group in non_null))
    lower, upper = (
        non_null[bisect_right(cum_counts, rank)].year_slot
        for rank in ((n_years - 1) // 2, n_years // 2)
    )
    if lower.is_integer() and upper.is_integer():
        return Imputation((lower + upper) / 2, n_missing)
    return Imputation(exact_median(df, "pub_year"), n_missing)


def _impute_group(
    group: _GroupStats, column: str, value: float | None, rules: CleaningRules
) -> _GroupStats:
    """Return the group's statistics after imputation. If the value is out of range, its rows fail the column's rule."""
    if not group.lacks(column):
        return group
    max_rules_passed = (
        N_RULES
        if rules.accepts(column, value)
        else RULE_NAMES.index(IMPUTED_COLUMN_RULES[column])
    )
    bounds = group.bounds | {column: Bounds(value, value)}
    return group._replace(
        rules_passed=min(group.rules_passed, max_rules_passed), bounds=bounds
    )


def compute_cleaning_stats(
    evaluated_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> CleaningStats:
    """Aggregate the output of ``join_and_evaluate_rules``, which must have been built with the same ``rules``."""
    groups = _collect_group_stats(evaluated_df)
    age_fill = _fit_mean_age(groups)
    groups = [_impute_group(group, "age", age_fill.value, rules) for group in groups]

    has_usable_age = isnotnull("age") | lit(rules.accepts("age", age_fill.value))
    median_input_df = evaluated_df.where(
        (col("rules_passed") >= N_RULES_BEFORE_YEAR) & has_usable_age
    )
    year_fill = _fit_median_year(
        _filter_passing_groups(groups, N_RULES_BEFORE_YEAR), median_input_df
    )
    groups = [
        _impute_group(group, "pub_year", year_fill.value, rules) for group in groups
    ]

    valid_groups = _filter_passing_groups(groups, N_RULES)
    label_counts = Counter()
    for group in valid_groups:
        label_counts[group.label] += group.n_rows
    return CleaningStats(
        rules=rules,
        fills={"age": age_fill, "pub_year": year_fill},
        rows_left=[
            _count_rows(_filter_passing_groups(groups, n_rules))
            for n_rules in range(N_RULES + 1)
        ],
        label_counts=label_counts,
        bounds={
            column: _merge_bounds(valid_groups, column)
            for column in IMPUTED_COLUMN_RULES
        },
    )


def estimate_median_year(
    evaluated_df: DataFrame, accuracy: int, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with ``n_years`` and a ``year_median`` whose relative rank error is at most ``1 / accuracy``.

    Whether users with a null age are included is only known after the scan, so a sketch is computed for each case.
    """

    def build_sketch(condition: Column) -> Column:
        year = when(
            (col("rules_passed") >= N_RULES_BEFORE_YEAR) & condition, col("pub_year")
        )
        return struct(
            count(year).alias("n_years"),
            percentile_approx(year, 0.5, accuracy).alias("year_median"),
        )

    has_age = isnotnull("age")
    mean_age = F.sum(col("age") * col("copies")) / F.sum(when(has_age, col("copies")))
    estimate = when(mean_age.between(*rules.ages), build_sketch(lit(True))).otherwise(
        build_sketch(has_age)
    )
    return evaluated_df.agg(estimate.alias("chosen")).select("chosen.*")
