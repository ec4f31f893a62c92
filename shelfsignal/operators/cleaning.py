"""Rules for imputing, filtering and labelling joined ratings.

Order matters. The mean age is computed before any rows are dropped, and the median year after every rule except
the year rule. Imputed values are validated against the same ranges as observed ones.
"""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from shelfsignal.functions.labels import LIKE_RATING_THRESHOLD, binarize
from shelfsignal.functions.numbers import double_literal
from shelfsignal.functions.text import ASCII_SPACE, parse_decimal, strip

# The rules that drop rows, in evaluation order.
RULE_NAMES = (
    "missing_value",
    "age_range",
    "rating_range",
    "implicit_rating",
    "year_range",
)
# Maps each column imputed with a fitted value to the rule that validates it.
IMPUTED_COLUMN_RULES = {"age": "age_range", "pub_year": "year_range"}


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive ranges of valid values, the placeholder for missing names, and the minimum rating for a like."""

    ages: tuple[float, float] = (5, 100)
    ratings: tuple[float, float] = (0, 10)
    years: tuple[float, float] = (1900, 2026)
    unknown_name: str = "Unknown"
    liked_rating: float = LIKE_RATING_THRESHOLD

    def checks(self) -> dict[str, Column]:
        """Return each rule's predicate, in RULE_NAMES order. A range check on a null value evaluates to null."""
        return {
            "missing_value": isnotnull("rating")
            & isnotnull("item_id")
            & isnotnull("user_id"),
            "age_range": col("age").between(*self.ages),
            "rating_range": col("rating").between(*self.ratings),
            "implicit_rating": col("rating") > 0,
            "year_range": col("pub_year").between(*self.years),
        }

    def passes(self, skip: Collection[str] = ()) -> Column:
        """Return whether a row satisfies every rule that is not named in ``skip``."""
        return reduce(
            operator.and_,
            (check for name, check in self.checks().items() if name not in skip),
        )

    def first_broken(self) -> Column:
        """Return the name of the first rule an imputed row fails, or null. Remaining nulls fail their range check."""
        return coalesce(
            *(
                when(~check.eqNullSafe(True), name)
                for name, check in self.checks().items()
            )
        )

    def count_passed(self, skip: Collection[str] = ()) -> Column:
        """Count the rules a row passes before its first failure, prior to imputation.

        Nulls pass range checks pending imputation, and the rules named in ``skip`` always count as passed.
        """
        failures = (
            when(~check, i)
            for i, (name, check) in enumerate(self.checks().items())
            if name not in skip
        )
        return coalesce(*failures, lit(len(RULE_NAMES)))

    def accepts(self, column: str, value: float | None) -> bool:
        """Return whether a fill value for a column in IMPUTED_COLUMN_RULES passes that column's rule."""
        low, high = {"age": self.ages, "pub_year": self.years}[column]
        return value is not None and low <= value <= high


DEFAULT_RULES = CleaningRules()


def clean_books(books_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fill null authors and publishers with a placeholder, and parse ``pub_year``; malformed years become null.

    This runs before the join, once per book instead of once per rating.
    """
    year = parse_decimal(strip(col("year_raw"), ASCII_SPACE))
    return books_df.fillna(rules.unknown_name, ["author", "publisher"]).withColumn(
        "pub_year", year
    )


def impute_nulls(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Replace nulls in ``column`` with a fitted value, or leave them unchanged if ``value`` is None."""
    return df.withColumn(column, coalesce(column, double_literal(value)))


def with_label(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``label``: 1 for a like, else 0."""
    return df.withColumn("label", binarize(col("rating"), rules.liked_rating))


def label_explicit_ratings(
    ratings_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter ratings by the rules that need no book or user attributes, and label the remaining rows."""
    return with_label(
        ratings_df.where(rules.passes(skip=IMPUTED_COLUMN_RULES.values())), rules
    )
