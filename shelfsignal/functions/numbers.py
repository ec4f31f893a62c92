"""Numeric helpers that handle missing values and division by zero consistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide


def double_literal(value: float | None) -> Column:
    """Return a literal typed as double even for None, such as a statistic fitted on no rows."""
    return lit(value).cast("double")


def nan_to_null(column: str) -> Column:
    """Convert NaN to null. Exports use either for a missing number, but the jobs expect null."""
    return nanvl(column, double_literal(None))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 when the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(values), lit(0))
