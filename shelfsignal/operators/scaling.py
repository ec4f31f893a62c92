"""Min-max scaling with separate fit and transform steps."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from shelfsignal.functions.numbers import double_literal

SCALED_COLUMNS = {"age": "age_norm", "pub_year": "year_norm"}


class Bounds(NamedTuple):
    """A column's minimum and maximum; both are None if the input was empty."""

    min: float | None
    max: float | None

    def scale(self, value: Column) -> Column:
        """Map the bounds to 0 and 1, without clipping. A constant column is only shifted to 0."""
        if self.min is None:
            return double_literal(None)
        return (value - self.min) / ((self.max - self.min) or 1.0)


def fit_bounds(
    df: DataFrame, columns: Iterable[str] = tuple(SCALED_COLUMNS)
) -> dict[str, Bounds]:
    """Compute the minimum and maximum of each column in one pass."""
    bounds_row = df.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in columns)
    ).first()
    return {name: Bounds(*min_max) for name, min_max in bounds_row.asDict().items()}


def with_scaled_columns(
    df: DataFrame,
    bounds: Mapping[str, Bounds],
    output_cols: Mapping[str, str] = SCALED_COLUMNS,
) -> DataFrame:
    """Add a scaled version of each column in ``bounds``, named according to ``output_cols``."""
    return df.withColumns(
        {
            output_cols[name]: col_bounds.scale(col(name))
            for name, col_bounds in bounds.items()
        }
    )
