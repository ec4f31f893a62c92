"""Reshape the result of a single aggregation into report rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals.

    Reports use this after a single pass of conditional aggregates. Unlike a ``groupBy``, it also includes
    categories with no matching rows.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))
