"""Column expressions for text and array processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def find_all(text: Column | str, pattern: Column | str) -> Column:
    """Return all matches of ``pattern`` in order, treating null text as empty."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of ``pattern``, treating null text as empty."""
    return size(find_all(text, pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    Spark re-evaluates expressions referenced in a lambda for every element, which is quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` items."""
    return transform(
        indices(size(items) - (width - 1)),
        lambda start: combine(*window_at(items, start, width)),
    )


def window_at(items: Column, start: Column, width: int) -> list[Column]:
    """Return the ``width`` items starting at index ``start``."""
    return [get(items, start + offset if offset else start) for offset in range(width)]


def hex64(number: Column) -> Column:
    """Format the 64 bits of a long as 16 lowercase hex digits."""
    return lower(lpad(F.hex(number), 16, "0"))


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts only reinterpret the bytes, so they need not be valid UTF-8."""
    return array_join(parts.cast("array<string>"), "").cast("binary")
