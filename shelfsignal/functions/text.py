"""Trim strings and parse numbers from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, when

ASCII_SPACE = " \t\n\v\f\r"
# Characters with the Unicode White_Space property.
UNICODE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"\A[+-]?[0-9]++\z"


def strip(text: Column, whitespace: str = UNICODE_SPACE) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` removes only the space character."""
    return btrim(text, lit(whitespace))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would accept '1999d', 'NaN' and 'inf'."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))
