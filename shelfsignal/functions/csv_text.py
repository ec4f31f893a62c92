"""Split CSV text into records and fields.

Spark's CSV reader cannot number a file's records, and it rewrites line breaks and drops some characters inside
quotes. These expressions preserve the original text. A quote is special only at the start of a field, a doubled
quote is an escaped quote, and a backslash is an ordinary character.

A record spans multiple lines only if each of its quoted fields closes immediately before a comma or the end of a
line. Any other line is parsed as its own record, so an unbalanced quote corrupts only the record that contains it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Every repetition is possessive, so matching takes linear time and constant stack space on fields of any length.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = r'(?:(?:"[^"]*+")++|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_LINE = r"(?:[^\r\n]++|\r(?!\n))*+"
# Fast path: most records have no quotes, and trying that first is several times faster than matching field by field.
_RECORD = rf'(?:\A﻿)?+([^"\r\n]*+|{_FIELD}(?:,{_FIELD})*+|{_LINE})(?:\r?\n|\z)'
_OPEN_FIELD = rf'{_QUOTED}"[^"]*+\z'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INCOMPLETE_RECORD = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}"
_UNCLOSED_QUOTE = rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_OPEN_FIELD}'

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def split_records(text: Column) -> Column:
    """Split a file's text into an array of records, header first, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD)), "")


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED}[^,]*+),")
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, inner).otherwise(field)


def null_if_marker(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def is_complete_record(line: Column) -> Column:
    """Return whether every field in the line is well formed and complete."""
    return line.rlike(_COMPLETE_RECORD)


def is_incomplete_record(line: Column) -> Column:
    """Return whether the line is well formed except for an unclosed quote in its last field."""
    return line.rlike(_INCOMPLETE_RECORD)


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the record has a quoted field that is never closed."""
    return record.contains('"') & record.rlike(_UNCLOSED_QUOTE)
