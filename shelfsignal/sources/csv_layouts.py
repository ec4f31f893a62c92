"""Schemas for the three kinds of CSV export."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
)

from shelfsignal.functions import csv_text


class CsvColumn(NamedTuple):
    """A CSV header name with its target column name and Spark type."""

    header: str
    name: str
    kind: str = "string"


@dataclass(frozen=True)
class CsvLayout:
    """The columns of one kind of export, in their default order."""

    columns: tuple[CsvColumn, ...]

    def locate(
        self, header: Column, target_cols: Sequence[CsvColumn] | None = None
    ) -> Column:
        """Return a struct of the header's ``names`` and the zero-based index of each column (``places``).

        Columns are matched by name, so extra columns are allowed. If any name is missing, the default order is used.
        If ``target_cols`` is given, return their indices instead, with -1 for any that are not in this layout.
        """
        target_cols = target_cols or self.columns
        names = transform(csv_text.split_fields(header), csv_text.unquote)
        header_indices = {
            column: array_position(names, column.header).cast("int") - 1
            for column in self.columns
        }
        default_indices = {column: lit(i) for i, column in enumerate(self.columns)}

        def to_struct(header_names: Column, indices: dict[CsvColumn, Column]) -> Column:
            target_indices = array(
                *(indices.get(column, lit(-1)) for column in target_cols)
            )
            return struct(header_names.alias("names"), target_indices.alias("places"))

        all_found = array_min(array(*header_indices.values())) >= 0
        default_names = lit([column.header for column in self.columns])
        return when(all_found, to_struct(names, header_indices)).otherwise(
            to_struct(default_names, default_indices)
        )


_ISBN = CsvColumn("ISBN", "item_id")
_USER_ID = CsvColumn("User-ID", "user_id", "long")
_RATING = CsvColumn("Book-Rating", "rating", "double")
_AGE = CsvColumn("Age", "age", "double")

LAYOUTS = {
    "books": CsvLayout(
        (
            _ISBN,
            CsvColumn("Book-Title", "title"),
            CsvColumn("Book-Author", "author"),
            CsvColumn("Year-Of-Publication", "year_raw"),
            CsvColumn("Publisher", "publisher"),
        )
    ),
    "ratings": CsvLayout((_USER_ID, _ISBN, _RATING)),
    "users": CsvLayout((_USER_ID, _AGE)),
}


class MixedLayout(CsvLayout):
    """Columns from several kinds of export, where each file's layout is selected by its ``file_kind``."""

    def locate(
        self, header: Column, target_cols: Sequence[CsvColumn] | None = None
    ) -> Column:
        """Delegate to ``CsvLayout.locate`` on the layout matching each row's ``file_kind``."""
        kind, target_cols = col("file_kind"), target_cols or self.columns
        return coalesce(
            *(
                when(kind == k, layout.locate(header, target_cols))
                for k, layout in LAYOUTS.items()
            )
        )


# Apart from the field count check, only these columns can cause a record to be rejected.
MIXED_NUMERIC_LAYOUT = MixedLayout((_USER_ID, _RATING, _AGE))
