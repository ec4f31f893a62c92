"""Helpers for building small tables and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfsignal.schema import TABLE_SCHEMAS
from shelfsignal.session import create_small_df
from shelfsignal.sources.tables import RatingInputs


def arrow_to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert an Arrow table to pandas without casting nullable 64-bit integers to floats."""
    return table.to_pandas(integer_object_nulls=True)


class Tables:
    """A directory of Parquet tables registered as DuckDB views."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._duck = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._duck.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def sql(self, query: str) -> pd.DataFrame:
        return arrow_to_pandas(self._duck.sql(query).to_arrow_table())

    def read(self, name: str) -> pd.DataFrame:
        return self.sql(f"SELECT * FROM {name}")

    def replacing(self, target_dir: Path, **overrides: list[dict]) -> "Tables":
        """Copy all tables to ``target_dir``, replacing the contents of the named tables with the given rows."""
        for name in TABLE_SCHEMAS:
            table = pq.read_table(f"{self.path}/{name}.parquet")
            if name in overrides:
                table = pa.Table.from_pylist(overrides[name], table.schema)
            pq.write_table(table, target_dir / f"{name}.parquet")
        return Tables(target_dir)


def table(spark, name: str, rows) -> DataFrame:
    return create_small_df(spark, rows, TABLE_SCHEMAS[name])


def inputs(spark, books, ratings, readers) -> RatingInputs:
    return RatingInputs(
        *(
            table(spark, *pair)
            for pair in zip(RatingInputs._fields, (books, ratings, readers))
        )
    )


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    return arrow_to_pandas(df.toArrow())


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_python_value(value):
    if isinstance(value, (list, np.ndarray)):
        return [_to_python_value(item) for item in value]
    if pd.isna(value):
        return None
    return value.item() if isinstance(value, np.generic) else value


def _sort_key(row) -> list:
    return [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return left == right or abs(left - right) <= tolerance * max(1.0, abs(right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame, expected: pd.DataFrame, tolerance: float = 1e-10
) -> None:
    """Assert that both DataFrames have the same columns and rows, ignoring row order."""
    assert actual.columns == list(expected.columns)
    actual_rows, expected_rows = (
        sorted(
            (_to_python_value(list(row)) for row in pdf.itertuples(index=False)),
            key=lambda row: repr(_sort_key(row)),
        )
        for pdf in (collect_as_pandas(actual), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(left, right, tolerance), f"{left} != {right}"
