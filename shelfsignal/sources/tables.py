"""Read the input tables with explicit schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.schema import TABLE_SCHEMAS


class RatingInputs(NamedTuple):
    """The three source tables used for training, each with its row position column."""

    books: DataFrame
    ratings: DataFrame
    readers: DataFrame


def read_files(
    spark: SparkSession, path: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``path`` with the schema of the named table."""
    return spark.read.format(file_format).schema(TABLE_SCHEMAS[table_name]).load(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return read_files(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_inputs(spark: SparkSession, data_dir: str) -> RatingInputs:
    """Read the books, ratings and readers tables from ``data_dir``."""
    return RatingInputs(
        *(
            read_table(spark, data_dir, table_name)
            for table_name in RatingInputs._fields
        )
    )
