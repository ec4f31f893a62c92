"""Corpus table readers and row key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from shelfsignal.operators.sizing import repartition_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that all cores are used."""
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def row_key(*columns: str) -> Column:
    """Build a compact key for joining per-document results back to their rows, even with duplicate or null ids.

    Rows share a key if they have the same ``doc_id``, ``text`` and ``columns``.
    """
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"), *columns).alias(
        "key"
    )


def to_keyed_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Return a ``key`` and a ``row`` struct per row. Nesting avoids name collisions with an operator's columns."""
    return docs.select(row_key(*columns), struct("*").alias("row"))
