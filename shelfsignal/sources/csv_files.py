"""Parse CSV exports into typed rows tagged with their source file and record number.

The read strategy depends on file size, to avoid straggler tasks on large files and shuffles on small ones:

- up to OWN_TASK_BYTES, a single task reads and parses the file;
- up to WHOLE_FILE_BYTES, a single task splits it into records, which are repartitioned for parsing;
- above that, multiple tasks read it in blocks (see ``csv_blocks``).
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    octet_length,
    posexplode_outer,
    transform,
    trim,
    when,
)

from shelfsignal.functions import csv_text
from shelfsignal.functions.shapes import inline_rows
from shelfsignal.functions.text import parse_decimal, parse_integer
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.sizing import estimate_size_bytes, repartition_if_small
from shelfsignal.sources.csv_blocks import assemble_records
from shelfsignal.sources.csv_layouts import LAYOUTS, MIXED_NUMERIC_LAYOUT, CsvLayout

OWN_TASK_BYTES = 256 << 10
WHOLE_FILE_BYTES = 32 << 20
_NUMBER_PARSERS = {"long": parse_integer, "double": parse_decimal}


def _split_into_records(
    small_files: DataFrame, medium_files: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Split each ``csv_text`` into rows of ``file_id``, ``header``, ``record_no`` and ``record``."""
    records = csv_text.split_records(col("csv_text"))
    header = layout.locate(get("records", 0))
    # The outer variant stops Spark from inferring a non-empty filter, which would split every file a second time.
    exploded = posexplode_outer("records").alias("record_no", "record")

    def explode_records(files: DataFrame) -> DataFrame:
        return (
            files.withColumn("records", records)
            .withColumn("header", header)
            .select("file_id", "header", exploded)
        )

    return union_all(
        explode_records(small_files),
        explode_records(medium_files).repartition("file_id", "record_no"),
    )


def _extract_fields(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Skip the header, flag ``too_wide`` records and extract declared columns as strings; null markers become null."""
    fields = records.where("record_no > 0").withColumn(
        "fields", csv_text.split_fields(col("record"))
    )
    indices = col("header.places")
    unquoted = {
        column.name: csv_text.unquote(get("fields", indices[i]))
        for i, column in enumerate(layout.columns)
    }
    return (
        fields.withColumn("too_wide", F.size("fields") > F.size("header.names"))
        .withColumns(unquoted)
        .withColumns({name: csv_text.null_if_marker(col(name)) for name in unquoted})
    )


def cast_records(
    records: DataFrame, layout: CsvLayout, with_cells: bool = False
) -> DataFrame:
    """Cast the declared columns and add a validation ``status``. Rejected rows keep their raw text in ``record``.

    ``with_cells`` adds all header ``names``, including undeclared ones, and the record's ``cells`` as strings.
    """
    df = _extract_fields(records, layout)
    output_cols = {column.name: col(column.name) for column in layout.columns}
    if with_cells:
        cells = transform(
            transform("fields", csv_text.unquote), csv_text.null_if_marker
        )
        output_cols |= {"names": col("header.names"), "cells": cells}
    status = when(csv_text.has_unclosed_quote(col("record")), "unclosed_quote").when(
        col("too_wide"), "too_wide"
    )
    for _, name, dtype in layout.columns:
        if dtype in _NUMBER_PARSERS:
            df = df.withColumn(f"{name}_number", _NUMBER_PARSERS[dtype](trim(name)))
            output_cols[name] = col(f"{name}_number")
            status = status.when(
                isnotnull(name) & output_cols[name].isNull(), "bad_number"
            )
    validated = df.withColumn("status", status.otherwise("accepted"))
    output_cols["record"] = when(col("status") != "accepted", col("record"))
    output_cols["status"] = col("status")
    # The generator blocks predicate pushdown, which would re-parse the record for every value a filter tests.
    return validated.select(
        "file_id", col("record_no").cast("long"), inline_rows([output_cols])
    )


def _parse_table(files: DataFrame, layout: CsvLayout) -> DataFrame:
    is_small = octet_length("csv_text") <= OWN_TASK_BYTES
    small_files = repartition_if_small(files.where(is_small), "file_id")
    medium_files = files.where(~is_small)
    return cast_records(_split_into_records(small_files, medium_files, layout), layout)


def parse_texts(files: DataFrame, kind: str) -> DataFrame:
    """Parse the files of one kind from a table of ``file_id``, ``file_kind`` and ``csv_text``."""
    return _parse_table(files.where(col("file_kind") == kind), LAYOUTS[kind])


def get_record_statuses(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``status`` of each record in ``files``, which may mix any supported file kinds."""
    return _parse_table(files, MIXED_NUMERIC_LAYOUT).select("file_id", "status")


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    kind: str,
    identify: Callable[[Column], Column] | None = None,
    largest_bytes: float = math.inf,
) -> DataFrame:
    """Read files of one kind and any size into rows of ``file_id``, ``header``, ``record_no`` and ``record``.

    Args:
        paths: Input files or directories.
        identify: Derives ``file_id`` from the file path. Defaults to using the path itself.
        largest_bytes: Size of the largest file, if known. Used to skip the check for large files.
    """
    layout = LAYOUTS[kind]
    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    file_id = (identify(path) if identify else path).alias("file_id")
    files = spark.read.schema("csv_text string").text(paths, wholetext=True)

    # Without coalescing, Spark creates a task (and an output file) for every few dozen input files, however small.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(files) // WHOLE_FILE_BYTES,
    )
    small_files = (
        files.where(size <= OWN_TASK_BYTES)
        .select(file_id, "csv_text")
        .coalesce(n_partitions)
    )
    medium_files = files.where(
        (size > OWN_TASK_BYTES) & (size <= WHOLE_FILE_BYTES)
    ).select(file_id, "csv_text")
    records = _split_into_records(small_files, medium_files, layout)
    if largest_bytes > WHOLE_FILE_BYTES:
        large_file_lines = (
            spark.read.schema("line string")
            .text(paths, lineSep="\n")
            .where(size > WHOLE_FILE_BYTES)
        )
        if not large_file_lines.isEmpty():
            records = union_all(
                records, assemble_records(large_file_lines, file_id, layout)
            )
    return records


def parse_files(
    spark: SparkSession,
    paths: str | list[str],
    kind: str,
    identify: Callable[[Column], Column] | None = None,
    largest_bytes: float = math.inf,
) -> DataFrame:
    """Parse files of one kind into typed records. See ``read_records`` for the arguments."""
    return cast_records(
        read_records(spark, paths, kind, identify, largest_bytes), LAYOUTS[kind]
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid records with their typed columns."""
    return records.where("status = 'accepted'").drop("record", "status")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return malformed records with their raw text and reason: 'unclosed_quote', 'too_wide' or 'bad_number'."""
    return records.where("status != 'accepted'").select(
        "file_id", "record_no", "record", "status"
    )
