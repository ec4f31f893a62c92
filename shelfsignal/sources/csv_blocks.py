"""Parallel reader for CSV files that are too large for a single task.

Spark's CSV reader cannot split a file with ``multiLine`` enabled, and breaks records at quoted newlines without it.
This module reads the file as plain lines across many tasks, then uses the few lines that open or close a quoted
field to reassemble multiline records, following the same grammar that ``csv_text`` applies to a whole file.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfsignal.functions import csv_text
from shelfsignal.operators.ordering import Aggregates, with_running_totals
from shelfsignal.sources.csv_layouts import CsvLayout
from shelfsignal.sources.scratch import materialize

LINES_PER_CHUNK = 4096


def _with_line_numbers(scan: DataFrame, file_id: Column) -> DataFrame:
    """Split each ``line`` from its ``ending``, and add a zero-based ``line_no`` and the file's ``header_line``.

    Generated IDs are consecutive within a file block, so a per-block offset (``shift``) converts them to line
    numbers. The offset is derived from the line counts of the preceding blocks, which avoids sorting the lines.
    """
    position = (
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )
    lines = materialize(
        scan.select(file_id, "_metadata.file_size", *position, "line"), "lines"
    )
    blocks = lines.groupBy("file_id", "file_size", "block").agg(
        count("*").alias("n_lines"),
        F.sum(octet_length("line") + 1).alias("n_bytes"),
        F.min(when(~col("line").isin("", "\r"), col("serial"))).alias("first_filled"),
        F.max("serial").alias("last_serial"),
    )
    file_window = Window.partitionBy("file_id")
    blocks = blocks.withColumn(
        "shift",
        F.sum("n_lines").over(file_window.orderBy("block")) - 1 - col("last_serial"),
    )
    # The scan strips newlines and any BOM. If the byte count is one too high, the file has no trailing newline.
    ends_with_newline = (col("file_size") - F.sum("n_bytes").over(file_window)).isin(
        0, len(BOM_UTF8)
    )
    blocks = blocks.select(
        "file_id",
        "block",
        "shift",
        F.min(col("first_filled") + col("shift"))
        .over(file_window)
        .alias("header_line"),
        (F.sum("n_lines").over(file_window) - (~ends_with_newline).cast("int")).alias(
            "n_feeds"
        ),
    )
    line = col("line")
    line_no = col("serial") + col("shift")
    has_newline = line_no < col("n_feeds")
    has_crlf = has_newline & line.endswith("\r")
    return lines.join(materialize(blocks, "line-shifts"), ["file_id", "block"]).select(
        "file_id",
        "header_line",
        line_no.alias("line_no"),
        when(has_crlf, left(line, length(line) - 1)).otherwise(line).alias("line"),
        when(has_crlf, "\r\n").when(has_newline, "\n").otherwise("").alias("ending"),
    )


def _with_running_line_totals(
    df: DataFrame, sums: Aggregates, lasts: Aggregates
) -> DataFrame:
    return with_running_totals(
        materialize(df, "quote-marks"), "file_id", ["line_no"], sums, lasts
    )


def _classify_quoted_lines(lines: DataFrame) -> DataFrame:
    """Flag whether each line containing a quote ``opens`` a multiline record, or ``finishes`` or ``continues`` one.
    If it neither finishes nor continues an open record, the opening quote was unmatched and a new record starts.
    """
    line = col("line")
    line_with_open_quote = concat(lit('"'), "line")
    flags = lines.where(line.contains('"')).select(
        "file_id",
        "line_no",
        csv_text.is_incomplete_record(line).alias("opens"),
        csv_text.is_complete_record(line_with_open_quote).alias("finishes"),
        csv_text.is_incomplete_record(line_with_open_quote).alias("continues"),
    )
    # In a run of lines that end outside quotes, only the first affects the state. The rest may be most of the file.
    ends_outside_quotes = ~col("opens") & ~col("continues")
    chunk_window = Window.partitionBy(
        "file_id", expr(f"line_no div {LINES_PER_CHUNK}")
    ).orderBy("line_no")
    is_redundant = ends_outside_quotes & lag(ends_outside_quotes, default=False).over(
        chunk_window
    )
    return (
        flags.withColumn("is_idle", is_redundant).where("NOT is_idle").drop("is_idle")
    )


def _find_record_boundaries(lines: DataFrame) -> DataFrame:
    """Return the lines that open a multiline record or close the most recently opened one (flagged by ``closes``).

    Whether a line ends inside quotes depends on whether it starts inside them. Each line either resets the quote
    state to a fixed value, toggles it or leaves it unchanged. The state at any line is therefore determined by the
    last reset and the parity of the toggles since.
    """
    flags = _classify_quoted_lines(lines).withColumn(
        "stays_open", expr("continues OR (opens AND NOT finishes)")
    )
    opens = col("opens")
    stays_open = col("stays_open")
    n_toggles = col("flips")
    flags = _with_running_line_totals(
        flags, sums={"flips": (opens & ~stays_open).cast("int")}, lasts={}
    )
    # Toggles before the reset are added here and again below, so they cancel out of the parity check.
    reset_state = when(opens == stays_open, opens.cast("int") + n_toggles)
    flags = _with_running_line_totals(flags, sums={}, lasts={"settled": reset_state})
    starts_in_quotes = (coalesce("settled", lit(0)) + n_toggles) % 2 == 1
    closes, continues = (
        starts_in_quotes & col(name) for name in ("finishes", "continues")
    )
    return flags.where(closes | (opens & ~continues)).select(
        "file_id", "line_no", closes.alias("closes")
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each ``line_no`` in a multiline record to the record's ``first_line``."""
    bounds = _with_running_line_totals(
        _find_record_boundaries(lines), sums={}, lasts={"first_line": col("line_no")}
    )
    line_numbers = explode(sequence("first_line", "line_no")).alias("line_no")
    return materialize(
        bounds.where("closes").select("file_id", "first_line", line_numbers),
        "long-records",
    )


def assemble_records(scan: DataFrame, file_id: Column, layout: CsvLayout) -> DataFrame:
    """Assemble a text scan's ``line`` column into rows of ``file_id``, ``header``, ``record_no`` and ``record``."""
    lines = _with_line_numbers(scan, file_id)
    tagged = lines.join(
        _find_multiline_record_lines(lines), ["file_id", "line_no"], "left"
    )
    single_line = tagged.where("first_line IS NULL AND line != ''").select(
        "file_id", "header_line", "line_no", "line"
    )
    sorted_lines = sort_array(
        collect_list(struct("line_no", concat("line", "ending").alias("text")))
    )
    multiline = (
        tagged.where("first_line IS NOT NULL")
        .groupBy("file_id", "header_line", col("first_line").alias("line_no"))
        .agg(
            regexp_replace(array_join(sorted_lines["text"], ""), r"\r?\n\z", "").alias(
                "line"
            )
        )
    )
    records = single_line.unionByName(multiline).withColumnRenamed("line", "record")
    header = when(col("line_no") == col("header_line"), layout.locate(col("record")))
    numbered = with_running_totals(
        records,
        "file_id",
        ["line_no"],
        sums={"record_no": lit(1)},
        lasts={"header": header},
        n_rows=lines.count(),
    )
    return numbered.withColumn("header", coalesce("header", header)).drop(
        "line_no", "header_line"
    )
