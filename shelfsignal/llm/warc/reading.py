"""Read WARC archives: scan files into segments, reassemble records, and extract payloads."""

import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsignal.llm.arrays import batch_by_size
from shelfsignal.llm.expressions import concat_bytes
from shelfsignal.llm.warc.framing import FramingError, extract_http_payload, read_warc
from shelfsignal.operators.combining import union_all

BATCH_BYTES = 2 << 20

# Maps output column names to WARC header fields.
RECORD_FIELDS = {
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
}
SEGMENT_FIELDS = {
    "record_id": "warc-record-id",
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
FIELDS = RECORD_FIELDS | SEGMENT_FIELDS
SCAN_SCHEMA = pa.schema(
    dict.fromkeys([*FIELDS, "file", "problem"], pa.string()) | {"block": pa.binary()}
)


def _scan_file(path: str, content: bytes) -> Iterator[tuple]:
    try:
        for fields, block in read_warc(content):
            yield *map(fields.get, FIELDS.values()), path, None, block
    except (FramingError, EOFError, OSError, zlib.error):
        yield *[None] * len(FIELDS), path, "damaged_file", b""


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for rows in batch_by_size(
                _scan_file(path.as_py(), content.as_py()),
                BATCH_BYTES,
                lambda row: len(row[-1]),
            ):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=SCAN_SCHEMA)


def scan_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per physical record, plus a row with ``problem`` set for each corrupt or truncated file."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    segments = files.select("path", "content").mapInArrow(
        _scan, from_arrow_schema(SCAN_SCHEMA)
    )
    return segments.withColumns(
        {
            name: col(name).try_cast("long")
            for name in ("page_id", "number", "total_length")
        }
    )


def reassemble_records(segments: DataFrame) -> DataFrame:
    """Reassemble segmented records, including those that span files. Unsegmented records are not shuffled.

    Segments are deduplicated, so a group holds at most one record's bytes. If a record's segments conflict, are
    incomplete or do not match the declared total length, its ``problem`` is set and its ``block`` is null.
    """
    header_columns = [*RECORD_FIELDS, "file"]
    is_segment = col("number").isNotNull() | col("origin_id").isNotNull()
    groups = (
        segments.where(is_segment)
        .groupBy(coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            F.min(struct("number", *header_columns)).alias("head"),
            collect_set("total_length").alias("totals"),
            sort_array(collect_set(struct("number", "block"))).alias("parts"),
        )
    )
    numbers = col("parts.number")
    declared_length = get("totals", 0)
    actual_length = aggregate(
        "parts",
        lit(0).cast("long"),
        lambda acc, segment: acc + octet_length(segment.block),
    )
    problem = (
        when(
            (size(array_distinct(numbers)) < size(numbers)) | (size("totals") > 1),
            "conflicting_segments",
        )
        .when(
            (numbers != sequence(lit(1), size(numbers))) | declared_length.isNull(),
            "missing_segments",
        )
        .when(actual_length != declared_length, "wrong_total_length")
    )
    block = when(problem.isNull(), concat_bytes(col("parts.block")))
    header_fields = (f"head.{name}" for name in header_columns)
    reassembled = groups.select(
        "record_id", *header_fields, problem.alias("problem"), block.alias("block")
    )
    return union_all(
        segments.where(~is_segment).select(reassembled.columns), reassembled
    )


def _extract_payload(block: bytes | None, is_http: bool) -> bytes | None:
    try:
        return extract_http_payload(block) if is_http and block is not None else block
    except FramingError:
        return None


def _extract_payloads(blocks: pa.Array, are_http: pa.Array) -> pa.Array:
    return pa.array(
        (
            _extract_payload(block.as_py(), is_http.as_py())
            for block, is_http in zip(blocks, are_http)
        ),
        pa.binary(),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder`` into one row per logical record.

    Returns ``record_id``, the RECORD_FIELDS columns, ``file``, ``problem`` and the ``payload`` without HTTP headers
    or chunk framing. Revisits and records with a ``problem`` have a null payload; corrupt data never fails the job.
    Each task holds one raw file in memory at a time and decompresses it record by record.
    """
    records = reassemble_records(scan_segments(spark, folder))
    has_payload = col("problem").isNull() & ~col("record_type").eqNullSafe("revisit")
    is_http = lower("content_type").startswith("application/http")
    payload = arrow_udf(_extract_payloads, "binary")(
        when(has_payload, col("block")), is_http
    )
    problem = when(has_payload & col("payload").isNull(), "bad_http_framing").otherwise(
        col("problem")
    )
    return (
        records.withColumn("payload", payload)
        .withColumn("problem", problem)
        .drop("block")
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its original record, copying ``inherited_columns`` and its page_id as ``refers_to``.

    ``records`` is scanned three times, so prune unneeded columns and materialize it first. A revisit whose original
    is missing gets nulls and the ``problem`` 'missing_original'.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit & col("problem").isNull()).dropDuplicates(
        ["record_id"]
    )
    originals = originals.select(
        col("record_id").alias("refers_to_id"),
        struct("page_id", *inherited_columns).alias("of"),
    )
    updates = {name: col("of")[name] for name in inherited_columns} | {
        "refers_to": col("of.page_id")
    }
    updates["problem"] = when(col("of").isNull(), "missing_original")
    revisits = (
        records.where(is_revisit)
        .join(originals, "refers_to_id", "left")
        .withColumns(updates)
        .drop("of")
    )
    return union_all(records.where(~is_revisit), revisits)
