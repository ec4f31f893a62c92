"""Write WARC archives with a response per distinct payload, a revisit per duplicate, and segments for long records."""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    md5,
    nullif,
    octet_length,
    sha2,
    struct,
    to_json,
)

from shelfsignal.llm.arrays import batch_by_size, iter_utf8_bytes
from shelfsignal.llm.expressions import null_to_empty
from shelfsignal.llm.warc.framing import (
    CRLF,
    HTML_RESPONSE_HEADERS,
    build_http_response,
    build_warc_record,
)
from shelfsignal.sources import storage
from shelfsignal.sources.scratch import materialize

# The standard WARC revisit profile for an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    A record longer than ``segment_bytes`` is split using continuation records, which may spill into the next file.
    This caps a file at ``records_per_file`` segments regardless of page size. Payloads shorter than
    ``min_revisit_bytes`` are never deduplicated. Pages have no capture time, so every record uses ``date``.
    """

    segment_bytes: int = 16 << 10
    records_per_file: int = 8192
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"

    def __post_init__(self):
        if min(self.segment_bytes, self.records_per_file, self.chunk_bytes) < 1:
            raise ValueError(
                "segment_bytes, records_per_file and chunk_bytes must be positive"
            )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload ``digest``, its ``identity`` hash and, for duplicates, the identity of the ``original``."""
    pages = pages.select(
        "page_id", "url", null_to_empty("html").alias("html")
    ).withColumn("digest", sha2("html", 256))
    pages = pages.withColumn(
        "identity", md5(to_json(struct("page_id", "url", "digest")))
    )
    sort_key = struct(col("page_id").isNull(), "page_id", "identity")
    originals = (
        pages.where(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key)["identity"].alias("original"), count("*").alias("n_pages"))
    )
    # Materialize only the duplicated digests, so that Spark picks the join strategy from their actual size.
    originals = materialize(
        originals.where(col("n_pages") > 1).drop("n_pages"), "repeated-payloads"
    )
    return pages.join(originals, "digest", "left").withColumn(
        "original", nullif("original", "identity")
    )


def _record_id(identity: str, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.UUID(identity), str(segment)).urn}>"


def _build_page_records(
    page: dict, payload: bytes, settings: ArchiveSettings
) -> Iterator[bytes]:
    """Yield a page's WARC records: either a revisit, or a response followed by any continuations."""
    origin_id = _record_id(page["identity"])
    common_fields = {
        "WARC-Date": settings.date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "Page-ID": page["page_id"],
    }
    fields |= {
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"]:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
        yield build_warc_record(
            fields | {"WARC-Refers-To": _record_id(page["original"])},
            HTML_RESPONSE_HEADERS + CRLF,
        )
        return

    block = build_http_response(payload, settings.chunk_bytes)
    size = settings.segment_bytes
    yield build_warc_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > size else None}, block[:size]
    )
    for number, start in enumerate(range(size, len(block), size), 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["identity"], number),
            **common_fields,
        }
        fields |= {"WARC-Segment-Origin-ID": origin_id, "WARC-Segment-Number": number}
        fields["WARC-Segment-Total-Length"] = (
            len(block) if start + size >= len(block) else None
        )
        yield build_warc_record(fields, block[start : start + size])


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB. If that byte is
    non-zero, an empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files in ``folder``, unless it is already published.

    Among pages with the same payload, the smallest page_id (nulls last) becomes the response and the rest become
    revisits. Null html is written as empty, a null url as ``about:blank``, and other columns are ignored. Record ids
    are deterministic, so duplicate rows are written with the same id. Each record is a separate gzip member. Spark
    writes the files, so any file system is supported and retried tasks leave no partial output.
    """
    spark = pages.sparkSession
    if storage.is_published(spark, folder):
        return

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch.drop_columns("html").to_pylist(), iter_utf8_bytes(batch["html"])
            )
            lines = (
                _to_gzip_line(record)
                for page, payload in rows
                for record in _build_page_records(page, payload, settings)
            )
            for line_batch in batch_by_size(lines, BATCH_BYTES):
                yield pa.record_batch({"line": line_batch})

    lines = _mark_duplicate_payloads(pages, settings.min_revisit_bytes).mapInArrow(
        serialise, "line binary"
    )
    writer = lines.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", settings.records_per_file
    )
    with storage.publishing(spark, folder) as staging_dir:
        writer.text(staging_dir, compression="none", lineSep="\0")
        for name in storage.list_names(spark, staging_dir):
            storage.publish(
                spark,
                f"{staging_dir}/{name}",
                f"{staging_dir}/{name.removesuffix('.txt')}.warc.gz",
            )
