"""WARC read and write tests. All archives are synthetic, and some are deliberately corrupted."""

import gzip
from collections import Counter

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsignal.llm.queries import archived_pages
from shelfsignal.llm.queries_sql import ARCHIVED_PAGES
from shelfsignal.llm.tables import SCHEMAS
from shelfsignal.llm.warc import (
    ArchiveSettings,
    read_records,
    resolve_revisits,
    write_archives,
)
from shelfsignal.llm.warc.framing import (
    FramingError,
    extract_http_payload,
    build_http_response,
    build_warc_record,
)
from shelfsignal.session import create_small_df
from tests.llm.corpus import make_text
from tests.support import assert_same_rows, arrow_to_pandas

CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


def test_query_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
    assert_same_rows(
        archived_pages(spark, corpus_dir),
        arrow_to_pandas(conn.sql(ARCHIVED_PAGES).to_arrow_table()),
    )


@given(st.binary(), st.integers(1, 20))
def test_chunking_round_trips(payload, chunk_bytes):
    assert extract_http_payload(build_http_response(payload, chunk_bytes)) == payload


def test_skips_chunk_extensions_and_trailers_and_rejects_malformed_chunks():
    assert (
        extract_http_payload(
            CHUNKED_HEADER
            + b"A;note=1\r\n0123\r\n6789\r\n1 \r\n!\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123\r\n6789!"
    )
    for body in (b"", b"5\r\nabc", b"1\r\nab\r\n0\r\n\r\n", b"-1\r\n", b"1\r\na\r\n"):
        with pytest.raises(FramingError):
            extract_http_payload(CHUNKED_HEADER + body)


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    long_text = make_text(3000, 0)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\0\U0001f600"
    pages = [
        (9, "u", long_text),
        (2, "a b\r\nc: é", long_text),
        (None, None, long_text),
        (3, "u", None),
        (4, "u", ""),
    ]
    pages += [
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (7, "u", "é" * 50),
        (8, "u", "é" * 50),
        *[(1, "u", warc_like_text)] * 2,
    ]
    pages_df = create_small_df(spark, pages, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS digest", "1 AS original"
    )
    archive_dir = tmp_path / "archives"
    write_archives(
        pages_df,
        str(archive_dir),
        ArchiveSettings(segment_bytes=1000, records_per_file=4, chunk_bytes=333),
    )

    files = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in files
    )
    assert sum(b"WARC-Type: continuation" in content for content in files) > 3
    records = resolve_revisits(read_records(spark, str(archive_dir))).collect()
    original_ids = {9: 2, None: 2, 8: 7}
    assert Counter(
        (r.page_id, bytes(r.payload), r.record_type, r.refers_to, r.problem)
        for r in records
    ) == Counter(
        (
            i,
            (html or "").encode(),
            "revisit" if i in original_ids else "response",
            original_ids.get(i),
            None,
        )
        for i, _, html in pages
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(create_small_df(spark, [], SCHEMAS["pages"]), str(tmp_path / "none"))
    assert read_records(spark, str(tmp_path / "none")).isEmpty()


def make_segment(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    fields = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    if number > 1:
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id}{number}",
            "WARC-Segment-Origin-ID": origin_id,
        }
    return build_warc_record(
        fields
        | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total_length},
        block,
    )


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "cut",
        "Content-Type": "application/http",
    }
    raw_records = [
        *(
            make_segment("good", number, b"%x" % number, 11 if number == 11 else None)
            for number in (*range(11, 1, -1), 2)
        ),
        make_segment("gap", 1, b"a") + make_segment("gap", 3, b"c", 3),
        make_segment("endless", 1, b"a") + make_segment("headless", 2, b"b", 2),
        make_segment("short", 1, b"a") + make_segment("short", 2, b"b", 3),
        make_segment("torn", 1, b"a")
        + make_segment("torn", 2, b"b", 2)
        + make_segment("torn", 2, b"c", 2),
        build_warc_record(response_fields, CHUNKED_HEADER + b"5\r\nab"),
        build_warc_record(
            {"WARC-Type": "revisit", "WARC-Record-ID": "lost", "WARC-Refers-To": "gap"},
            b"",
        ),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(make_segment("good", 1, b"1"))
        + gzip.compress(raw_records[0])[:30]
    )
    records = resolve_revisits(read_records(spark, str(tmp_path))).collect()
    assert {row.record_id: row.problem or bytes(row.payload) for row in records} == {
        "good": b"123456789ab",
        **dict.fromkeys(["gap", "endless", "headless"], "missing_segments"),
        "short": "wrong_total_length",
        "torn": "conflicting_segments",
        "cut": "bad_http_framing",
        "lost": "missing_original",
        None: "damaged_file",
    }
