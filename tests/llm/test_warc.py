"""Test that archives and WARC files round-trip records byte for byte."""

import base64
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.warc import (
    WarcArchive,
    read_warc_files,
    build_response_records,
    write_warc_files,
)
from tests.support import collect_sorted_tuples

PAGES = "page_id long, url string, html string"
RECORDS = "record_no long, record binary"
# Synthetic pages, some of which mimic WARC record delimiters and headers.
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "<p>é😀</p>"),
    (5, "http://a.example/", "<p>é😀</p>"),
    (7, "http://b.example/ü %s\r\n\r\nWARC-Type: x", "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (8, None, None),
    (9, "http://c.example/", ""),
    (10, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (11, "http://e.example/", "long " * 400_000),
    *(
        (page_id, f"http://f.example/{page_id}", "a page with many copies")
        for page_id in range(100, 1500)
    ),
]


@pytest.mark.parametrize(
    "pages, min_bytes", [(EDGE_CASE_PAGES, 0), (EDGE_CASE_PAGES, 14), ([], 0)]
)
def test_job_reports_metadata_for_each_page(spark, table, tmp_path, pages, min_bytes):
    extra_columns = {
        name: F.lit("extra") for name in ("payload", "record", "address", "record_no")
    }
    table(PAGES, *pages).withColumns(extra_columns).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected, first_id_by_payload = Counter(), {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = (
            first_id_by_payload.setdefault(payload, page_id) != page_id
            and len(payload) >= min_bytes
        )
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    assert (
        Counter(
            collect_sorted_tuples(
                jobs.archive_pages(spark, str(tmp_path), min_revisit_bytes=min_bytes)
            )
        )
        == expected
    )


def test_round_trips_arbitrary_bytes_and_deduplicates_payloads(spark, table, tmp_path):
    external_record = (
        b"WARC/1.0\r\nX: \xff\xc3\r\ncontent-length:4\r\n\r\n\x00\xfe\r\n\r\n\r\n"
    )
    edge_case_df = table(
        RECORDS,
        (1, external_record),
        (2, b"no header at all"),
        (3, b"\r\n\r\n"),
        (4, b""),
    )
    records_df = build_response_records(table(PAGES, *EDGE_CASE_PAGES)).union(
        edge_case_df
    )
    archive = WarcArchive(spark, str(tmp_path)).store(records_df)
    assert collect_sorted_tuples(
        archive.restore().select("record_no", "record")
    ) == collect_sorted_tuples(records_df)
    assert archive.payloads().count() == 6


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip_with_revisit_records(
    spark, table, tmp_path, compression
):
    archive = WarcArchive(spark, str(tmp_path / "archive")).store(
        build_response_records(table(PAGES, *EDGE_CASE_PAGES[1:9]))
    )
    records = dict(archive.deduplicated().collect())
    write_warc_files(archive.deduplicated(), str(tmp_path / "files"), compression)
    reloaded_df = read_warc_files(spark, str(tmp_path / "files"))
    assert sorted(row.record for row in reloaded_df.collect()) == sorted(
        records.values()
    )

    def parse_headers(record: bytes) -> dict[bytes, bytes]:
        return dict(
            line.split(b": ", 1)
            for line in record.split(b"\r\n\r\n")[0].split(b"\r\n")[1:]
        )

    response = parse_headers(records[5])
    revisit = parse_headers(records[7])
    assert (response[b"WARC-Type"], revisit[b"WARC-Type"]) == (b"response", b"revisit")
    assert (
        revisit[b"WARC-Refers-To"]
        == response[b"WARC-Record-ID"]
        != revisit[b"WARC-Record-ID"]
    )
    assert (
        revisit[b"WARC-Payload-Digest"] == response[b"WARC-Payload-Digest"]
        and b"<p>" not in records[7]
    )


def test_detects_corrupt_payloads_and_truncated_records(spark, table, tmp_path):
    valid_archive = WarcArchive(spark, str(tmp_path / "sound")).store(
        build_response_records(table(PAGES, EDGE_CASE_PAGES[0]))
    )
    valid_archive.headers().write.parquet(str(tmp_path / "damaged/headers"))
    valid_archive.payloads().withColumn("payload", F.lit(b"other")).write.parquet(
        str(tmp_path / "damaged/payloads")
    )
    with pytest.raises(Exception, match="missing or damaged payload"):
        WarcArchive(spark, str(tmp_path / "damaged")).restore().collect()

    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n"
    )
    with pytest.raises(Exception, match="broken WARC record"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
