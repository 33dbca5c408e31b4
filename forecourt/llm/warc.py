"""Content-addressed WARC storage: each payload is stored once by SHA-256, and headers are stored verbatim separately.

A records DataFrame has a ``record_no`` column for ordering and a ``record`` column with the raw bytes.
"""

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tables import join_salted, eager_shuffle_cleanup

HEADER_TERMINATOR = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + HEADER_TERMINATOR
)
RESPONSE_HEADER_TEMPLATE = (
    "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
    "WARC-Payload-Digest: sha1:%s\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d"
) + HEADER_TERMINATOR
BYTES_PER_BATCH = 8 << 20


def base32(sha1_hex: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def get_header_field(header: Column, name: str) -> Column:
    """Extract the value of a field from a binary header, or an empty string if the field is missing."""
    return F.regexp_extract(header.cast("string"), rf"(?i)\n{name}:[ \t]*([^\r]*)", 1)


def _concat_binary(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part).cast("binary") for part in parts))


def _extract_header(data: Column) -> Column:
    return F.substring(
        data,
        1,
        F.octet_length(F.substring_index(data.cast("string"), HEADER_TERMINATOR, 1))
        + 4,
    )


def build_response_records(
    pages: DataFrame, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record for each row (``page_id``, ``url``, ``html``), using ``page_id`` as ``record_no``.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Line breaks, tabs and spaces in URLs
    are percent-encoded.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long").alias("record_no"),
        url.alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumns(
        {
            "sha1": F.sha1("payload"),
            "http": F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")),
        }
    )
    id_hash = F.md5(F.concat_ws(" ", "record_no", "url", "sha1", F.lit(fetched_at)))
    uuid = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    length = F.length("http") + F.length("payload")
    header = F.format_string(
        RESPONSE_HEADER_TEMPLATE,
        uuid,
        F.lit(fetched_at),
        "url",
        base32(F.col("sha1")),
        length,
    )
    return df.select(
        "record_no",
        _concat_binary(
            header, F.col("http"), F.col("payload"), HEADER_TERMINATOR
        ).alias("record"),
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split ``record`` into ``warc_header``, ``http_header``, ``payload`` and ``trailer`` columns.

    Concatenating the parts reproduces the record for any input bytes. A non-HTTP block is treated entirely as
    payload, and a null record is treated as empty.
    """
    is_http = F.lower(
        get_header_field(F.col("warc_header"), "Content-Type")
    ).startswith("application/http")
    trailer_length = (
        f"IF(endswith(record, X'{HEADER_TERMINATOR.encode().hex()}'), 4, 0)"
    )
    return (
        records.withColumn("record", F.coalesce("record", F.lit(b"")))
        .withColumn("warc_header", _extract_header(F.col("record")))
        .withColumn("record", F.expr("substring(record, length(warc_header) + 1)"))
        .withColumn(
            "trailer",
            F.expr(f"substring(record, length(record) - {trailer_length} + 1)"),
        )
        .withColumn(
            "record", F.expr("substring(record, 1, length(record) - length(trailer))")
        )
        .withColumn(
            "http_header",
            F.when(is_http, _extract_header(F.col("record"))).otherwise(F.lit(b"")),
        )
        .withColumn("payload", F.expr("substring(record, length(http_header) + 1)"))
        .drop("record")
    )


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _reassemble_record() -> Column:
    return F.concat("warc_header", "http_header", "payload", "trailer")


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive stored as the ``headers`` and ``payloads`` tables under ``path``.

    Among records that share a payload of at least ``min_revisit_bytes``, the one with the lowest ``record_no`` is the
    ``response`` and the rest are ``revisit`` records. Null record numbers sort last, and duplicate rows are preserved.
    """

    spark: SparkSession
    path: str
    min_revisit_bytes: int = 0

    def store(self, records: DataFrame) -> Self:
        """Write the archive, deduplicating payloads by content. Raise ``ValueError`` on a SHA-256 collision."""
        parts = split_records(records.select("record_no", "record")).withColumn(
            "address", _payload_digest()
        )
        parts.drop("payload").write.parquet(f"{self.path}/headers")
        payloads = parts.groupBy("address", "payload")
        payloads = payloads.agg(
            F.min("record_no").alias("first_no"), F.count("*").alias("demand")
        )
        with eager_shuffle_cleanup(self.spark):
            payloads.write.option("compression", "zstd").parquet(
                f"{self.path}/payloads"
            )
        if not self.payloads().groupBy("address").count().filter("count > 1").isEmpty():
            raise ValueError(f"different payloads in {self.path} have the same SHA-256")
        return self

    def headers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/headers")

    def payloads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/payloads")

    def restore(self) -> DataFrame:
        """Reconstruct each original ``record``, along with its ``record_no``, ``record_type`` and ``refers_to``.

        For a revisit, ``refers_to`` is the ``record_no`` of the response. Reading fails if a payload is missing or
        does not match its digest.
        """
        joined = self._joined(self.payloads())
        return joined.select(
            "record_no",
            _reassemble_record().alias("record"),
            "record_type",
            "refers_to",
        )

    def deduplicated(self) -> DataFrame:
        """Return records for WARC export, replacing responses that repeat an earlier payload with revisit records."""
        record_id = get_header_field(F.col("warc_header"), "WARC-Record-ID")
        first_ids = (
            self.headers()
            .groupBy("address")
            .agg(F.min_by(record_id, "record_no").alias("first_id"))
        )
        revisit_fields = F.format_string(
            f"WARC-Type: revisit\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: %s\r\nContent-Length: %d",
            "first_id",
            F.length("http_header"),
        )
        stale_pattern = (
            r"(?i)(?<=\n)(WARC-Type|WARC-Block-Digest|Content-Length):[^\n]*\n|\r\n\z"
        )
        base_header = F.encode(
            F.regexp_replace(F.decode("warc_header", "ISO-8859-1"), stale_pattern, ""),
            "ISO-8859-1",
        )
        revisit = _concat_binary(
            base_header,
            revisit_fields,
            HEADER_TERMINATOR,
            F.col("http_header"),
            HEADER_TERMINATOR,
        )
        is_duplicate = (F.col("record_type") == "revisit") & (
            get_header_field(F.col("warc_header"), "WARC-Type") == "response"
        )
        joined = self._joined(self.payloads().join(first_ids, "address"))
        return joined.select(
            "record_no",
            F.when(is_duplicate, revisit)
            .otherwise(_reassemble_record())
            .alias("record"),
        )

    def _joined(self, payloads: DataFrame) -> DataFrame:
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.hex("address"))
        )
        is_revisit = F.expr(
            f"length(payload) >= {self.min_revisit_bytes} AND NOT record_no <=> first_no"
        )
        return join_salted(
            self.headers(), payloads, "address", "warc_header", "left"
        ).withColumns(
            {
                "payload": F.when(
                    _payload_digest() == F.col("address"), F.col("payload")
                ).otherwise(integrity_error),
                "record_type": F.when(is_revisit, "revisit").otherwise("response"),
                "refers_to": F.when(is_revisit, F.col("first_no")),
            }
        )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write well-formed records to a new directory, one WARC file per task, compressed per file (not per record)."""
    without_trailer = records.selectExpr(
        "string(substring(record, 1, length(record) - 4))"
    )
    without_trailer.write.text(path, compression=compression, lineSep=HEADER_TERMINATOR)


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[bytes]:
    while header := stream.readline():
        while (line := stream.readline()).strip():
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]+)", header)
        block = (
            stream.read(int(length_match[1]) + 4)
            if length_match and header.startswith(b"WARC/")
            else b""
        )
        if (
            not block.endswith(HEADER_TERMINATOR.encode())
            or len(block) < int(length_match[1]) + 4
        ):
            raise ValueError(f"{file_path} holds a broken WARC record")
        yield header + line + block


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB, giving each record its source ``file`` and index (``place``)."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            file_path = file_path.as_py()
            content = content.as_py()
            buffer = []
            buffered_bytes = 0
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            for index, record in enumerate(_iter_records(stream, file_path)):
                buffer.append({"file": file_path, "place": index, "record": record})
                if (buffered_bytes := buffered_bytes + len(record)) >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(
        parse_partition, "file string, place long, record binary"
    )
    return records.selectExpr("shiftright(xxhash64(file), 1) + place AS record_no", "*")
