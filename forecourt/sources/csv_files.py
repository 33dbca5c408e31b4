"""CSV I/O that preserves quotes, backslashes, whitespace and line breaks, with helpers for train/val/test splits."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.files import exists, read_text, write_text
from forecourt.validation import InvalidArgument

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 250_000
SCHEMA_FILE = "_schema.json"
# Most columns in the splits are highly repetitive, so the fastest gzip level already compresses them well.
COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    rows: DataFrame, path: str, *partition_columns: str, **options: str
) -> None:
    """Write CSV files with headers to a new folder, partitioned by ``partition_columns``."""
    writer = rows.write.options(
        **CSV_OPTIONS,
        header=True,
        lineSep="\n",
        maxRecordsPerFile=ROWS_PER_FILE,
        **options,
    )
    writer.partitionBy(*partition_columns).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files, validating each header against ``schema``. If no schema is given, it is inferred."""
    reader = spark.read.options(
        **CSV_OPTIONS, header=True, multiLine=True, enforceSchema=False, **options
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None, mode="FAILFAST")


def write_splits(rows: DataFrame, path: str) -> None:
    """Write gzipped CSV files partitioned by ``split`` in a single pass, then write the schema file."""
    write_csv(rows, path, "split", **COMPRESSION_OPTIONS)
    write_text(rows.sparkSession, f"{path}/{SCHEMA_FILE}", rows.schema.json())


def has_splits(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains fully written splits."""
    return exists(spark, f"{path}/{SCHEMA_FILE}")


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read saved splits. Filtering on ``split`` prunes partitions; reading a file with mismatched columns fails."""
    schema = StructType.fromJson(json.loads(read_text(spark, f"{path}/{SCHEMA_FILE}")))
    return read_csv(spark, path, schema, lineSep="\n")


def require_same_headers(spark: SparkSession, path: str, splits: Sequence[str]) -> None:
    """Raise if the saved ``splits`` have different columns. Empty splits have no files and are skipped."""
    folders = [
        f"{path}/split={split}"
        for split in splits
        if exists(spark, f"{path}/split={split}")
    ]
    headers = [
        set(spark.read.options(**CSV_OPTIONS, header=True).csv(folder).columns)
        for folder in folders
    ]
    if mismatched := {name for header in headers for name in header ^ headers[0]}:
        raise InvalidArgument(
            f"the splits in {path} disagree on the columns {', '.join(sorted(mismatched))}"
        )
