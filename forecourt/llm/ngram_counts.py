"""Exact word n-gram counts for a corpus, stored as a table with one count transducer per prefix range.

An n-gram is represented as a path: its language followed by its words. The language-only path holds the word total.

1. Sample paths at regular intervals in the text to choose range boundaries (``fences``) that balance the load.
2. Sort the n-grams of each text shard and build one transducer per range. Only these transducers are shuffled.
3. Union the transducers of each range and sum their weights. A shard is split into at most ``fan_out`` ranges, so
   a large corpus repeats this step on progressively narrower ranges, keeping shuffled rows proportional to the text.

This limits skew: boundaries can fall anywhere in a path, so a frequent language, word or bigram spans many ranges,
and a frequent n-gram is pre-aggregated to a single path per shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import write_to_staging, sanitize_text
from forecourt.llm.transducers import Paths, Transducer, encode_symbols, union
from forecourt.llm.words import (
    TokenizedTexts,
    concat_text_bytes,
    chunk_by_size,
    counts_to_offsets,
    split_batches_by_size,
)
from forecourt.operators.ranks import positions, with_running_sums

# N-grams never cross a phrase delimiter. Word delimiters separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

SHARD_BYTES = 6 << 20
FAN_OUT = 256
SAMPLES_PER_RANGE = 64
SAMPLE_BYTES = 96
# A union is split and flushed once it exceeds this many paths per byte of shard size.
PATHS_PER_BYTE = 0.5
LOOKUPS_PER_TASK = 200_000

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~_IS_PHRASE_DELIMITER & ~np.isin(np.arange(256), list(WORD_DELIMITERS))
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PARTIAL_TRANSDUCER_SCHEMA = "range long, source long, transducer binary"


def ngram_path(language: Column, words: Column) -> Column:
    """Build an n-gram's path. The language gets a leading space so it cannot collide with a word or the padding."""
    return F.concat(F.array(F.concat(F.lit(" "), language)), words)


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts. ``table`` has one row per non-empty range, with its ``transducer`` and ``first`` path."""

    table: DataFrame
    max_words: int

    def entries(self) -> DataFrame:
        """Return every ``path`` with its ``count``."""
        return self.table.select("transducer").mapInArrow(
            _decode_entries, "path array<string>, count long"
        )

    def look_up(
        self, df: DataFrame, key: list[str], batch: int = LOOKUPS_PER_TASK
    ) -> DataFrame:
        """Add the ``count`` of each row's ``path``, or 0. The ``key`` columns distinguish rows with the same path.

        Rows are sorted together with the range boundaries and processed ``batch`` at a time, even if many share a
        path. Each batch is compiled into an acceptor and composed with the transducer of its range.
        """
        ranges = positions(self.table, ["first"]).selectExpr(
            "first", "position + 1 AS opens_before", "transducer"
        )
        markers = ranges.selectExpr("first AS path", "1 AS opens", "0 AS asks")
        combined = df.selectExpr("*", "0 AS opens", "1 AS asks").unionByName(
            markers, allowMissingColumns=True
        )
        queries = with_running_sums(
            combined, ["path", "asks", *key], ["opens", "asks"]
        ).filter("asks = 1")
        group_cols = ["opens_before", "batch"]
        queries = queries.withColumn(
            "batch", F.expr(f"asks_before DIV {batch}")
        ).select(*group_cols, *df.columns)
        transducers = write_to_staging(
            queries.select(*group_cols)
            .distinct()
            .join(ranges.drop("first"), "opens_before"),
            "served",
        )
        schema = df.withColumn("count", F.lit(0).cast("long")).schema.toNullable()
        depth = self.max_words + 1
        cogrouped = queries.groupBy(*group_cols).cogroup(
            transducers.groupBy(*group_cols)
        )
        return cogrouped.applyInArrow(
            lambda left, right: _lookup_counts(
                left.drop_columns(group_cols), right, depth
            ),
            schema,
        )


def count_ngrams(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 1,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> NgramCounts:
    """Count n-grams of up to ``max_words`` words per ``lang`` over the full ``text``, including overlapping ones.

    ASCII letters are lowercased. ``min_count`` is applied only after the final aggregation. A null text has no words,
    and a null or missing language defaults to ``und``. Duplicate rows are each counted. Empty input yields no counts.
    """
    language = (
        F.make_valid_utf8(F.col("lang").cast("string"))
        if "lang" in docs.columns
        else F.lit(None)
    )
    texts = docs.select(
        F.coalesce(language, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), sanitize_text()
    )
    fences = _sample_range_boundaries(texts, shard_bytes)
    num_ranges = fences.count() + 1
    num_passes = max(math.ceil(math.log(num_ranges, fan_out)), 1)
    branching_factor = math.ceil(num_ranges ** (1 / num_passes))
    strides = [branching_factor**level for level in reversed(range(num_passes))]

    top_fences = sorted(
        map(tuple, fences.filter(f"number % {strides[0]} = 0").collect())
    )
    inputs = texts.select(
        ngram_path(F.col("lang"), F.array())[0].alias("root"),
        "text",
        F.spark_partition_id(),
    )
    partials = inputs.mapInArrow(
        partial(_build_partial_transducers, max_words, shard_bytes, top_fences),
        _PARTIAL_TRANSDUCER_SCHEMA,
    )
    for stride, next_stride in pairwise(strides):
        partials = _narrowed(partials, fences, stride, next_stride, shard_bytes)
    totals = (
        partials.selectExpr("int(range) AS range", "transducer")
        .repartitionById(num_ranges, "range")
        .groupBy("range")
    )
    totals = totals.applyInArrow(
        lambda group: _total(group, min_count), "first array<string>, transducer binary"
    )
    return NgramCounts(write_to_staging(totals, "ngram-counts"), max_words)


def _sample_range_boundaries(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each range boundary's ``path`` and 1-based ``number``. The boundaries do not affect the counts."""
    stride = max(shard_bytes // SAMPLES_PER_RANGE, 1)
    delimiters = "".join(
        f"\\x{byte:02X}" for byte in PHRASE_DELIMITERS + WORD_DELIMITERS
    )
    excerpts = (
        texts.selectExpr(
            "lang", "binary(text) AS bytes", f"1 + int(rand(0) * {stride}) AS first"
        )
        .filter("first <= length(bytes)")
        .selectExpr(
            "lang",
            f"explode(transform(sequence(first, length(bytes), {stride}), at -> substring(bytes, at, {SAMPLE_BYTES})))",
        )
    )
    excerpt = F.translate(
        F.make_valid_utf8(F.col("col").cast("string")), ascii_uppercase, ascii_lowercase
    )
    words = F.regexp_extract_all(
        excerpt, F.lit(f"(?<=[{delimiters}])[^{delimiters}]+"), 0
    )
    samples = excerpts.select(
        ngram_path(F.col("lang"), words).alias("path"),
        F.monotonically_increasing_id().alias("id"),
    )
    ranked = positions(write_to_staging(samples, "sampled-paths"), ["path", "id"])
    fences = ranked.filter(f"position > 0 AND position % {SAMPLES_PER_RANGE} = 0")
    return write_to_staging(
        fences.selectExpr(f"position DIV {SAMPLES_PER_RANGE} AS number", "path"),
        "fences",
    )


def _narrowed(
    partials: DataFrame,
    fences: DataFrame,
    stride: int,
    next_stride: int,
    shard_bytes: int,
) -> DataFrame:
    """Repartition partial transducers into narrower ranges.

    The partials of each block of ``stride`` ranges are hashed into ``stride`` buckets, unioned per bucket, and split
    into blocks of ``next_stride`` ranges.
    """
    inner_fences = fences.filter(
        f"number % {next_stride} = 0 AND number % {stride} > 0"
    )
    inner_fences = inner_fences.groupBy(
        F.expr(f"number - number % {stride} AS range")
    ).agg(F.expr("sort_array(collect_list(struct(number, path))) AS fences"))
    inner_fences = inner_fences.selectExpr(
        "*", f"explode(sequence(0L, {stride - 1})) AS source"
    )

    def merge_and_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start_range, source = (part.as_py() for part in key)
        first_batch = next(batches)
        group_fences = [
            (fence["number"], fence["path"])
            for fence in first_batch["fences"][0].as_py() or []
        ]
        for chunk in chunk_by_size(
            _deserialize_paths(chain([first_batch], batches)),
            len,
            shard_bytes * PATHS_PER_BYTE,
        ):
            yield _split_by_range(union(chunk), start_range, group_fences, source)

    bucketed = partials.withColumn(
        "source", F.pmod(F.xxhash64("source", "range"), F.lit(stride))
    )
    grouped = bucketed.join(inner_fences, ["range", "source"], "left").groupBy(
        "range", "source"
    )
    return write_to_staging(
        grouped.applyInArrow(merge_and_split, _PARTIAL_TRANSDUCER_SCHEMA), "united"
    )


def _deserialize_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[Paths]:
    return (
        Transducer.from_bytes(data.as_py()).paths()
        for batch in batches
        for data in batch["transducer"]
    )


def _build_partial_transducers(
    max_words: int,
    shard_bytes: int,
    fences: list[tuple[int, list[str]]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in chunk_by_size(
        split_batches_by_size(batches, max(shard_bytes // 8, 1)),
        lambda batch: batch.nbytes,
        shard_bytes,
    ):
        roots, texts, partition_ids = pa.concat_batches(shard).columns
        yield _split_by_range(
            _extract_ngram_windows(roots, texts, max_words).summed().prefixes(),
            0,
            fences,
            partition_ids[0].as_py(),
        )


def _extract_ngram_windows(roots: pa.Array, texts: pa.Array, max_words: int) -> Paths:
    """Return the longest n-gram starting at each word. Shorter n-grams are its prefixes."""
    data, text_offsets = concat_text_bytes(texts)
    words = TokenizedTexts.of_runs(
        _LOWERCASE_TABLE[data], text_offsets, _IS_WORD_BYTE[data]
    )
    symbols, (root_ids, word_ids) = encode_symbols(roots, words.strings())
    text_indices = words.owners()
    labels = np.zeros((max_words + 1, len(word_ids)), np.int32)
    phrase_ids = (
        np.searchsorted(np.flatnonzero(_IS_PHRASE_DELIMITER[data]), words.starts)
        + text_indices
    )
    labels[:2] = root_ids[text_indices], word_ids
    for shift in range(1, max_words):
        labels[shift + 1, :-shift] = word_ids[shift:] * (
            phrase_ids[shift:] == phrase_ids[:-shift]
        )
    return Paths(symbols, labels, np.ones(len(word_ids), np.int64))


def _split_by_range(
    paths: Paths, start_range: int, fences: list[tuple[int, list[str]]], source: int
) -> pa.RecordBatch:
    """Split sorted ``paths`` at ``fences`` and build one transducer per non-empty range, from ``start_range`` on."""
    range_ids = [start_range, *(range_id for range_id, _ in fences)]
    bounds = [0, *(paths.count_below(path) for _, path in fences), len(paths)]
    rows = [
        {
            "range": range_id,
            "source": source,
            "transducer": Transducer.build(paths[low:high]).to_bytes(),
        }
        for range_id, (low, high) in zip(range_ids, pairwise(bounds))
        if low < high
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"range": "int64", "source": "int64", "transducer": "binary"})
    )


def _decode_paths(paths: Paths) -> pa.ListArray:
    present = paths.labels.T > 0
    return pa.ListArray.from_arrays(
        counts_to_offsets(present.sum(axis=1)),
        paths.symbols.take(paths.labels.T[present]),
    )


def _total(partials: pa.Table, min_count: int) -> pa.Table:
    paths = union(list(_deserialize_paths(partials.to_batches())))
    paths = paths[paths.weights >= min_count]
    serialized = [Transducer.build(paths).to_bytes()] if len(paths) else []
    return pa.table(
        {
            "first": _decode_paths(paths[:1]),
            "transducer": pa.array(serialized, pa.binary()),
        }
    )


def _decode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"path": _decode_paths(paths), "count": paths.weights})
        for paths in _deserialize_paths(batches)
    )


def _lookup_counts(queries: pa.Table, transducers: pa.Table, depth: int) -> pa.Table:
    counts = np.zeros(len(queries), np.int64)
    if len(transducers):
        query_paths = Paths.of_lists(queries["path"].combine_chunks(), depth)
        _, unique_indices, inverse = np.unique(
            query_paths.sort_keys(), return_index=True, return_inverse=True
        )
        count_transducer = Transducer.from_bytes(transducers["transducer"][0].as_py())
        counts = Transducer.build(query_paths[unique_indices]).compose(
            count_transducer
        )[inverse]
    return queries.append_column("count", pa.array(counts))
