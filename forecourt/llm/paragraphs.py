"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Paragraphs (lines) whose signatures collide in a band are compared by exact Jaccard similarity, and matches are
clustered into connected components. A duplicate passage may also be embedded in a paragraph or span several short
ones. To catch these, each sliding window contributes its minimum-hash excerpt (winnowing), and identical excerpts
also form clusters. Each cluster is kept in the document with the smallest id and removed from all others, along
with any surrounding words that match in both. Consecutive short lines count as one paragraph.

Words are runs of non-whitespace with ASCII letters lowercased. Shingles and passages are compared by 64-bit hashes.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.fringes import get_boundary_contexts, extended_spans_column
from forecourt.llm.linking import colliding, find_bucket_components, union_groups
from forecourt.llm.spans import bind_variables, reach, replace_spans
from forecourt.llm.tables import (
    join_salted,
    eager_shuffle_cleanup,
    row_key,
    write_to_staging,
    sanitize_text,
)
from forecourt.llm.words import (
    TokenizedTexts,
    mix,
    counts_to_offsets,
    ranges,
    hash_ngrams,
    split_batches_by_size,
)
from forecourt.validation import InvalidArgument
from forecourt.workspace import materialize_and_clean_up

SHINGLES_PER_BATCH = 4096
_MAX_ID = 2**63 - 1
_PASSAGE_SCHEMA = "doc_id long, row long, start int, end int, node long, bands array<long>, paragraph string"


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective LSH (bands, rows) that achieves ``recall`` for pairs at ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        bands = (
            math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            if similarity < 1
            else 1
        )
        if bands * rows <= max_hashes:
            return bands, rows
    raise InvalidArgument(
        f"{max_hashes} hashes cannot reach recall {recall} at similarity {similarity}"
    )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each window of ``width``, taking the first on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different ``sets`` as a product of incidence matrices."""
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    set_indices = set_indices[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    intersections = np.zeros((len(sets), len(sets)))
    num_columns = int((counts > 1).sum())
    for start in range(0, num_columns, SHINGLES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(SHINGLES_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


@dataclass(frozen=True)
class PassageRules:
    """Rules for matching paragraphs of at least ``similarity`` and all exact duplicates of ``sure_words`` words.

    A line, a run of shorter lines or a whole text counts as a paragraph if it has at least ``min_paragraph_words``
    words. This can be lowered to a single shingle to also remove greetings and license lines. Within a paragraph,
    spans shorter than ``min_words`` are never removed. Paragraphs exactly at the ``similarity`` threshold are
    detected with probability ``recall``, and more similar ones with higher probability.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    max_hashes: int = 48
    min_words: int = 32
    sure_words: int = 50
    chunk_rows: int = 512
    min_paragraph_words: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words <= self.sure_words:
            raise InvalidArgument(
                "shingle_words, min_words and sure_words must be positive and in this order"
            )
        if self.min_paragraph_words < self.shingle_words:
            raise InvalidArgument("a paragraph must have room for a shingle")

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = TokenizedTexts.between_spaces(pc.ascii_lower(batch["text"]))
            hashes = words.hashes()
            text_indices = words.owners()
            for starts, lengths, nodes, *extra_cols in (
                self._paragraphs(words, hashes),
                self._excerpts(words, hashes),
            ):
                row_indices = text_indices[starts]
                bounds = (words.starts[starts], words.ends[starts + lengths - 1])
                bounds = (
                    words.code_points(byte_offsets, row_indices).astype(np.int32)
                    for byte_offsets in bounds
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(row_indices),
                        batch["row"].take(row_indices),
                        *bounds,
                        nodes.view(np.int64),
                        *extra_cols,
                    ],
                    ["doc_id", "row", "start", "end", "node", "bands", "paragraph"],
                )

    def _paragraphs(self, words: TokenizedTexts, hashes: np.ndarray) -> tuple:
        """Return the first word index, word count, hash, band keys and text of each sufficiently long paragraph."""
        breaks = np.union1d(
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
            words.firsts,
        )
        is_long = np.diff(breaks) >= self.min_paragraph_words
        # Keep only the breaks around long lines and between texts, which merges consecutive short lines.
        breaks = np.unique(
            np.concatenate([breaks[:-1][is_long], breaks[1:][is_long], words.firsts])
        )
        is_long = np.diff(breaks) >= self.min_paragraph_words
        starts = breaks[:-1][is_long]
        lengths = np.diff(breaks)[is_long]
        num_shingles = lengths - self.shingle_words + 1
        shingles = hash_ngrams(hashes, self.shingle_words)[ranges(starts, num_shingles)]
        offsets = counts_to_offsets(num_shingles)[:-1]
        nodes = np.add.reduceat(
            mix(
                shingles
                + ranges(np.zeros_like(num_shingles), num_shingles).view(np.uint64)
            ),
            offsets,
        )

        bands, rows = tune_bands(self.similarity, self.recall, self.max_hashes)
        multipliers = (
            mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        shingles32 = (shingles >> 32).astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles32 * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        band_keys = mix(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
        for row in minhashes.reshape(rows, bands, len(starts)):
            band_keys = mix(band_keys + row)
        band_keys = pa.FixedSizeListArray.from_arrays(
            band_keys.T.ravel().view(np.int64), bands
        ).cast(pa.list_(pa.int64()))
        return (
            starts,
            lengths,
            nodes,
            band_keys,
            words.slices(words.starts[starts], words.ends[starts + lengths - 1]),
        )

    def _excerpts(self, words: TokenizedTexts, hashes: np.ndarray) -> tuple:
        """Return the same fields as ``_paragraphs`` for sliding-window excerpts, with null band keys and text."""
        ngram_hashes = hash_ngrams(hashes, self.min_words)
        window_starts = ranges(
            words.firsts[:-1], np.maximum(words.counts() - self.sure_words + 1, 0)
        )
        starts = _sliding_window_argmin(
            ngram_hashes, self.sure_words - self.min_words + 1
        )[window_starts]
        starts = starts[np.diff(starts, prepend=-1) > 0]
        null_cols = (
            pa.nulls(len(starts), dtype)
            for dtype in (pa.list_(pa.int64()), pa.string())
        )
        return starts, self.min_words, ngram_hashes[starts], *null_cols

    def group_by_jaccard(self, batch: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts.between_spaces(batch["paragraph"])
        shingles = hash_ngrams(words.hashes(), self.shingle_words)
        shingle_sets = [
            np.unique_counts(shingles[start : end - self.shingle_words + 1]).values
            for start, end in zip(words.firsts, words.firsts[1:])
        ]
        _, tile_starts = np.unique(batch["tile"].to_numpy(), return_index=True)
        roots = np.arange(len(batch))
        for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)]):
            intersections = _pairwise_intersection_sizes(shingle_sets[start:end])
            sizes = np.array(list(map(len, shingle_sets[start:end])))
            is_similar = (
                intersections / (sizes + sizes[:, None] - intersections)
                >= self.similarity
            )
            roots[start:end] = start + union_groups(
                np.arange(end - start), *np.nonzero(is_similar)
            )
        return roots


def deduplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate passages removed from ``text`` and listed in ``removed``.

    ``removed`` holds disjoint spans of the original text. ``shares_passage`` is true for any row with a shared
    passage, including the copy that was kept. ``found_by`` is ``bands`` if a whole paragraph was removed,
    ``excerpts`` if all removals came from the sliding windows, and null if nothing was removed.

    Null and short texts are unchanged. Rows with the same id count as one document, and duplicates within a document
    are kept. Null ids sort last. Texts are never truncated. Empty input yields no rows.
    """
    spark = docs.sparkSession

    def compute_boundary_contexts() -> DataFrame:
        spans = materialize_and_clean_up(
            spark,
            lambda: _compute_removal_spans(find_shared_passages(docs, rules)),
            "cuts",
        )
        return get_boundary_contexts(docs, spans, rules.sure_words - rules.min_words)

    key_col, contexts_col, banded_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("key", "ends", "banded")
    )
    with eager_shuffle_cleanup(spark):
        contexts = materialize_and_clean_up(
            spark, compute_boundary_contexts, "ends"
        ).toDF(key_col, contexts_col, banded_col)
    return (
        docs.drop("removed")
        .withColumn(key_col, row_key())
        .join(contexts.hint("shuffle_hash"), key_col, "left")
        .withColumn("removed", extended_spans_column(F.col(contexts_col)))
        .withColumn("shares_passage", F.col(contexts_col).isNotNull())
        .withColumn(
            "found_by",
            F.when(F.col(banded_col), "bands").when(
                F.size(contexts_col) > 0, "excerpts"
            ),
        )
        .withColumn(
            "text", F.expr(replace_spans("make_valid_utf8(text)", "removed", "''"))
        )
        .drop(key_col, contexts_col, banded_col)
    )


def _compute_removal_spans(passages: DataFrame) -> DataFrame:
    """Per ``row`` and ``source``, collect kept passages in ``stay`` and merge the rest into ``removed`` spans."""
    removed_spans = F.expr(
        "sort_array(collect_set(IF(kept, NULL, struct(start, end, cluster))))"
    ).alias("cuts")
    kept_spans = F.expr(
        "collect_set(IF(kept, struct(start, end, cluster), NULL))"
    ).alias("stay")
    overlapping = (
        "slice(cuts, first + 1, coalesce(get(openers, n + 1), size(cuts)) - first)"
    )
    span = bind_variables(
        "named_struct('start', cuts[first].start, 'end', last.end, "
        "'opener', cuts[first].cluster, 'closer', last.cluster)",
        last=f"array_max(transform({overlapping}, cut -> named_struct('end', cut.end, 'cluster', cut.cluster)))",
    )
    merged = bind_variables(
        f"transform(openers, (first, n) -> {span})",
        reached=reach("cuts"),
        openers="filter(transform(cuts, (cut, n) -> n), n -> n = 0 OR cuts[n].start > reached[n])",
    )
    grouped = passages.groupBy("row", "source").agg(
        removed_spans, kept_spans, F.expr("bool_or(banded AND NOT kept) AS banded")
    )
    return grouped.selectExpr("row", f"{merged} AS removed", "stay", "banded")


def find_shared_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each occurrence of a shared passage with its ``doc_id``, ``row``, ``start``, ``end`` and ``cluster``.

    ``source`` is the id of the document in which the cluster is ``kept``. ``banded`` is true for paragraphs and
    false for excerpts.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc_id")
    passages = docs.select(doc_id, row_key().alias("row"), sanitize_text()).mapInArrow(
        rules.passages, _PASSAGE_SCHEMA
    )
    passages = write_to_staging(
        passages.withColumn("banded", F.isnotnull("bands")), "passages"
    )
    edges = _cluster_similar_paragraphs(passages.filter("bands IS NOT NULL"), rules)

    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.count("*").alias("demand"),
    ]
    node_stats = (
        passages.selectExpr("node", "doc_id AS first", "doc_id AS last")
        .groupBy("node")
        .agg(*agg_exprs)
    )
    edges = edges.union(edges.select("root", "root").distinct()).hint("shuffle_hash")
    labeled = node_stats.join(edges, "node", "left").filter(
        "first < last OR root IS NOT NULL"
    )
    labeled = write_to_staging(
        labeled.withColumn("root", F.coalesce("root", "node")), "shared"
    )

    shared_clusters = labeled.groupBy("root").agg(*agg_exprs).filter("first < last")
    members = join_salted(
        labeled.selectExpr("node", "root", "demand AS copies"),
        shared_clusters,
        "root",
        "node",
    )
    members = write_to_staging(
        members.selectExpr("node", "root", "first", "copies AS demand"), "clusters"
    )
    occurrences = join_salted(
        passages.drop("bands", "paragraph"), members, "node", "row"
    )
    return occurrences.selectExpr(
        *(f"nullif(doc_id, {_MAX_ID}) AS doc_id", "row", "start", "end"),
        *("root AS cluster", "first AS source", "doc_id = first AS kept", "banded"),
    )


def _cluster_similar_paragraphs(
    paragraphs: DataFrame, rules: PassageRules
) -> DataFrame:
    """Cluster paragraphs into connected components, dropping exact duplicates and comparing only LSH candidates."""
    bands, _ = tune_bands(rules.similarity, rules.recall, rules.max_hashes)
    band_keys = F.array(*(F.min(F.col("bands")[band]) for band in range(bands)))
    signatures = write_to_staging(
        paragraphs.groupBy("node").agg(band_keys.alias("bands")), "signatures"
    )
    candidates = colliding(signatures.selectExpr("explode(bands) AS bucket", "node"))
    # The join reuses the partitioning from dropDuplicates, so the texts are shuffled only once.
    texts = paragraphs.select("node", "paragraph").dropDuplicates(["node"])
    texts = write_to_staging(
        texts.join(candidates.select("node").distinct(), "node"), "paragraphs"
    )
    return find_bucket_components(
        candidates, rules.group_by_jaccard, rules.chunk_rows, texts
    )
