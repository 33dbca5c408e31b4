"""Near-duplicate detection with SimHash and pivot-based candidate pruning.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
Hamming distance. Candidate pairs are pruned on that bound, and the rest are verified exactly. To avoid comparing the
whole corpus in one distance table, fingerprints are bucketed into cells that match on a subset of bit blocks.
Fingerprints within the maximum distance cannot differ in every block, so they always share a cell.
"""

import itertools
import math
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.linking import colliding, find_bucket_components, union_groups
from forecourt.llm.tables import join_salted, row_key, write_to_staging, sanitize_text
from forecourt.llm.words import (
    TokenizedTexts,
    iter_text_slices,
    mix,
    counts_to_offsets,
    ranges,
)
from forecourt.workspace import materialize_and_clean_up

HASH_SEED = 42
PIVOTS = mix(np.arange(1, 33, dtype=np.uint64))
CHUNK_ROWS = 512
# Target maximum rows per cell, assuming uniformly distributed fingerprints. Determines how fine the cells are.
EVEN_CELL_ROWS = 64

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = ranges(words.firsts[:-1], shingle_counts)

    # Append one space to each word so that every shingle is a contiguous slice of the buffer.
    buffer = pc.binary_join_element_wise(words.strings(), "", " ").buffers()[2]
    buffer, offsets = buffer.to_pybytes() if buffer else b"", counts_to_offsets(
        words.ends - words.starts + 1
    )
    starts = offsets[first_words]
    ends = (
        offsets[first_words + np.minimum(word_counts, shingle_words)[text_indices]] - 1
    )
    digest = xxhash.xxh64_digest
    digests = b"".join(
        [
            digest(buffer[start:end], HASH_SEED)
            for start, end in zip(starts.data, ends.data)
        ]
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in np.frombuffer(digests, np.uint8).reshape(-1, 8).T[::-1]
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and one with no words gets 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in iter_text_slices(texts)
                ]
            )
        )

    return F.arrow_udf(fingerprint_batch, "long")(sanitize_text())


def _build_cell_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one mask."""
    required_bits = math.log2(max(num_fingerprints / EVEN_CELL_ROWS, 1))
    blocks_per_mask = next(
        (n for n in range(1, 5) if 64 * n / (n + max_distance) >= required_bits), 5
    )
    num_blocks = blocks_per_mask + max_distance
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        int(np.uint64(sum(subset)).view(np.int64))
        for subset in itertools.combinations(block_masks, blocks_per_mask)
    ]


def _group_by_pivots(max_distance: int, batch: pa.RecordBatch) -> np.ndarray:
    """Union near-duplicates in each tile, sorting by first-pivot distance and scanning the pair matrix by diagonal."""
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["node"].to_numpy().view(np.uint64)
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)
    order = np.lexsort((pivot_distances[:, 0], tiles))
    sort_keys = (
        np.unique(tiles, return_inverse=True)[1] * 256 + pivot_distances[order, 0]
    )
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

    roots = np.arange(len(batch))
    positions = np.arange(len(batch))
    for offset in itertools.count(1):
        positions = positions[positions + offset < window_ends[positions]]
        if not len(positions):
            return roots
        left = order[positions]
        right = order[positions + offset]
        is_unmerged = roots[left] != roots[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
        is_candidate = (
            np.abs(pivot_distances.take(left, 0) - pivot_distances.take(right, 0)).max(
                axis=1
            )
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = union_groups(roots, left[is_match], right[is_match])


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``root`` and ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    These are the minimum fingerprint and id in the row's connected component, whose edges span at most ``max_distance`` bits.
    """
    nodes_df = fingerprints_df.groupBy(F.col("fingerprint").alias("node"))
    nodes_df = write_to_staging(
        nodes_df.agg(F.min("doc_id").alias("first"), F.count("*").alias("demand")),
        "distinct",
    )
    masks = _build_cell_masks(nodes_df.count(), max_distance)
    cell_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(F.lit(mask)))
            for mask in masks
        )
    )
    candidates_df = colliding(
        nodes_df.select(F.explode(cell_keys).alias("bucket"), "node")
    )
    components_df = find_bucket_components(
        candidates_df, partial(_group_by_pivots, max_distance), chunk_rows
    )

    roots_df = write_to_staging(
        nodes_df.join(components_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        "roots",
    )
    component_ids_df = roots_df.groupBy("root").agg(
        F.min("first").alias("component_id"), F.count("*").alias("demand")
    )
    lookup_df = join_salted(
        roots_df.withColumnRenamed("demand", "copies"), component_ids_df, "root", "node"
    )
    lookup_df = lookup_df.selectExpr(
        "node AS fingerprint", "root", "component_id", "copies AS demand"
    )
    return join_salted(
        fingerprints_df,
        write_to_staging(lookup_df, "components"),
        "fingerprint",
        "doc_id",
    ).drop("demand")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for every row of ``docs``.

    Duplicate rows are preserved. Null and blank texts share fingerprint 0. ``component_id`` is null only if
    every id in the group is null.
    """
    fingerprints_df = write_to_staging(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    return group_fingerprints(fingerprints_df, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the lowest id, nulls last."""
    key_col = f"_key_{uuid.uuid4().hex}"

    def select_representatives() -> DataFrame:
        fingerprints_df = docs.select(
            "doc_id",
            row_key().alias(key_col),
            fingerprint(shingle_words).alias("fingerprint"),
        )
        grouped_df = group_fingerprints(
            write_to_staging(fingerprints_df, "fingerprints"), max_distance
        )
        min_id_df = (
            grouped_df.filter("doc_id <=> component_id")
            .groupBy("root", key_col)
            .count()
        )
        return min_id_df.groupBy("root").agg(
            F.min(key_col).alias(key_col), F.min_by("count", key_col).alias("copies")
        )

    representatives_df = materialize_and_clean_up(
        docs.sparkSession, select_representatives, "kept"
    )
    deduplicated_df = docs.withColumn(key_col, row_key()).join(
        representatives_df.select(key_col).hint("shuffle_hash"), key_col, "left_semi"
    )
    if not representatives_df.filter("copies > 1").isEmpty():
        deduplicated_df = deduplicated_df.dropDuplicates([key_col])
    return deduplicated_df.drop(key_col)
