"""Exact top-k inner product search, using score-at-a-time traversal of impact-ordered postings (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards of bounded size, so each vector is shuffled once. Each shard builds its index
once and then processes the queries as a stream of packed blocks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.tables import write_to_staging
from forecourt.llm.words import counts_to_offsets, ranges
from forecourt.workspace import cpu_bound_task_count

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 4096
IMPACT_LEVELS = 32
# Maximum early-termination checks per query. A check passes when at most RESCORE_FRACTION of the rows need rescoring.
MAX_VERIFICATION_ATTEMPTS = 8
RESCORE_FRACTION = 1 / 8

# Brute-force reference query for the embedding search, in DuckDB SQL.
NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        CAST(list_inner_product(query.vector, other.vector) AS BIGINT) AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


class ImpactIndex:
    """Inverted index of integer ``vectors``, with postings segmented by dimension, sign and quantised magnitude."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        self.step = max(math.ceil(np.abs(values).max(initial=0) / IMPACT_LEVELS), 1)
        # Level n covers magnitudes in the range ((n - 1) * step, n * step].
        levels = np.sign(values) * -(-np.abs(values) // self.step)
        keys = dimensions * (2 * IMPACT_LEVELS + 1) + levels
        order = np.argsort(keys, kind="stable")
        _, self.starts, self.sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self.postings = rows[order]
        self.dimension, self.level = (
            dimensions[order[self.starts]],
            levels[order[self.starts]],
        )

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices, guaranteed to include every row in the top ``k``, including ties."""
        num_rows = len(self.vectors)
        candidates = np.arange(num_rows)
        if num_rows <= k:
            return candidates
        weights = query[self.dimension].astype(float)
        order = np.argsort(-np.abs(weights * self.level))[: np.count_nonzero(weights)]
        impacts = weights * (self.level - np.sign(self.level) / 2) * self.step
        offsets = counts_to_offsets(self.sizes[order])
        checkpoints = np.searchsorted(
            offsets, np.linspace(0, offsets[-1], MAX_VERIFICATION_ATTEMPTS + 1)
        )

        scores = np.zeros(num_rows)
        for start, end in zip(checkpoints, checkpoints[1:]):
            segments = order[start:end]
            remaining = order[end:]
            sizes = self.sizes[segments]
            postings = self.postings[ranges(self.starts[segments], sizes)]
            scores += np.bincount(
                postings, np.repeat(impacts[segments], sizes), num_rows
            )

            # Per dimension, a row's value is either known to within half a step or bounded by the largest unread level.
            max_error = np.full(len(query), 0.5)
            np.maximum.at(
                max_error,
                self.dimension[remaining],
                np.abs(self.level[remaining]).astype(float),
            )
            error_bound = np.abs(query) @ max_error * self.step * (1 + 1e-9)
            threshold = (self.vectors[np.argpartition(scores, -k)[-k:]] @ query).min()
            candidates = np.flatnonzero(scores + error_bound >= threshold)
            if len(candidates) <= max(k, RESCORE_FRACTION * num_rows):
                break
        return candidates


def _to_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_block(
    k: int, ids: np.ndarray, index: ImpactIndex, block: pa.StructArray
) -> pa.RecordBatch:
    width, results = index.vectors.shape[1], []
    queries = _to_matrix(block.field("vector"), width)[:, :width]
    if (
        np.abs(queries.astype(float)) @ np.abs(index.vectors.astype(float)).max(axis=0)
    ).max() >= 2.0**62:
        raise OverflowError(
            "an inner product may not fit 64 bits; quantise the vectors with a smaller scale"
        )
    for query_id, query in zip(block.field("vec_id").to_numpy(), queries):
        candidates = index.possible_members(query, k + 1)
        candidates = candidates[ids[candidates] != query_id]
        scores = index.vectors[candidates] @ query
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            np.column_stack(
                [np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]]
            )
        )
    return pa.record_batch(
        list(np.concatenate(results).T), ["query_id", "vec_id", "score"]
    )


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard. The first row of a ``part`` holds the shard's vectors, if any; the rest are query blocks."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, group in groupby(rows, lambda row: row[0].as_py()):
        _, shard, is_query = next(group)
        if not is_query.as_py():
            ids, index = shard.values.field("vec_id").to_numpy(), ImpactIndex(
                _to_matrix(shard.values.field("vector"))
            )
            yield from (
                _search_block(k, ids, index, block.values) for _, block, _ in group
            )


def _stage_valid_vectors(vectors: DataFrame, label: str) -> DataFrame:
    vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return write_to_staging(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), label
    )


def _pack_vectors(vectors: DataFrame, target_rows: int) -> tuple[DataFrame, int]:
    """Hash vectors into buckets of about ``target_rows``. Return the ``members`` per ``part`` and the bucket count."""
    num_buckets = max(math.ceil(vectors.count() / target_rows), 1)
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias("part")
    return (
        vectors.groupBy(bucket).agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("members")
        ),
        num_buckets,
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches by inner product.

    Both inputs need a ``vec_id`` and an integer ``vector``; the search fails if a score could overflow 64 bits. A query
    never matches its own id, and ties are broken by the smaller id. Rows with a null id, vector or component are
    dropped, duplicate ids are deduplicated by keeping the minimum vector, and short vectors are zero-padded. If either
    input is empty, the result is empty.
    """
    shards, num_shards = _pack_vectors(
        _stage_valid_vectors(vectors, "vectors"), shard_rows
    )
    blocks, _ = _pack_vectors(_stage_valid_vectors(queries, "queries"), block_queries)
    # Repartition the query blocks first, because each one is then written once per shard.
    shard_queries = blocks.repartition(
        cpu_bound_task_count(blocks.sparkSession), "part"
    )
    shard_queries = shard_queries.selectExpr(
        f"explode(sequence(0, {num_shards - 1})) AS part", "members", "true AS asks"
    )
    colocated = (
        shards.selectExpr("*", "false AS asks")
        .union(shard_queries)
        .repartitionById(num_shards, "part")
    )
    colocated = colocated.sortWithinPartitions("part", "asks")
    matches = colocated.mapInArrow(
        partial(_search_shards, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
