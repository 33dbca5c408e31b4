"""Test impact-ordered search against brute-force scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.impact_search import (
    NEAREST_VECTORS_SQL,
    ImpactIndex,
    quantise,
    search_top_k,
)
from tests.support import assert_same_table, run_sql, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@settings(deadline=None)
@given(arrays(np.int64, (40, 5), elements=st.integers(-1000, 1000)), st.integers(1, 6))
def test_candidates_include_all_top_k_rows(vectors, k):
    scores = vectors @ vectors[0]
    candidates = ImpactIndex(vectors).possible_members(vectors[0], k)
    assert set(np.flatnonzero(scores >= np.sort(scores)[-k])) <= set(candidates)


def test_score_bounds_prune_most_rows():
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 64)).astype(np.int64)
    assert len(ImpactIndex(vectors).possible_members(vectors[0], 10)) <= 500


def test_job_matches_reference_sql(spark, samples):
    assert_same_table(
        jobs.search_embeddings(spark, samples).toArrow(),
        run_sql(samples, NEAREST_VECTORS_SQL),
    )


def test_sharded_search_handles_query_blocks_ties_and_edge_cases(table):
    matrix = np.random.default_rng(1).integers(-9, 10, (600, 6))
    matrix[100:300], matrix[20], matrix[40, 3:], matrix[60] = matrix[100], 0, 0, 0
    rows = dict(enumerate(matrix.tolist())) | {40: matrix[40, :3].tolist(), 60: []}
    rows = [
        *rows.items(),
        (0, rows[0]),
        (None, [99] * 6),
        (700, None),
        (720, [99, None]),
    ]
    vectors = table(VECTOR_SCHEMA, *rows).withColumns(
        {name: F.lit("extra") for name in ("shard", "score", "rank")}
    )
    expected = []
    for query_id in range(0, 600, 20):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:10], 1)
        ]
    assert (
        collect_sorted_tuples(
            search_top_k(
                vectors,
                vectors.filter("vec_id % 20 = 0"),
                10,
                shard_rows=150,
                block_queries=8,
            )
        )
        == expected
    )


def test_invalid_vectors_and_small_tables(table):
    floats_df = table(
        "x array<float>",
        *(
            [vector]
            for vector in ([0.5, -0.0001], [math.nan], [-math.inf], [None], None)
        )
    )
    assert [row[0] for row in floats_df.select(quantise(F.col("x"))).collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]
    vectors = table(VECTOR_SCHEMA, (1, [2]), (2, [-3]))
    assert collect_sorted_tuples(search_top_k(vectors, vectors)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        search_top_k(table(VECTOR_SCHEMA), vectors).count()
        == search_top_k(vectors, table(VECTOR_SCHEMA)).count()
        == 0
    )


def test_skips_empty_shards_and_raises_on_overflow(table):
    vectors = table(VECTOR_SCHEMA, *((n, [n]) for n in range(1, 7)))
    assert collect_sorted_tuples(
        search_top_k(vectors, vectors.filter("vec_id = 1"), 1, shard_rows=1)
    ) == [(1, 1, 6, 6)]
    overflow_df = table(VECTOR_SCHEMA, (1, [2**32, 1]), (2, [2**32, 1]))
    with pytest.raises(PythonException, match="may not fit 64 bits"):
        search_top_k(overflow_df, overflow_df).collect()
