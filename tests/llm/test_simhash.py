"""Test SimHash grouping and connected components against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest
import xxhash

from forecourt.llm import jobs
from forecourt.llm.linking import (
    build_chunk_tiles,
    colliding,
    components,
    build_cross_component_tiles,
)
from forecourt.llm.simhash import (
    _build_cell_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from forecourt.workspace import session_setting
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    connected_components,
    split_words,
    text,
)
from tests.support import load, collect_sorted_tuples


def plain_fingerprint(content: str | None) -> int:
    words = split_words(content)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_groups(rows: list[tuple]) -> Counter:
    fingerprints = {fingerprint for _, fingerprint in rows}
    near_pairs = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    ]
    roots = connected_components(fingerprints, near_pairs)
    ids_by_root = {}
    for doc_id, fingerprint in rows:
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    return Counter(
        (
            doc_id,
            fingerprint,
            min(ids_by_root[roots[fingerprint]] - {None}, default=None),
        )
        for doc_id, fingerprint in rows
    )


@pytest.fixture
def many_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_job_matches_all_pairs_reference(spark, samples):
    docs = load(samples, "documents")
    actual = collect_sorted_tuples(jobs.group_near_duplicates(spark, samples))
    expected = reference_groups(
        list(zip(docs.doc_id, map(plain_fingerprint, docs.text)))
    )
    assert actual == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
    assert len({component_id for *_, component_id in actual}) < len(
        {fingerprint for _, fingerprint, _ in actual}
    )


def test_edge_case_rows_match_reference(documents):
    rows = [*EDGE_CASE_DOCUMENTS, (1, text(1, 30_000)), (2, "one"), (3, "ONE\n")]
    actual = collect_sorted_tuples(find_near_duplicate_groups(documents(*rows)))
    expected = reference_groups(
        [(doc_id, plain_fingerprint(content)) for doc_id, content in rows]
    )
    assert (
        Counter(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        )
        == expected
    )


def test_splitting_skewed_cell_preserves_connectivity(table, many_partitions):
    rng = random.Random(4)
    base_fingerprint = rng.getrandbits(63)
    fingerprints = [
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        for _ in range(300)
    ]
    rows = list(enumerate(fingerprints + [rng.getrandbits(63)] * 1200))
    groups_df = group_fingerprints(
        table("doc_id long, fingerprint long", *rows), chunk_rows=16
    )
    assert Counter(
        collect_sorted_tuples(groups_df.select("doc_id", "fingerprint", "component_id"))
    ) == reference_groups(rows)


def test_tiles_are_bounded_and_cover_all_cross_component_pairs(table):
    roots = [node if node % 5 == 0 else 1 for node in range(100)]
    members_df = table(
        "bucket long, node long, root long",
        *((0, *member) for member in enumerate(roots)),
        (1, 100, 1),
    )
    tiles = {}
    for tile, node in collect_sorted_tuples(
        build_cross_component_tiles(members_df, 10)
    ):
        tiles.setdefault(tile, []).append(node)
    assert max(map(len, tiles.values())) < 35
    covered_pairs = {
        pair for nodes in tiles.values() for pair in itertools.combinations(nodes, 2)
    }
    assert covered_pairs >= {
        (a, b) for a, b in itertools.combinations(range(100), 2) if roots[a] != roots[b]
    }


def test_large_connected_bucket_requires_linear_work(spark):
    members_df = colliding(
        spark.range(5001).selectExpr("id DIV 5000 AS bucket", "id AS node")
    )
    assert build_chunk_tiles(members_df, 50).count() == 5000 + 99
    assert build_cross_component_tiles(
        members_df.selectExpr("bucket", "node", "leader AS root"), 50
    ).isEmpty()


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**10, 10**13])
def test_similar_fingerprints_share_a_cell_at_every_scale(fingerprints):
    rng = random.Random(1)
    masks = _build_cell_masks(fingerprints, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_components_handles_chains_and_hubs_exceeding_task_edge_limit(
    spark, table, many_partitions, monkeypatch
):
    monkeypatch.setattr("forecourt.llm.linking.EDGES_AT_ONCE", 50)
    nodes = random.Random(2).sample(range(-2000, 2000), 1500)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], node) for node in nodes[201:1400]),
    ]
    edges += [(nodes[1400], nodes[1401])] * 2
    expected = {
        (node, root)
        for node, root in connected_components(nodes, edges).items()
        if node != root
    }
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        assert collect_sorted_tuples(
            components(table("node long, root long", *edges))
        ) == sorted(expected)


def test_deduplication_keeps_one_row_per_group(documents):
    long_text = text(5, 3000)
    docs = documents(
        *EDGE_CASE_DOCUMENTS,
        (7, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (8, text(6, 50)),
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df)] == [
        None,
        -9007,
        3,
        8,
        9001,
        9004,
        9005,
        9005,
        9006,
    ]


def test_empty_table(documents):
    assert find_near_duplicate_groups(documents()).count() == 0
