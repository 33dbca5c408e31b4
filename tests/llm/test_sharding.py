"""Test that shards are balanced, contain every document and rebalance with little data movement."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from forecourt.llm import jobs
from forecourt.llm.sharding import ShardMap, balance, rebalance_slots, record_size
from forecourt.validation import InvalidArgument
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, text
from tests.support import to_pandas_df, load, collect_sorted_tuples


def test_job_assigns_all_documents_to_balanced_shards(spark, samples):
    docs = load(samples, "documents").sort_values("doc_id")
    manifest = to_pandas_df(jobs.shard_documents(spark, samples), "doc_id")
    assert manifest.doc_id.tolist() == docs.doc_id.tolist()
    assert manifest["size"].tolist() == [
        len(content.encode()) + 1 for content in docs.text
    ]
    assert manifest.text_crc32.tolist() == [
        zlib.crc32(content.encode()) for content in docs.text
    ]
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    )
    assert manifest.groupby("text_crc32").shard.nunique().max() == 1


@pytest.mark.parametrize(
    "shards, most_moved", [(8, 0), (9, 1.05 / 9), (7, 1.05 / 8), (64, 0.9)]
)
def test_rebalancing_limits_data_movement(shards, most_moved):
    slot_sizes = np.array(random.Random(1).choices(range(1000), k=4096))
    before = rebalance_slots([-1] * 4096, slot_sizes.tolist(), 8)
    after = np.array(rebalance_slots(before, slot_sizes.tolist(), shards))
    shard_sizes = np.bincount(after, slot_sizes)
    assert len(shard_sizes) == shards and shard_sizes.max() < 1.02 * shard_sizes.min()
    assert slot_sizes[after != before].sum() <= most_moved * slot_sizes.sum()


def test_shard_map_handles_versioning_edge_cases_and_skewed_duplicates(
    spark, documents, tmp_path
):
    rows = [
        *((n, text(n, 40)) for n in range(2000)),
        *((n, text(0, 40)) for n in range(2000, 3000)),
    ]
    rows += [row for row in EDGE_CASE_DOCUMENTS if row[0] != 9006]
    docs = documents(*rows)
    maps_path = str(tmp_path / "maps")
    map_v1 = balance(docs, maps_path, 8)
    map_v2 = balance(docs, maps_path, 20)
    assert (ShardMap.load(spark, maps_path, 1), ShardMap.load(spark, maps_path)) == (
        map_v1,
        map_v2,
    )
    assert map_v2.version == 2 and len(map_v2.spread_texts) == 1

    written_df = map_v2.write(docs, str(tmp_path / "shards"))
    assert Counter(
        collect_sorted_tuples(written_df.select("doc_id", "text"))
    ) == Counter(rows)
    shard_sizes = (
        to_pandas_df(written_df.select("shard", record_size().alias("bytes")))
        .groupby("shard")
        .bytes.sum()
    )
    assert len(shard_sizes) == 20 and shard_sizes.max() < 1.03 * shard_sizes.min()


def test_oversized_document_gets_dedicated_shard(documents, tmp_path):
    docs = documents(*EDGE_CASE_DOCUMENTS)
    assignments = collect_sorted_tuples(
        balance(docs, str(tmp_path), 2).assign(docs).select("shard", "doc_id")
    )
    assert [doc_id for shard, doc_id in assignments if shard == 0] == [9006]


def test_handles_empty_table_and_rejects_invalid_shard_count(documents, tmp_path):
    shard_map = balance(documents(), str(tmp_path / "maps"), 8)
    assert set(Counter(shard_map.shard_of).values()) == {512}
    assert shard_map.write(documents(), str(tmp_path / "shards")).count() == 0
    with pytest.raises(InvalidArgument):
        balance(documents(), str(tmp_path / "maps"), 5000)


def test_shard_map_matches_reference_hashing_and_greedy_assignment(documents, tmp_path):
    rows = [(n, text(n % 900, 1 + n % 900 % 70)) for n in range(1_000)]
    slots = [xxhash.xxh64_intdigest(content.encode(), 42) % 512 for _, content in rows]
    slot_sizes = np.bincount(
        slots, [len(content.encode()) + 1 for _, content in rows], 512
    )
    shard_sizes = np.zeros(5)
    expected = np.arange(512) % 5
    for slot in np.argsort(-slot_sizes, kind="stable")[: np.count_nonzero(slot_sizes)]:
        expected[slot] = shard_sizes.argmin()
        shard_sizes[expected[slot]] += slot_sizes[slot]
    shard_map = balance(documents(*rows), str(tmp_path), 5, slots=512)
    assert shard_map.shard_of == expected.tolist()
    assigned_df = shard_map.assign(documents(*rows)).select(
        "doc_id", "virtual_slot", "shard", "group_parts"
    )
    assert collect_sorted_tuples(assigned_df) == [
        (n, slot, expected[slot], 1) for n, slot in enumerate(slots)
    ]


def test_skewed_group_split_is_minimal_reported_and_optional(documents, tmp_path):
    docs = documents(*((n, f"{max(n, 139):060}") for n in range(1_000)))
    for split_groups, expected_parts in ((True, 2), (False, 1)):
        assignments = to_pandas_df(
            balance(docs, str(tmp_path), 8, part_groups=split_groups).assign(docs),
            "doc_id",
        )
        assert (
            assignments.shard[:140].nunique() == expected_parts
            and assignments.group_parts.tolist() == [expected_parts] * 140 + [1] * 860
        )
        assert assignments.shard.value_counts().max() == (125 if split_groups else 140)
