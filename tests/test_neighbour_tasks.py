"""Memory usage of a single nearest-neighbour search task."""

import weakref

import numpy as np
import pyarrow as pa

from forecourt.operators import neighbours
from forecourt.operators.batches import to_list_array
from forecourt.operators.boxes import DonorIndex
from tests import brute_force
from tests.support import counting_calls


def test_task_streams_queries_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_HELD", 900)
    monkeypatch.setattr(neighbours, "PAIRS_AT_ONCE", 400)
    donor_points, points = np.random.default_rng(3).normal(size=(2, 1_000, 3))
    points[:, 2], ids, consumed = np.nan, np.arange(1_000), []
    queries = {
        "_hash_0": ids,
        "point": to_list_array(points),
        "asks": [[{"target": 2, "radius": np.inf}]] * 1_000,
    }
    queries |= dict.fromkeys(["_hash_1", "_demand", "cell", "copy", "block"], 0 * ids)
    packs = [
        neighbours._pack_points(pack_ids, donor_points[pack_ids])
        for pack_ids in np.split(ids, 2)
    ]
    tables = [pa.table({"block": [0, 0], "pack": packs}), pa.table(queries)]
    batches = pa.concat_tables(tables, promote_options="default").to_batches(100)

    with counting_calls(DonorIndex, "nearest") as search_calls:
        results = neighbours._PartitionSearch(3, 2, 5, 1.0).search_blocks(
            consumed.append(batch) or batch for batch in batches
        )
        first = next(results)
        assert len(consumed) == 4
        actual = pa.concat_tables([first, *results]).sort_by("_hash_0")
    assert max(len(query_points) for _, query_points, *_ in search_calls) <= 100
    for point, matches in zip(points, actual["finds"].to_pylist(), strict=True):
        expected = brute_force.nearest(
            brute_force.distances(point[:2], donor_points[:, :2]), ids >= 0
        )
        assert [match["donor_id"] for match in matches] == expected.tolist()


def test_task_releases_each_donor_block_before_unpacking_the_next(monkeypatch):
    def tracking_unpack(*args):
        assert not any(ref() is not None for ref in block_refs)
        ids, points = original_unpack(*args)
        block_refs.append(weakref.ref(points))
        return ids, points

    block_refs = []
    original_unpack = neighbours._unpacked
    tables = []
    monkeypatch.setattr(neighbours, "_unpacked", tracking_unpack)
    query = {"point": [[0.0, np.nan]], "asks": [[{"target": 1, "radius": np.inf}]]}
    query |= dict.fromkeys(["_hash_0", "_hash_1", "_demand", "cell", "copy"], [0])
    for block in range(2):
        pack = neighbours._pack_points(np.arange(3), np.ones((3, 2)))
        tables += [
            pa.table({"block": [block], "pack": [pack]}),
            pa.table({**query, "block": [block]}),
        ]
    batches = pa.concat_tables(tables, promote_options="default").to_batches()
    assert (
        len(
            list(neighbours._PartitionSearch(2, 1, 5, 1.0).search_blocks(iter(batches)))
        )
        == len(block_refs)
        == 2
    )
