"""Tests for the serialization of donors shuffled during the nearest-neighbour search."""

import numpy as np

from forecourt.operators import neighbours
from forecourt.operators.neighbours import DonorPool, NeighbourImputer
from tests.support import counting_calls


def test_pack_round_trip_is_lossless():
    ids = np.array([-(2**63), 2**63 - 1, -1])
    points = np.array([[np.nan, -0.0], [5e-324, 0.1], [1e308, 3.0]])
    actual = neighbours._unpacked(
        [
            neighbours._pack_points(ids[indices], points[indices])
            for indices in ([0], [1, 2])
        ],
        2,
    )
    assert [array.tobytes() for array in actual] == [ids.tobytes(), points.tobytes()]


def test_search_shuffles_compressed_batches_instead_of_individual_donors(spark):
    df = spark.range(3_000).selectExpr(
        "id", "double(id) a", "id % 2 b", "IF(id % 100 > 0, double(id % 7), NULL) y"
    )
    with counting_calls(DonorPool, "_ask") as search_calls:
        NeighbourImputer(["y"], "id", ["a", "b"], cell_rows=2_000).fit(df).transform(df)
    n_batches, total_bytes = (
        search_calls[0][2].rows.selectExpr("count(*)", "sum(length(pack))").first()
    )
    assert n_batches < 100 and total_bytes < 8 * 3_000
