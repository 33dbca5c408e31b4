"""Tests for nearest-neighbour search against a brute-force all-pairs reference."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.operators.boxes import DonorIndex
from forecourt.operators.neighbours import DonorPool, NeighbourImputer
from forecourt.operators.splits import part
from forecourt.plans import imputation
from forecourt.steps import Step
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import to_pandas_df, sort_by_advert_key, collect_sorted_tuples


def _points(
    rng: np.random.Generator, num_rows: int, levels: int, missing_fraction: float
) -> np.ndarray:
    """Generate integer-valued points on very different scales, so that exact distance ties are common."""
    points = rng.integers(0, levels, (num_rows, 4)) * np.array(
        [1.0, 1.0, 30.0, 1000.0]
    ) + [2000, 0, 0, 1e6]
    return np.where(rng.random(points.shape) < missing_fraction, np.nan, points)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 4, 300, 3000]),
    st.sampled_from([2, 6, 500]),
    st.sampled_from([0, 0.1, 0.6]),
)
def test_block_search_is_exact(seed, num_donors, levels, missing_fraction):
    rng = np.random.default_rng(seed)
    donor_points = _points(rng, num_donors, levels, missing_fraction)
    points = _points(rng, 60, levels + 2, missing_fraction)
    targets = rng.integers(0, 4, len(points))
    distances, indices = DonorIndex(
        donor_points, np.arange(num_donors), points
    ).nearest(points, targets, np.full(len(points), np.inf), 5, 1.0)
    for point, target, point_distances, point_indices in zip(
        points, targets, distances, indices
    ):
        expected = brute_force.nearest(
            brute_force.distances(point, donor_points),
            ~np.isnan(donor_points[:, target]),
        )
        assert point_indices[np.isfinite(point_distances)].tolist() == expected.tolist()


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("max_cells", [2, 1000])
def test_search_across_cells_and_shards_is_exact_with_duplicate_points(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr("forecourt.operators.neighbours.MAX_CELLS", max_cells)
    rng = np.random.default_rng(1)
    columns = list("abcd")
    points = _points(rng, 3000, 40, 0.15)
    points[::3] = [2001, 3, np.nan, 1e6]
    pdf = pd.DataFrame(points, columns=columns).assign(
        listing_id=rng.permutation(3000),
        split=rng.choice(["train", "train", "test"], 3000),
    )
    adverts = spark.createDataFrame(pdf).repartition(5)
    imputer = NeighbourImputer(columns, "listing_id", cell_rows=40).fit(
        part(adverts, "train")
    )
    assert imputer.pool.table.count() < 1500
    expected = sort_by_advert_key(
        brute_force.fill_from_neighbours(pdf, columns, columns)
    )
    pd.testing.assert_frame_equal(
        sort_by_advert_key(to_pandas_df(imputer.transform(adverts))),
        expected,
        rtol=1e-12,
    )


@pytest.fixture
def copies_sent(monkeypatch) -> list[int]:
    """Record how many queries each search round replicates to cells other than their home cell."""
    counts, original_ask = [], DonorPool._ask

    def counting_ask(pool, queries, donors, search):
        if not search.boxes:
            counts.append(sum(queries.sizes.values()))
        return original_ask(pool, queries, donors, search)

    monkeypatch.setattr(DonorPool, "_ask", counting_ask)
    return counts


def _make_point_cloud(num_donors: int, num_queries: int) -> pd.DataFrame:
    """Generate donors and queries, with the highest-variance coordinate missing for 10% of the donors.

    The missing coordinate makes those donors closer to a query than the donors in its home cell.
    """
    rng = np.random.default_rng(num_donors)
    size = num_donors + num_queries
    pdf = pd.DataFrame(
        rng.normal(size=(size, 4)) * [30, 10, 1, 1], columns=list("abcy")
    )
    pdf.loc[: num_donors // 10, "a"], pdf.loc[num_donors:, "y"] = np.nan, np.nan
    return pdf.assign(
        listing_id=np.arange(size),
        split=np.where(np.arange(size) < num_donors, "train", "test"),
    )


def test_search_rounds_are_exact_and_replication_stays_bounded_as_cell_count_grows(
    spark, copies_sent
):
    replicas_per_query = []
    for num_donors in (4_000, 64_000):
        copies_sent.clear()
        adverts = spark.createDataFrame(pdf := _make_point_cloud(num_donors, 300))
        imputer = NeighbourImputer(["y"], "listing_id", list("abc"), cell_rows=500).fit(
            part(adverts, "train")
        )
        imputed = sort_by_advert_key(
            to_pandas_df(imputer.transform(part(adverts, "test")))
        )
        np.testing.assert_allclose(
            imputed.y,
            brute_force.fill_from_neighbours(pdf, ["y"], list("abc")).y[num_donors:],
        )
        replicas_per_query.append(sum(copies_sent) / 300)
    assert 0 < replicas_per_query[1] <= 1.3 * replicas_per_query[0]


def test_search_rounds_find_donors_for_sparse_column(spark, copies_sent):
    pdf = _make_point_cloud(2_000, 50).assign(z=1.0)
    pdf.loc[pdf.index % 250 > 0, "y"] = np.nan
    adverts = spark.createDataFrame(pdf)
    imputer = NeighbourImputer(["y", "z"], "listing_id", list("abc"), cell_rows=50).fit(
        part(adverts, "train")
    )
    imputed = sort_by_advert_key(to_pandas_df(imputer.transform(part(adverts, "test"))))
    np.testing.assert_allclose(
        imputed.y, brute_force.fill_from_neighbours(pdf, ["y"], list("abc")).y[2_000:]
    )
    # No home cell has five of the eight donors, so without rounds every query would go to all other cells.
    assert len(copies_sent) > 1 and copies_sent[0] == 50


def test_reloaded_imputer_uses_training_mean_for_row_without_coordinates(
    table, tmp_path
):
    schema = "id bigint, x double, y double, never double"
    train_df = table(schema, (1, 1, 10, None), (2, 2, 20, None), (3, 9, 90, None))
    NeighbourImputer(["y", "never"], "id", ["x"], neighbours=2).fit(train_df).save(
        str(tmp_path / "fill")
    )
    imputed = Step.load(str(tmp_path / "fill")).transform(
        table(schema, (1, 1.4, None, None), (2, None, None, None), (3, 0, 7, 1))
    )
    assert collect_sorted_tuples(imputed) == [
        (1, 1.4, 15, None),
        (2, None, 40, None),
        (3, 0, 7, 1),
    ]


def test_nulls_are_preserved_when_training_set_is_empty(table):
    df = table("id bigint, x double, y double", (1, 1, None))
    assert collect_sorted_tuples(
        NeighbourImputer(["x", "y"], "id").fit(df.limit(0)).transform(df)
    ) == [(1, 1, None)]


def test_impute_all_neighbours(run, data_dir):
    actual = sort_by_advert_key(run(imputation.impute_all_neighbours))
    adverts = brute_force.load_adverts(data_dir)
    np.testing.assert_allclose(
        actual[FEATURES],
        brute_force.fill_from_neighbours(adverts, FEATURES, FEATURES)[FEATURES],
    )
    assert actual.gaps.tolist() == adverts[FEATURES].isna().sum(axis=1).tolist()


def test_approximate_neighbours_are_within_distance_tolerance(run, data_dir):
    actual = sort_by_advert_key(run(imputation.approx_neighbour_fill))
    adverts = brute_force.load_adverts(data_dir)
    donors = (
        adverts.query("split == 'train'")
        .dropna(subset="dereg_value")
        .set_index("listing_id")[FEATURES]
    )
    queries = adverts[adverts.dereg_value.isna()]
    assert actual.listing_id.tolist() == queries.listing_id.tolist()
    for row, point in zip(actual.itertuples(), queries[FEATURES].to_numpy()):
        distances = pd.Series(
            np.sqrt(brute_force.distances(point, donors.to_numpy())), donors.index
        ).dropna()
        if distances.empty:
            assert (row.donor_count, row.donor_ids) == (0, None)
            assert row.dereg_value == pytest.approx(donors.dereg_value.mean())
            continue
        donor_ids = [int(donor_id) for donor_id in row.donor_ids.split(",")]
        assert (
            donor_ids == sorted(set(donor_ids))
            and row.donor_count == len(donor_ids) == 5
        )
        assert (row.dereg_value, row.radius) == pytest.approx(
            (donors.dereg_value[donor_ids].mean(), distances[donor_ids].max())
        )
        assert row.radius <= 1.25 * distances.nsmallest(5).max() + 1e-9
