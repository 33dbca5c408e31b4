"""Tests that streaming results are independent of arrival order and that restarts never drop or duplicate rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans import collection
from forecourt.sources.stored import UpsertTable
from forecourt.streaming import jobs
from tests import brute_force
from tests.odd_rows import DEFAULT_ADVERT, advert_html, day, page, record
from tests.support import sort_by_advert_key, load, collect_sorted_tuples, write_table


def _deliver_and_run(
    spark, job, input_dir, table_name: str, *batches: list[dict]
) -> list[tuple]:
    """Write each batch to the input table, restarting ``job`` after each one, and return the final result."""
    for batch_index, rows in enumerate(batches):
        result_df = job(
            spark,
            write_table(input_dir, table_name, rows, f"delivery-{batch_index}"),
            output_dir=f"{input_dir}/out",
        )
    return collect_sorted_tuples(result_df)


def test_late_record_does_not_overwrite_newer_correction(spark, tmp_path):
    correction = record(2, day(9), listing_id=1, price=900)
    invalid_record = record(3, day(9), listing_id="x")
    late_batch = [
        record(5, day(1), listing_id=1, price=1000),
        record(6, day(2), listing_id=2, price=400),
        correction,
        invalid_record,
    ]
    first_batch = [
        correction,
        invalid_record,
        record(4, day(2), listing_id=2, price=500),
    ]
    current_rows = _deliver_and_run(
        spark,
        jobs.stream_listing_upserts,
        tmp_path,
        "listing_records",
        first_batch,
        late_batch,
    )
    assert [(row[0], row[1], row[-1]) for row in current_rows] == [
        (1, 2, 900),
        (2, 6, 400),
    ]
    rejected_df = UpsertTable(
        spark, f"{tmp_path}/out/current_adverts/rejected", ["record_id"]
    ).read()
    assert collect_sorted_tuples(rejected_df.select("record_id", "status")) == [
        (3, "bad_key")
    ]


def test_late_and_failed_fetches_do_not_overwrite_latest_page(spark, tmp_path):
    first_batch = [
        page(1, day(5), advert_html(10), listing_id=1),
        page(2, day(5), advert_html(20), listing_id=2),
    ]
    second_batch = [
        page(3, day(1), advert_html(11), listing_id=1),
        page(4, day(9), None, listing_id=1),
        page(5, day(5), "", listing_id=2),
    ]
    codes = _deliver_and_run(
        spark,
        jobs.stream_advert_car_codes,
        tmp_path,
        "advert_pages",
        first_batch,
        second_batch,
    )
    assert [(row[0], row[1], row[3]) for row in codes] == [(1, 1, "10"), (2, 5, None)]


def test_streaming_car_codes_match_batch_result(run):
    columns = ["listing_id", "page_id", "car_code"]
    batch_result = sort_by_advert_key(
        run(collection.advert_car_codes).query("outcome != 'failed'")
    )
    assert (
        sort_by_advert_key(run(jobs.stream_advert_car_codes))[columns].values.tolist()
        == batch_result[columns].values.tolist()
    )


def test_daily_counts_recover_from_crash_between_upsert_and_checkpoint(
    spark, tmp_path, monkeypatch
):
    failed_fetch = page(1, day(20), None, listing_id=1)
    input_dir = write_table(
        tmp_path, "advert_pages", [failed_fetch, page(2, day(20), "", listing_id=1)]
    )
    original_upsert = UpsertTable.upsert

    def upsert_then_crash(table, df, commit_no):
        original_upsert(table, df, commit_no)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        jobs.stream_daily_fetch_failures(
            spark, input_dir, output_dir=f"{input_dir}/out"
        )

    second_batch = [
        failed_fetch,
        page(3, day(1), "", listing_id=2),
        page(4, day(20), "", listing_id=2),
        page(5, day(20), "", listing_id=3),
    ]
    counts = _deliver_and_run(
        spark, jobs.stream_daily_fetch_failures, tmp_path, "advert_pages", second_batch
    )
    assert counts == [(date(2024, 10, 1), 1, 0, 0), (date(2024, 10, 20), 4, 1, 0.25)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "advert_pages.parquet").mkdir()
    assert jobs.stream_advert_car_codes(spark, str(tmp_path)).collect() == []


def test_restarted_imputation_stream_appends_using_saved_medians(spark, tmp_path):
    write_table(tmp_path, "listing_specs", [])
    write_table(tmp_path, "listings", [{**DEFAULT_ADVERT, "listing_id": 1}])
    input_dir = write_table(tmp_path, "unpriced_listings", [{"listing_id": 7}])
    jobs.stream_fill_new_listings(spark, input_dir, output_dir=f"{input_dir}/out")
    write_table(
        tmp_path,
        "listings",
        [{**DEFAULT_ADVERT, "listing_id": 2, "power": 500}],
        "later",
    )
    new_listings = [{**DEFAULT_ADVERT, "listing_id": 8, "power": 0}]
    imputed_rows = _deliver_and_run(
        spark,
        jobs.stream_fill_new_listings,
        tmp_path,
        "unpriced_listings",
        new_listings,
    )
    assert [(row[0], *row[3:5]) for row in imputed_rows] == [
        (7, 90, "overall"),
        (8, 90, "group"),
    ]


def test_streaming_predictions_match_reference_ridge_fit(run, data_dir):
    train, unpriced = load(data_dir, "listings").dropna(
        subset="price"
    ), sort_by_advert_key(load(data_dir, "unpriced_listings"))
    train, unpriced = (
        pdf.fillna(train[brute_force.FEATURES].median()) for pdf in (train, unpriced)
    )
    expected = brute_force.ridge(
        brute_force.standardised(train, train),
        train.price,
        brute_force.standardised(train, unpriced),
        1.0,
    )
    actual = sort_by_advert_key(run(jobs.stream_score_new_listings))
    np.testing.assert_allclose(actual.raw_prediction, expected)
    np.testing.assert_array_equal(
        actual.predicted, np.rint(actual.raw_prediction / 100) * 100
    )
