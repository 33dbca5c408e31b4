"""Tests for batching concurrent model fits into shared Spark jobs."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Barrier

import numpy as np

from forecourt.models import histograms
from forecourt.models.boosting import BoostedTrees
from forecourt.models.cohorts import RequestBatcher
from forecourt.models.histograms import (
    BinningPlan,
    BoostingRun,
    HistogramTreeParams,
    boost_together,
)
from tests.support import counting_calls


def collect_results(batcher: RequestBatcher, divisors: list[int]) -> list:
    def prepare_request(divisor: int) -> float:
        barrier.wait(60)
        return 1 / divisor

    barrier = Barrier(len(divisors))
    with ThreadPoolExecutor(len(divisors)) as executor:
        futures = [
            executor.submit(batcher.answer, partial(prepare_request, divisor))
            for divisor in divisors
        ]
    return [
        type(future.exception()) if future.exception() else future.result()
        for future in futures
    ]


def test_requests_are_batched_and_failures_do_not_block_threads():
    batcher = RequestBatcher(
        lambda requests: [(request, len(requests)) for request in requests]
    )
    assert collect_results(batcher, [1, 0, 2]) == [
        (1.0, 2),
        ZeroDivisionError,
        (0.5, 2),
    ]
    assert (
        collect_results(RequestBatcher(lambda requests: requests[9]), [1, 2])
        == [IndexError] * 2
    )


def test_batched_boosting_runs_match_individual_runs(coarse, monkeypatch):
    monkeypatch.setattr(histograms, "CACHES_PER_CHECKPOINT", 1)
    df = BoostedTrees(list("abc"), "y", "id").prepare(coarse[0])
    runs = [
        BoostingRun(
            BinningPlan.of(df.filter("_key < 300"), "_label", 128, 1),
            HistogramTreeParams(2, 1, 2, 1, 0.8),
            range(5),
            0.1,
        ),
        BoostingRun(
            BinningPlan.of(df.filter("_key > 99"), "_label", 4, 2),
            HistogramTreeParams(3, 20, 3, 2),
            range(7, 10),
            0.3,
        ),
    ]
    with counting_calls(histograms, "_add_level") as add_level_calls:
        batched_results = boost_together(runs)
    assert len(add_level_calls) == 10
    np.testing.assert_equal(batched_results, [boost_together([run])[0] for run in runs])
