"""Tests for progress logs, atomic output publishing, scheduler pools and session settings."""

from functools import partial
from threading import Barrier

import numpy as np
import pytest
from forecourt.progress import ProgressLog
from forecourt.sources.files import published, write_text
from forecourt.workspace import run_in_parallel, session_setting
from tests.support import SimulatedDriverFailure, collect_sorted_tuples


def test_output_is_published_atomically(spark, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(SimulatedDriverFailure), published(spark, path) as (
        staging_dir,
    ):
        write_text(spark, f"{staging_dir}/first", "half")
        raise SimulatedDriverFailure
    with published(spark, path) as (staging_dir,):
        write_text(spark, f"{staging_dir}/first", "whole")
    with pytest.raises(FileExistsError):
        write_text(spark, f"{path}/first", "other")
    assert (tmp_path / "out" / "first").read_text() == "whole"


def test_progress_log_supports_concurrent_appends_and_ignores_staging_files(
    spark, tmp_path
):
    progress_log = ProgressLog(spark, str(tmp_path / "facts"), "id int, score double")
    assert collect_sorted_tuples(progress_log.read()) == []
    run_in_parallel(
        spark,
        [
            partial(progress_log.append, [{"id": i, "score": i or None}])
            for i in range(20)
        ],
    )
    (tmp_path / "facts" / ".draft-0").write_text('{"id": 99, "sco')
    assert collect_sorted_tuples(progress_log.read()) == [
        (i, i or None) for i in range(20)
    ]


def test_concurrent_fits_use_separate_scheduler_pools(spark):
    def get_scheduler_pool() -> str:
        barrier.wait(60)
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    barrier = Barrier(3)
    assert set(run_in_parallel(spark, [get_scheduler_pool] * 6, 3, pools="trial")) == {
        "trial_0",
        "trial_1",
        "trial_2",
    }
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None


def test_session_setting_is_restored_after_overlapping_contexts(spark):
    conf_key = "spark.sql.debug.maxToStringFields"
    original_value, (first, second) = spark.conf.get(conf_key), (
        session_setting(spark, conf_key, "7") for _ in range(2)
    )
    for context in (first, second):
        context.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == "7"
    second.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == original_value
