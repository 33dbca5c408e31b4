"""Query plan checks for every job that has a reference SQL statement."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.cli import discover_jobs
from forecourt.plans.statements import load_sql_statements
from tests.support import get_query_plan, watching_actions

STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield a (plans, rows) future per selected job. Jobs run concurrently, as one alone leaves most cores idle."""
    plans_by_job = defaultdict(list)
    sc = spark.sparkContext

    def record_plan(df) -> None:
        plans_by_job[sc.getLocalProperty("test.job")].append(get_query_plan(df))

    def run_job(name: str):
        sc.setLocalProperty("test.job", name)
        return plans_by_job[name], discover_jobs()[name](spark, data_dir).toArrow()

    selected_jobs = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module
    }
    with watching_actions(spark, record_plan), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_has_no_cross_join_or_row_at_a_time_python_udf(outcomes, name):
    plans, _ = outcomes[name].result()
    assert name.startswith("stream_") or any(
        ".parquet]" in plan for plan in plans
    ), "no plan reads an input"
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )
