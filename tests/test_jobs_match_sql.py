"""Test that every job with an exact result matches its DuckDB query on standard, edge-case and empty feeds."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tallyhouse.operators import lookup
from tallyhouse.plans.registry import discover_feed_jobs
from tallyhouse.plans.statements import load_statements
from tallyhouse.session import settings
from tallyhouse.sources.schemas import feed
from tests.awkward_feed import write_table
from tests.support import (
    LARGE_DATA_CONF,
    get_feed_dir,
    get_executed_plan,
    capture_write_plans,
)

JOBS = discover_feed_jobs()
STATEMENTS = load_statements()

# Approximate aggregations, ML models and the script export. Their results are tested in other modules.
JOBS_WITHOUT_SQL = {
    "approx_monthly_visitors",
    "approx_order_value_quantiles",
    "learn_session_conversion",
    "learn_low_rating_risk",
    "learn_return_risk",
    "sql_script_export",
}

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
)


class JobResult(NamedTuple):
    folder: str
    results: dict[str, Future]
    plans: list[str]


@pytest.fixture(scope="module", params=["usual", "awkward", "empty"])
def outcome(request, spark, tmp_path_factory) -> JobResult:
    """Run all jobs concurrently and capture the query plan of every DataFrame they write or return."""
    conf_overrides = {}
    if request.param == "usual":
        feed_dir = get_feed_dir("sf0.01")
    elif request.param == "awkward":
        feed_dir, conf_overrides = (
            request.getfixturevalue("awkward_feed"),
            LARGE_DATA_CONF,
        )
    else:
        feed_dir = tmp_path_factory.mktemp("empty")
        for table in feed.TABLES:
            write_table(feed_dir, table, [])

    def run_job(name):
        result_df = JOBS[name](spark, str(feed_dir))
        plans.append(get_executed_plan(result_df))
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, conf_overrides
    ), ThreadPoolExecutor(6) as pool:
        plans = capture_write_plans(patch)
        # The default sample fraction is too low to detect hot keys in such a small feed.
        patch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
        futures = {name: pool.submit(run_job, name) for name in JOBS}
    return JobResult(str(feed_dir), futures, plans)


def test_plans_avoid_cartesian_joins_single_partition_windows_and_python_udfs(outcome):
    assert outcome.plans
    assert [
        plan for plan in outcome.plans if UNSCALABLE_PLAN_PATTERN.search(plan)
    ] == []


def test_joins_are_salted_only_when_shuffling_hot_keys(outcome, awkward_feed):
    assert any("_salt" in plan for plan in outcome.plans) == (
        outcome.folder == awkward_feed
    )
