"""Tests that compare each plan with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from edgetally.plans.catalog import discover_plans
from edgetally.plans.expected import has_expected_sql
from tests.comparing import assert_tables_equal, compute_expected, get_sample_folder
from tests.odd_tables import generate_edge_case_rows, write_tables

PLANS_REQUIRING_LABELS = {"learn_scanner_paths", "scanner_model_accuracy"}


class PlanResult(NamedTuple):
    rows: pa.Table
    physical_plan: str


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(
    request, spark, tmp_path_factory
) -> Iterator[tuple[str, str, dict[str, Future]]]:
    """Run the selected plans in a thread pool, since a single plan leaves most cores idle."""
    dataset = request.param
    if dataset == "sample":
        input_dir = get_sample_folder("sf0.01")
    else:
        input_dir = write_tables(
            tmp_path_factory.mktemp(dataset),
            generate_edge_case_rows() if dataset == "odd" else {},
        )

    def run_plan(name: str) -> PlanResult:
        result_df = discover_plans()[name](spark.newSession(), input_dir)
        return PlanResult(
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    plan_names = [
        callspec.params["name"]
        for callspec in callspecs
        if callspec and callspec.params.get("tables") == dataset
    ]
    pool = ThreadPoolExecutor(4)
    yield dataset, input_dir, {name: pool.submit(run_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_plans())
def test_plan(tables, name):
    dataset, input_dir, futures = tables
    if dataset == "empty" and name in PLANS_REQUIRING_LABELS:
        with pytest.raises(ValueError, match="no verdicts"):
            futures[name].result()
        return
    result = futures[name].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in result.physical_plan
    if dataset == "sample":
        assert result.rows.num_rows > 0
    if has_expected_sql(name):
        assert_tables_equal(result.rows, compute_expected(input_dir, name))
