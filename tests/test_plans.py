"""Physical plans: filters reach the scan, only needed columns are read, and
the hot paths stay JVM-side with no Python UDF and no cartesian product."""

import pytest

from hourwise.plans import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "training_history",
        "hourly_demand",
        "daily_city_demand",
        "adjusted_forecast",
        "approx_distinct_orders_daily",
    ],
)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_of(getattr(queries, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_filters_pushed_and_columns_pruned(spark, sf001):
    plan = plan_of(queries.hourly_demand(spark, sf001))
    assert "GreaterThanOrEqual(ready_ts,2025-01-06T00:00)" in plan
    assert "IsNull(cancel_ts)" in plan
    assert "created_ts" not in plan and "comment" not in plan
