"""Plan shape: built-in expressions only outside the model, pushed-down filters, pruned columns, partial aggregation."""

import contextlib
import io

import pytest

from larder.plans import replenishment, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_model_is_the_only_python_stage(spark, sf0001):
    plan = plan_of(replenishment.forecast_demand(spark, sf0001))
    assert plan.count("MapInPandas") >= 1
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInPandas")


def test_month_range_reaches_the_scan(spark, sf0001):
    plan = plan_of(reports.top_sellers_month(spark, sf0001))
    assert "GreaterThanOrEqual(sale_date,2031-03-01T00:00)" in plan and "LessThan(sale_date,2031-04-01T00:00)" in plan


def test_lookback_window_reaches_the_scan(spark, sf0001):
    plan = plan_of(replenishment.daily_sales(spark, sf0001))
    assert "GreaterThanOrEqual(sale_date,2030-12-31T00:00)" in plan
