"""Physical plans stay JVM-side, avoid Cartesian products and nested-loop joins, prune and push down."""

import importlib
import inspect
import os
import pkgutil

import pytest

import tillroll.jobs
from tests.conftest import data_root

# Jobs that write tables or run streams are checked through their plan functions elsewhere.
WRITES = ("ingest_", "stream_", "catalog_", "subscriptions_current_plan", "loyalty_member_ranking",
          "ledger_balance_table", "billing_payments_table", "ratings_delivery_report", "payments_surrogate_key")
# Deliberate Python: models fit Spark ML.
PYTHON_OK = ("churn_after_trial_model", "rating_model")


def _jobs():
    for info in pkgutil.iter_modules(tillroll.jobs.__path__):
        module = importlib.import_module(f"tillroll.jobs.{info.name}")
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
                and not name.startswith(WRITES)
                and name not in PYTHON_OK
            ):
                yield pytest.param(fn, id=name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", list(_jobs()))
def test_no_python_and_no_cartesian(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct", "NestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark):
    from tillroll.jobs import loyalty

    plan = _plan(loyalty.loyalty_visit_days(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in plan


def test_year_filter_reaches_the_scan(spark):
    from tillroll.jobs import subscriptions

    plan = _plan(subscriptions.subs_annual_upgrades(spark, os.path.join(data_root(), "sf0.001")))
    pushed = plan[plan.index("PushedFilters: [IsNotNull(plan_id), IsNotNull(start_date)") :][:200]
    assert "GreaterThanOrEqual(start_date,2020-01-01)" in pushed and "LessThan(s" in pushed
