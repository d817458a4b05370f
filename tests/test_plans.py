"""Physical plans: pruning and pushdown reach the scan, top-N is limited early, Python only where needed."""

import importlib
import os

import pytest

from tidewater.plans import traffic

PYTHON_JOBS = {"sensor_running_top3", "sustained_rise_alerts", "surge_relapses", "pattern_spikes_until_low_then_high"}
MODULES = ["traffic", "sensors", "sensor_patterns", "sensor_ops", "orders", "logins", "marketing", "feed", "words"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tidewater.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(mod, name[:-4].lower(), None)):
                out.append(pytest.param(getattr(mod, name[:-4].lower()), id=name[:-4].lower()))
    return out


def test_hot_items_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(traffic.hot_items_top3(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hourly_page_views_reads_two_columns(spark, data_dir):
    plan = _plan(traffic.hourly_page_views(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<behavior:string,ts:bigint>" in plan


@pytest.mark.parametrize("fn", _jobs())
def test_no_python_in_jvm_jobs(spark, data_dir, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    assert ("Python" in plan or "InPandas" in plan) == (fn.__name__ in PYTHON_JOBS)
