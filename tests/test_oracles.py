"""Every job with SQL stating its result agrees with DuckDB on the shared test tables.

Run over sf0.01 with the default bucketing, and over the copy with nulls,
repeated rows and repeated keys with small buckets, so the cross-bucket
paths of the ordered scans are checked on real data too.
"""

import importlib
import os

import pytest

from tests.helpers import duck, rows_of

MODULES = ["traffic", "sensors", "sensor_patterns", "sensor_ops", "orders", "logins",
           "marketing", "feed", "words", "alerts", "live_tables"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tidewater.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


CASES = _cases()


def test_cases_found():
    assert len(CASES) >= 70


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_result_sql(spark, data_dir, fn, sql):
    base = os.path.join(data_dir, "sf0.01")
    got = rows_of(fn(spark, base))
    assert got, "empty result"
    assert got == duck(base, sql)


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_result_sql_on_odd_rows_with_small_buckets(spark, data_dir, fn, sql):
    from tidewater.operators import ordered
    base = os.path.join(data_dir, "odd")
    old = ordered.ROWS_PER_BUCKET
    ordered.ROWS_PER_BUCKET = 700
    try:
        got = rows_of(fn(spark, base))
    finally:
        ordered.ROWS_PER_BUCKET = old
    assert got == duck(base, sql)
