"""Tables that follow a log, over several calls. All rows are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tidewater.plans import live_tables, marketing, sensors
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming.parts import PartTable, by_hash

T0 = 1_777_852_800
VIEWS = [(1, 5, 7, 1, "pv", T0), (2, 5, 7, 1, "pv", T0 + 3600), (3, 6, 8, None, "pv", T0), (4, -3, 7, 1, "pv", T0),
         (5, 5, 7, 1, "cart", T0 + 10), (6, 5, 9, 1, "cart", T0 + 1800), (7, 6, 9, 1, "cart", T0), (8, 6, 9, 1, "buy", T0 + 1800)]
LATER = [(9, 5, 7, 1, "pv", T0), (10, 70_000, 7, 1, "pv", T0), (11, 5, 1, 1, "buy", T0 + 1900), (12, 6, 3, 1, "cart", T0 + 100),
         (13, None, 7, 1, "pv", T0), (14, None, 7, 1, "pv", T0)]
ORDERS = [(1, 1, "create", None, T0), (2, 2, "pay", "a", T0 + 5), (3, 3, "pay", None, T0), (4, 1, "create", "b", T0 + 9)]
ORDERS_LATER = [(5, 1, "pay", "b", T0 + 20), (6, 1, "pay", "b", T0 + 21), (7, 4, "pay", "b", T0 - 5), (8, 5, "refund", "a", T0)]


def second(s):
    return datetime.datetime.fromtimestamp(s, datetime.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("job", [live_tables.behavior_log_deduplicated, live_tables.category_audience,
                                 live_tables.abandoned_carts, live_tables.order_ledger])
def test_a_log_in_two_calls_gives_the_table_of_one(spark, tables, tmp_path, job):
    base = tables(user_behavior=VIEWS, order_events=ORDERS, receipts=[("b", "card", T0 + 30)])
    folder = str(tmp_path / "kept")
    first = rows_of(job(spark, base, folder))
    for name, rows in {"user_behavior": LATER, "order_events": ORDERS_LATER,
                       "receipts": [("a", "card", T0 + 1), ("b", "card", T0 + 3), ("x", None, T0)]}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{base}/{name}.parquet")
    second_call = rows_of(job(spark, base, folder))
    assert first != second_call == rows_of(job(spark, base)) == rows_of(job(spark, base, folder))


def test_events_are_dealt_out_once_and_compared_in_small_shares(spark, tables, monkeypatch):
    monkeypatch.setattr(live_tables, "EVENTS_PER_TASK", 10, raising=False)
    written, replace = [], PartTable.replace
    monkeypatch.setattr(PartTable, "replace", lambda table, rows, *more: written.append(rows) or replace(table, rows, *more))
    base = tables(user_behavior=[(n, n % 40, 7, None, "pv", T0 + n % 40 * 600) for n in range(120)])
    got = live_tables.behavior_log_deduplicated(spark, base).collect()
    assert sorted((r.seq, r.user_id, r.delivery_count) for r in got) == [(n, n, 3) for n in range(40)]
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and written[0].rdd.getNumPartitions() > 8


def test_an_event_delivered_very_often_is_one_event(spark, tables, small_buckets):
    often = [(n, None, 7, 1, None, T0) for n in range(5, 30)]
    got = live_tables.behavior_log_deduplicated(spark, tables(user_behavior=VIEWS + [(n + 20, *row) for n, *row in often])).collect()
    assert {(r.seq, r.user_id, r.delivery_count) for r in got} == {(n, user, 1) for n, user, *_ in VIEWS} | {(25, None, 25)}


def test_visitors_with_ids_far_apart_take_little_room(spark, tables, tmp_path):
    base = tables(user_behavior=[(n, n * 1_000_003, 7, 1, "pv", T0) for n in range(3000)])
    assert {r.visitor_count for r in live_tables.category_audience(spark, base, str(tmp_path / "kept")).collect()} == {3000}
    assert sum(f.stat().st_size for f in (tmp_path / "kept/hours/rows").rglob("*.parquet")) < 3000 * 40


def test_orders_and_receipts_meet_in_any_order(spark, tables):
    base = tables(order_events=ORDERS + ORDERS_LATER, receipts=[("b", "card", T0 + 30), ("b", "card", T0 + 3)])
    got = {r.order_id: tuple(r)[1:] for r in live_tables.order_ledger(spark, base).collect()}
    assert got == {1: ("confirmed", second(T0), second(T0 + 20), second(T0 + 3), 1), 2: ("unconfirmed", None, second(T0 + 5), None, 1),
                   3: ("unconfirmed", None, second(T0), None, 0), 4: ("confirmed", None, second(T0 - 5), second(T0 + 3), 1),
                   5: ("open", None, None, None, 0)}


def test_carts_are_reported_at_their_deadline_and_corrected(spark, tables, tmp_path):
    base, folder = tables(user_behavior=VIEWS), str(tmp_path / "kept")
    now = lambda: sorted(tuple(r) for r in live_tables.abandoned_carts(spark, base, folder, is_over=False).collect())
    left = (6, second(T0), second(T0 + 1800), [9])  # the purchase came exactly at the deadline
    assert now() == [(5, second(T0 + 10), second(T0 + 3600), [7, 9]), left]
    spark.createDataFrame(LATER, SCHEMAS["user_behavior"]).write.mode("append").parquet(f"{base}/user_behavior.parquet")
    assert now() == []  # late events: one cart was bought, the other had an item added and was bought in time


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "t"), "k long, n long", by_hash("k", 4))
    total = lambda r: r.groupBy("k").agg(F.sum("n").alias("n"))
    one, two = (spark.createDataFrame(x, "k long, n long") for x in ([(1, 1), (2, 1), (None, 5)], [(2, 10), (3, 1)]))
    assert table.read().collect() == []
    for batch, rows in [(0, one), (1, two), (1, two)]:
        table.merge(rows, batch, total)
    assert {r.k: r.n for r in table.read().collect()} == {1: 1, 2: 11, 3: 1, None: 5}


def test_clicks_from_the_blacklisting_on_are_not_billed(spark, tables):
    clicks = [(i, 1, 7, "P", None, T0 + 86_400 * (i == 2)) for i in range(5)] + [(9, 2, 7, "P", None, T0), (10, 1, 8, "P", None, T0)]
    day, after = second(T0).date(), second(T0 + 86_400).date()
    got = sorted(tuple(r) for r in marketing.billable_ad_clicks(spark, tables(ad_clicks=clicks), limit=3).collect())
    assert got == [(7, day, 5, 3, 2, 2), (7, after, 1, 0, 1, 0), (8, day, 1, 1, 0, 1)]


def test_levels_lie_on_lines_between_readings(spark, tables, small_buckets):
    rows = [(1, "a", 5000, 9), (2, "a", 5000, 10), (3, "a", 12_000, 17), (4, "a", 14_000, -1), (5, "a", 15_000, None),
            (6, "a", 16_000, 1), (7, "a", 76_001, 5), (8, "a", 80_000, 6)]
    got = sorted(tuple(r) for r in sensors.sensor_level_series(spark, tables(sensor_readings=rows)).collect())
    assert got == [("a", second(5), 10.0, 0), ("a", second(10), 15.0, 7000), ("a", second(15), 5.0, 4000), ("a", second(80), 6.0, 0)]
