"""Hand-worked answers for jobs on shop visits, purchases, logins, funnels and payments.

All events in this module are made up for the tests.
"""

import datetime

from tidewater.operators import ordered
from tidewater.plans import logins, marketing, orders, traffic
from tidewater.streaming import jobs


def second(n):
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=n)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def events(*triples):
    """(user, kind, ts) in arrival order as login rows without an address."""
    return [(i, user, None, kind, ts) for i, (user, kind, ts) in enumerate(triples)]


def test_guessed_logins(spark, tables, small_buckets):
    base = tables(login_events=events(
        (1, "fail", 10), (1, "fail", 11), (1, "fail", 12), (1, "success", 13),  # three failures, then in
        (1, "success", 14),                                                     # a second success ends no run
        (2, "fail", 10), (2, "success", 11),                                    # one failure is no guessing
        (3, "fail", 10), (3, "fail", 11), (3, "success", 13),                   # too long after the last failure
        (4, "fail", 10), (4, "locked", 11), (4, "fail", 11), (4, "success", 12),  # another event in between
        (5, "success", 22), (5, "fail", 21), (5, "fail", 20)))                  # arrived in reverse
    assert rows(logins.guessed_logins(spark, base)) == [
        (1, 3, second(13), second(10), 3), (5, 14, second(22), second(20), 2)]


def test_attack_campaigns(spark, tables):
    tries = [(7, "a", "fail"), (5, "a", "fail"), (5, "b", "fail"), (9, "b", "fail"), (9, "b", "fail"),
             (3, "c", "fail"), (3, None, "fail"), (4, None, "fail"), (2, "a", "success")]
    base = tables(login_events=[(i, user, ip, kind, i) for i, (user, ip, kind) in enumerate(tries)])
    assert rows(logins.attack_campaigns(spark, base)) == [(3, 3, 1, 1), (5, 5, 3, 2), (7, 5, 3, 2), (9, 5, 3, 2)]


def test_no_failures_no_campaigns(spark, tables):
    base = tables(login_events=[(0, 1, "a", "success", 5)])
    assert rows(logins.attack_campaigns(spark, base)) == rows(logins.guessed_logins(spark, base)) == []


def test_channel_funnel(spark, tables):
    day = 86_400_000
    steps = [(1, "download", "web", 5), (1, "install", "web", day + 5), (1, "uninstall", "web", day + 6),
             (2, "install", "web", 1), (2, "download", "web", 2), (2, "uninstall", "web", 3),
             (3, "download", "web", day), (3, "download", "web", 2 * day),
             (4, "download", None, 7), (4, "install", None, 7), (4, "install", "Web", 8)]
    base = tables(marketing_events=[(i, *s) for i, s in enumerate(steps)])
    got = {(r.channel, r.day.day): tuple(r)[2:] for r in marketing.channel_funnel_conversion(spark, base).collect()}
    assert got == {("web", 1): (2, 1, 1, 0.5, 1.0), ("web", 2): (1, 0, 0, 0.0, None), (None, 1): (1, 1, 0, 1.0, 0.0)}


def test_hourly_payment_latency(spark, tables):
    log = []
    for order in range(1, 21):  # latencies of 1 to 20 seconds, all in the first hour
        log += [(order, "create", 100), (order, "pay", 100 + order)]
    log += [(50, "create", 3600), (50, "create", 3601), (50, "pay", 9601), (50, "pay", 9602), (51, "pay", 10)]
    base = tables(order_events=[(i, o, kind, None, ts) for i, (o, kind, ts) in enumerate(log)])
    assert rows(orders.order_payment_latency_hourly(spark, base)) == [
        (second(0), 20, 10, 19, 20), (second(3600), 1, 6000, 6000, 6000)]


def shop(*quads):
    return [(i, user, item, 1, kind, ts) for i, (user, item, kind, ts) in enumerate(quads)]


def test_visits_of_users_with_few_events_need_one_shuffle(spark, tables, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 5)
    visits = traffic.shop_visits(spark, tables(user_behavior=shop(*[(n % 20, n, "pv", 1000 * n) for n in range(60)])))
    assert visits._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert visits.count() == 60


def test_a_busy_user_does_not_make_visits_read_the_log_again(spark, tables, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 5)
    clicks = [(7, n % 3, "pv", 1000 * n) for n in range(30)] + [(8, 1, "buy", 0), (8, 1, None, 0), (None, 1, "pv", 0)]
    visits = traffic.shop_visits(spark, tables(user_behavior=shop(*clicks)))
    assert rows(visits) == [(7, second(0), second(29_000), 30, 30, 0, 0, 3, 0), (8, second(0), second(0), 2, 0, 0, 1, 1, 1)]
    assert visits._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_shop_visits(spark, tables, small_buckets):
    base = tables(user_behavior=shop(
        (1, 12, "buy", 1900), (1, 11, "pv", 100), (1, 11, "cart", 1900),  # exactly 1800 s apart: one visit
        (1, 13, " pv", 3701), (None, 11, "pv", 100), (2, 11, None, 50)))
    assert rows(traffic.shop_visits(spark, base)) == [
        (1, second(100), second(1900), 3, 1, 1, 1, 2, 11),
        (1, second(3701), second(3701), 1, 0, 0, 0, 1, 13),
        (2, second(50), second(50), 1, 0, 0, 0, 1, 11)]


def test_items_bought_together(spark, tables, monkeypatch):
    base = tables(user_behavior=shop(
        *[(1, item, "buy", 0) for item in (10, 20, 30, 40, 50, 10)], (2, 10, "buy", 1), (2, 50, "buy", 2),
        (3, 60, "buy", 3), (3, 10, "pv", 3), (None, 60, "buy", 4), (None, 10, "buy", 4)))
    whole = rows(traffic.items_bought_together(spark, base))
    assert [r for r in whole if r[0] in (10, 20, 60)] == [
        (10, 1, 50, 2), (10, 2, 20, 1), (10, 3, 30, 1), (20, 1, 10, 1), (20, 2, 30, 1), (20, 3, 40, 1)]
    monkeypatch.setattr(traffic, "BASKET_PART", 2)  # the first buyer's items are paired in three parts
    assert rows(traffic.items_bought_together(spark, base)) == whole


def test_blacklist_drops_a_bots_clicks_before_the_shuffle(spark, tables):
    base = tables(ad_clicks=[(i, 1, 9, "Z", None, i) for i in range(150)] + [(200, 2, 9, "Z", None, 5)])
    clicks = marketing.ad_click_blacklist(spark, base)
    got = rows(clicks)
    assert [r[3] for r in got] == [*range(1, 101), 1] and got[99][4] == "blacklisted" and got[98][4] == "count"
    assert "WindowGroupLimit" in clicks._jdf.queryExecution().executedPlan().toString()


def test_numbers_of_a_frequent_word(spark, monkeypatch):
    monkeypatch.setattr(jobs, "NUMBERS", 3)
    ranges = spark.createDataFrame([("a", 1, 7), ("b", 4, 6), ("c", 9, 9)], "word string, first long, last long")
    assert rows(jobs.numbered_messages(ranges)) == [
        (w, k, f"{w}_{k}") for w, first, last in (("a", 1, 7), ("b", 4, 6), ("c", 9, 9)) for k in range(first, last + 1)]
