"""Chains of links and matches that don't overlap, against plain loops. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordered, patterns
from tidewater.operators.chains import follow
from tidewater.plans import sensor_ops
from tidewater.plans.sensor_ops import sustained_rise
from tidewater.session import cut


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 7])
def test_follow_walks_from_the_first_rows(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    rnd = random.Random(4)
    links, want = [], set()
    for key in (None, "a", "b", "lone"):
        places = sorted(rnd.sample(range(10**12, 10**12 + 400), 1 if key == "lone" else 90))
        after = {p: rnd.choice(places[i + 1:i + 9] or [None]) for i, p in enumerate(places)}
        links += [(key, p, (n,) if n else None, p in places[:2], "kept") for p, n in after.items()]
        for now in places[:2]:
            while now:
                want.add((key, now))
                now = after[now]
    got = follow(spark.createDataFrame(links, "key string, at long, next struct<at: long>, first boolean, extra string"), ["key"], ["at"]).collect()
    assert len(got) == len(want) and {(r.key, r.at) for r in got} == want and got[0].extra == "kept"
    assert follow(spark.createDataFrame([], "key string, at long, next struct<at: long>, first boolean"), ["key"], ["at"]).collect() == []


@pytest.mark.parametrize("resume, rows_per_bucket", [(None, 1 << 20), (None, 5), (2, 5), (3, 1 << 20)])
def test_non_overlapping_matches_any_pattern(spark, monkeypatch, resume, rows_per_bucket):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    rnd = random.Random(5)
    rows = [(rnd.choice("xy"), rnd.randrange(60), seq, rnd.randrange(3)) for seq in range(160)]
    log = spark.createDataFrame(rows, "id string, ts long, seq long, vc int")
    order = ["ts", "seq"]
    found = patterns.sequences(log, ["id"], order, ordered.order_buckets(log, "ts"), [
        patterns.Stage(F.col("vc") == 2, most=2), patterns.Stage(F.col("vc") == 0, least=0, most=2), patterns.Stage(F.col("vc") == 1, least=0)])
    matches = [(r.id, [tuple(e) for e in r.events]) for r in found.collect()]
    want = []
    for key in "xy":
        behind, may_share = (-1, -1), False
        left = sorted((m for k, m in matches if k == key), key=lambda m: (m[-1], m[0], m))
        while left := [m for m in left if m[0] > behind or may_share and m[0] == behind]:
            want.append((key, left[0]))
            may_share = resume is not None and resume <= len(left[0])
            behind = left[0][resume - 1 if may_share else -1]
    got = patterns.non_overlapping(found, ["id"], order, resume).collect()
    assert sorted((r.id, [tuple(e) for e in r.events]) for r in got) == sorted(want)


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 10])
def test_rises_at_a_sensor_that_never_pauses(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    rnd = random.Random(6)
    rows = [("busy", ts, ts // 7 % 5 + rnd.randrange(3)) for ts in range(0, 400, 2)]
    rows += [("rare", rnd.randrange(400), rnd.choice([None, 1, 2, 3])) for _ in range(60)] + [("empty", 5, None)]
    want = []
    for sensor in ("busy", "rare"):
        deadline = base = None
        for ts, vc in sorted((ts, vc) for i, ts, vc in rows if i == sensor and vc is not None):
            if deadline is not None and ts >= deadline:
                want.append((sensor, deadline))
                deadline = None
            if deadline is None or vc < base:
                deadline, base = ts + 15, vc
        want.append((sensor, deadline))
    got = sustained_rise(spark.createDataFrame(rows, "id string, ts long, vc int"), 15).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_rises_need_no_join_to_find_a_sensors_first_reading(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(sensor_ops, "cut", lambda df: kept.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    rows = [("s", 0, 5), ("s", 4, 3), ("s", 40, 9), (None, 7, 2)]
    got = sustained_rise(spark.createDataFrame(rows, "id string, ts long, vc int"), 15)
    assert sorted(map(tuple, got.collect())) == [("s", 19), ("s", 55)]
    assert not [plan for plan in kept if "Join" in plan]


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 100])
def test_only_readings_that_may_arm_a_deadline_are_followed(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    followed = []
    monkeypatch.setattr(sensor_ops, "follow", lambda links, *names: followed.append(links.count()) or follow(links, *names))
    got = sustained_rise(spark.createDataFrame([("s", ts, ts % 25) for ts in range(400)], "id string, ts long, vc int"), 10)
    assert sorted(r.alert_ts for r in got.collect()) == [start + after for start in range(0, 400, 25) for after in (10, 20)] + [405]
    assert followed[0] <= 200
