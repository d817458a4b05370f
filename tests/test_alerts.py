"""Unusual levels by hand, and the alert table across stops, replays and late readings.

All readings and logins in this module are made up for the tests.
"""

import os

from tidewater.plans import sensors
from tidewater.plans.alerts import alert_log
from tidewater.sources.tables import SCHEMAS, stream_table
from tidewater.streaming import alerts


def test_unusual_levels(spark, tables, small_buckets):
    calm = [("a", 1000 * i, 10) for i in range(10)]
    readings = calm + [
        ("a", 9000, 99),       # nine readings before it: too few to tell
        ("b", 9500, 99),       # another sensor
        ("a", 9001, -1),       # a fault is no level
        ("a", 609_000, 99),    # still sees the two readings of 9000, no more
        ("c", 0, 10)] + [("c", 1, 10)] * 9 + [("c", 600_000, 10), ("c", 600_000, 11), ("c", 600_001, 11)]
    base = tables(sensor_readings=[(i, *r) for i, r in enumerate(readings)])
    got = [(r.id, r.ts, r.vc, r.past_count, r.past_mean) for r in sensors.unusual_levels(spark, base).collect()]
    # The second 11 has ten 10s and one 11 behind it: mean 111 / 11, deviation 0.2875, so it is 3.16 deviations off.
    assert sorted(got) == [("c", 600_000, 11, 10, 10.0), ("c", 600_001, 11, 11, 111 / 11)]


LOGINS = [(0, 1, None, "fail", 10), (1, 2, None, "fail", 10), (2, 1, None, "fail", 11),
          (3, 1, None, "fail", 12), (4, 2, None, "success", 10), (5, 2, None, "fail", 11)]
READINGS = [(0, "s", 0, 12), (1, "s", 4000, 15), (2, "t", 0, None), (3, "s", 6000, 11),
            (4, "s", 2000, 3), (5, "t", 1000, 20)]


def _add(spark, folder, name, rows, part):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}/{part}")
    return stream_table(spark, f"{folder}/{name}/*", name)


def _table(df):
    return sorted((r.detector, r.subject, r.seq, r.alert_time.second) for r in df.collect())


EXPECTED = [("level_breach", "s", 1, 4), ("level_breach", "s", 3, 6), ("login_failures", "1", 2, 11),
            ("login_failures", "1", 3, 12)]
# The late reading of 3 at two seconds re-arms sensor s; without it, s would have alerted at 5 and 11.
RISES = [("sustained_rise", "s", None, 7), ("sustained_rise", "t", None, 6)]


def test_alert_log(spark, tables):
    base = tables(login_events=LOGINS, sensor_readings=READINGS)
    got = alert_log(spark, base)
    assert [r for r in _table(got.fillna(-1)) if r[0] != "sustained_rise"] == EXPECTED
    assert sorted((r.subject, r.alert_time.second) for r in got.where("seq IS NULL").collect()) == [
        (s, t) for _, s, _, t in RISES]


def test_alerts_survive_a_stop_and_a_repeated_batch(spark, tmp_path):
    logs, folder = str(tmp_path / "logs"), str(tmp_path / "kept")
    alerts.watch(_add(spark, logs, "login_events", LOGINS[:3], 1),
                 _add(spark, logs, "sensor_readings", READINGS[:3], 1), folder)
    for name in ("login_failures", "level_breach"):  # as if the run had died just before it noted its batch as done
        for file in ("0", ".0.crc"):
            path = f"{folder}/checkpoints/{name}/commits/{file}"
            if os.path.exists(path):
                os.remove(path)
    alerts.watch(_add(spark, logs, "login_events", LOGINS[3:], 2),
                 _add(spark, logs, "sensor_readings", READINGS[3:], 2), folder)
    assert _table(alerts.alerts(spark, folder)) == EXPECTED
    alerts.close(spark, folder)
    alerts.close(spark, folder)
    assert alerts.alerts(spark, folder).count() == len(EXPECTED) + len(RISES)


def test_a_further_reading_takes_back_a_rise_of_the_stopped_run(spark, tmp_path):
    logs, folder = str(tmp_path / "logs"), str(tmp_path / "kept")
    for part, reading in enumerate([(0, "s", 0, 9), (1, "s", 1000, 5)]):
        alerts.watch(_add(spark, logs, "login_events", [], part), _add(spark, logs, "sensor_readings", [reading], part), folder)
        alerts.close(spark, folder)
    assert _table(alerts.alerts(spark, folder)) == [("sustained_rise", "s", None, 6)]
