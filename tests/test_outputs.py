"""Jobs with several outputs write each as a table of its own. All rows are made up for the tests."""

import datetime

from tidewater.plans import feed, orders, sensor_ops, sensors, traffic

FEED = [("sensor_csv", 0, 0, None, "a,5,7", datetime.datetime(2026, 5, 4)), ("sensor_csv", 0, 1, None, "a,x", datetime.datetime(2026, 5, 4)),
        ("sensor_json", 0, 0, None, '{"id":"b","ts":6,"vc":1}', datetime.datetime(2026, 5, 4)), ("sensor_json", 1, 4, None, "{", datetime.datetime(2026, 5, 4))]


def _read(spark, path, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(str(path)).select(*columns).collect())


def test_unreadable_records_are_quarantined(spark, tables, tmp_path):
    base = tables(feed_records=FEED)
    csv, json = ("sensor_csv", 0, 1, "a,x"), ("sensor_json", 1, 4, "{")
    for number, (job, bad) in enumerate([(feed.sensor_feed_parse, [csv]), (feed.feed_format_merge, [csv, json]), (feed.feed_envelope_decode, [json]),
                                         (feed.sensor_json_topic_relay, [json]), (feed.sensor_totals_upsert, [csv])]):
        folder = tmp_path / str(number)
        rows = job(spark, base, folder=str(folder))
        assert _read(spark, folder / "quarantine", "topic", "partition", "offset", "value") == bad
        assert spark.read.parquet(str(folder / "rows")).count() == rows.count() > 0


def test_every_kind_has_its_own_table(spark, tables, tmp_path):
    base = tables(order_events=[(1, 1, "create", None, 10), (2, 2, "pay", "t", 10)], user_behavior=[(1, 1, 1, 1, "pv", 5), (2, None, 1, 1, "pv", 5)],
                  sensor_readings=[(1, "sensor_1", 1000, 3), (2, "sensor_2", 20_000, None), (3, "x", 1500, 4)])
    assert orders.order_timeouts(spark, base, str(tmp_path / "o")).count() == 2
    assert _read(spark, tmp_path / "o/timeouts", "order_id") == [(1,)] and _read(spark, tmp_path / "o/no_create", "order_id") == [(2,)]
    assert traffic.behavior_log_ingest(spark, base, str(tmp_path / "b")).count() == 1 and _read(spark, tmp_path / "b/quarantine", "seq") == [(2,)]
    assert sensor_ops.reading_level_split(spark, base, str(tmp_path / "r")).count() == 3 and _read(spark, tmp_path / "r/route=other", "seq") == [(3,)]
    assert [r.seq for r in sensors.late_reading_split(spark, base, str(tmp_path / "l")).collect()] == [3]
    assert _read(spark, tmp_path / "l/totals", "id", "reading_count") == [("sensor_1", 1), ("sensor_2", 1)]


def test_one_sensor_goes_to_a_csv_table(spark, tables, tmp_path):
    base = tables(sensor_readings=[(1, "sensor_1", 1000, 3), (2, "sensor_2", 2000, 3), (3, "sensor_1", 3000, None)])
    before = len(spark.catalog.listTables())
    got = feed.sensor_csv_filter_export(spark, base, folder=str(tmp_path / "csv"))
    assert sorted(map(tuple, got.collect()), key=str) == [("sensor_1", 1000, 3), ("sensor_1", 3000, None)]
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "csv")).collect()) == ["sensor_1,1000,3", "sensor_1,3000,"]
    assert len([t for t in spark.catalog.listTables() if not t.isTemporary]) <= before
