"""Streaming forms agree with the batch jobs and survive restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.plans import orders, sensors, words
from tidewater.sources.tables import SCHEMAS, stream_table
from tidewater.streaming import jobs
from tests.helpers import duck, rows_of


def _split(spark, base, name, parts):
    """A table cut into ``parts`` pieces in seq order, to replay as a growing stream."""
    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base, f"{name}.parquet"))
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("seq")))
    return [df.where(F.col("_part") == p).drop("_part").coalesce(1) for p in range(1, parts + 1)]


def _folder(spark, base, name, tmp_path):
    """A copy of one table as a folder of Parquet files, which a file stream can read."""
    path = str(tmp_path / f"{name}-src")
    spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base, f"{name}.parquet")).write.parquet(path)
    return path


def _run_all(q):
    q.awaitTermination()
    assert q.exception() is None


def test_record_count_survives_restart(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    src = tmp_path / "src"
    parts = _split(spark, base, "sensor_readings", 3)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    for i, p in enumerate(parts):
        p.write.mode("append").parquet(str(src))
        s = stream_table(spark, str(src), "sensor_readings")
        _run_all(jobs.snapshot_to_parquet(jobs.record_count_stream(s), out, ck, ["k"]))
    # a stop after the table was written but before the batch was committed: the batch runs again
    last = max((tmp_path / "ck" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    for file in (last, last.with_name(f".{last.name}.crc")):
        file.unlink()
    _run_all(jobs.snapshot_to_parquet(jobs.record_count_stream(s), out, ck, ["k"]))
    total = jobs.read_snapshot(spark, out).collect()[0].record_count
    assert total == spark.read.parquet(os.path.join(base, "sensor_readings.parquet")).count()


def test_word_messages_exactly_once_across_restarts(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    parts = _split(spark, base, "text_lines", 3)
    src = tmp_path / "src"
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    for i, p in enumerate(parts):
        p.write.mode("append").parquet(str(src))
        s = stream_table(spark, str(src), "text_lines", max_files_per_trigger=1)
        _run_all(jobs.to_parquet(jobs.word_messages_stream(s), out, ck))
    got = rows_of(spark.read.parquet(out))
    assert got == duck(base, words.RECOVERABLE_WORD_COUNT_SQL)


def test_window_sums_stream_matches_batch_when_nothing_is_late(spark, tables, tmp_path):
    # Made-up readings in time order: no row can be late.
    rows = [(i, f"s{i % 3}", 1000 * i, i % 17) for i in range(60)]
    base = tables(sensor_readings=rows)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(src)
    _run_all(jobs.to_parquet(jobs.window_sums_stream(stream_table(spark, src, "sensor_readings")), out, ck))
    # A far-future reading of another sensor moves the watermark past every
    # real window; the restarted query then emits the windows still open.
    spark.createDataFrame([(1000, "flush", 10_000_000, 0)], SCHEMAS["sensor_readings"]) \
        .write.mode("append").parquet(src)
    _run_all(jobs.to_parquet(jobs.window_sums_stream(stream_table(spark, src, "sensor_readings")), out, ck))
    spark.createDataFrame([(1001, "flush", 10_000_001, 0)], SCHEMAS["sensor_readings"]) \
        .write.mode("append").parquet(src)
    _run_all(jobs.to_parquet(jobs.window_sums_stream(stream_table(spark, src, "sensor_readings")), out, ck))
    got = rows_of(spark.read.parquet(out).where("id <> 'flush'"))
    assert got == rows_of(sensors.window_sum_drop_late(spark, base))


def test_jobs_resume_where_they_stopped(spark, tables, tmp_path):
    # Made-up events: the second run finds new files, the third finds none.
    base = tables(order_events=[(1, 7, "pay", "t1", 10), (2, 8, "pay", "t2", 20)], receipts=[("t1", "card", 11)],
                  text_lines=[(1, "a b a")], sensor_readings=[(1, "s", 0, None), (2, None, 5, 1)])
    jobs_of = {orders.payment_reconciliation: "order_id", words.recoverable_word_count: "message",
               sensors.restartable_record_count: "record_count"}

    def run():
        return [sorted(r[column] for r in job(spark, base, str(tmp_path / job.__name__)).collect())
                for job, column in jobs_of.items()]

    assert run() == [[7], ["a_1", "a_2", "b_1"], [2]]
    later = {"order_events": [(3, 9, "pay", "t1", 30)], "receipts": [("t2", "wallet", 5)],
             "text_lines": [(2, "b c")], "sensor_readings": [(2, None, 5, 1)]}
    for name, data in later.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.mode("append").parquet(f"{base}/{name}.parquet")
    for _ in range(2):
        assert run() == [[7, 8, 9], ["a_1", "a_2", "b_1", "b_2", "c_1"], [3]]


def test_channel_counts_snapshot(spark, data_dir, tmp_path):
    from tidewater.plans import marketing
    base = os.path.join(data_dir, "sf0.001")
    s = stream_table(spark, _folder(spark, base, "marketing_events", tmp_path), "marketing_events")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_all(jobs.snapshot_to_parquet(jobs.channel_counts_stream(s), out, ck, ["behavior", "channel"]))
    got = jobs.read_snapshot(spark, out)
    assert rows_of(got) == rows_of(marketing.channel_behavior_counts(spark, base))


def test_hot_items_stream_emits_closed_windows_once(spark, tables, tmp_path):
    # Made-up views in time order: items 1..3 viewed over five hours.
    rows = []
    for i in range(300):
        ts = 1_777_852_800 + i * 60
        rows.append((i, i % 7, 1 + (i % 3 if i % 5 else 0), 1, "pv", ts))
    base = tables(user_behavior=rows)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).write.parquet(src)
    for k in range(4):
        _run_all(jobs.to_parquet(jobs.hot_items_stream(stream_table(spark, src, "user_behavior")), out, ck))
        # Far-future views of another item close every earlier window.
        flush = [(1000 + k, 0, 999, 1, "pv", 1_800_000_000 + k)]
        spark.createDataFrame(flush, SCHEMAS["user_behavior"]).write.mode("append").parquet(src)
    got = spark.read.parquet(out).where("item_id <> 999")
    from tidewater.plans import traffic
    batch = {(r.window_end, r.rk): (r.item_id, r.item_count) for r in traffic.hot_items_top3(spark, base).collect()}
    emitted = {(r.window_end, r.rk): (r.item_id, r.item_count) for r in got.collect()}
    assert len(emitted) == got.count()
    assert emitted == batch


def test_late_rows_go_to_the_side_output(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up readings: an on-time run, then in a later micro-batch two rows
    # whose windows the watermark has already passed, and one that is fine.
    on_time = [(i, "s1", 1000 * i, i) for i in range(30)]
    spark.createDataFrame(on_time, SCHEMAS["sensor_readings"]).write.parquet(src)
    _run_all(jobs.to_parquet(jobs.late_rows_stream(stream_table(spark, src, "sensor_readings")), out, ck))
    late = [(100, "s1", 2000, 7), (101, "s2", 4000, 8), (102, "s1", 29500, 9)]
    spark.createDataFrame(late, SCHEMAS["sensor_readings"]).write.mode("append").parquet(src)
    _run_all(jobs.to_parquet(jobs.late_rows_stream(stream_table(spark, src, "sensor_readings")), out, ck))
    got = sorted((r.seq, r.id, int(r.window_end.timestamp() * 1000)) for r in spark.read.parquet(out).collect())
    assert got == [(100, "s1", 5000), (101, "s2", 5000)]


def test_windows_report_at_the_watermark_and_for_each_late_reading(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up readings, one micro-batch each; after them the watermark stands at 6, 17 and 18 seconds.
    for rows in ([(i, "s1", 1000 * i, 1) for i in range(10)],
                 [(10, "s1", 4500, 7), (11, "s1", 4600, None), (12, "s2", 3000, None), (13, "s1", 20_000, 5)],
                 [(14, "s1", 4700, 9), (15, "s1", 21_000, 5)]):
        rows = [(seq, id, 1_000_000 + ts, vc) for seq, id, ts, vc in rows]
        spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.mode("append").parquet(src)
        stream = jobs.window_sums_allowed_lateness_stream(stream_table(spark, src, "sensor_readings"))
        _run_all(jobs.to_parquet(stream, out, ck))
    got = sorted((r.id, int(r.window_start.timestamp()) - 1000, r.reading_count, r.vc_sum, r.late_count)
                 for r in spark.read.parquet(out).collect())
    assert got == [("s1", 0, 5, 5, 0), ("s1", 0, 6, 12, 1), ("s1", 0, 7, 12, 2), ("s1", 5, 5, 5, 0), ("s2", 0, 1, None, 1)]


def test_hot_items_ranked_per_micro_batch(spark, tables, tmp_path):
    # Made-up views in time order: four items over six hours.
    rows = [(i, i % 5, 1 + (i * 7) % 4, 1, "pv", 1_777_852_800 + i * 50) for i in range(420)]
    base = tables(user_behavior=rows)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).write.parquet(src)
    for k in range(3):
        _run_all(jobs.hot_items_to_parquet(stream_table(spark, src, "user_behavior"), out, ck))
        # Far-future views of another item close every earlier window.
        flush = [(1000 + k, 0, 999, 1, "pv", 1_800_000_000 + k)]
        spark.createDataFrame(flush, SCHEMAS["user_behavior"]).write.mode("append").parquet(src)
    got = spark.read.parquet(out).where("item_id <> 999").drop("batch")
    from tidewater.plans import traffic
    assert rows_of(got) == rows_of(traffic.hot_items_top3(spark, base))


def test_hot_items_upsert_stream_keeps_ranks_current(spark, tables, tmp_path):
    from tidewater.plans import traffic
    from tidewater.sources import jdbc
    # Made-up views in time order over four hours.
    rows = [(i, i % 5, 1 + (i * 3) % 4, 1, "pv", 1_777_852_800 + i * 40) for i in range(360)]
    base = tables(user_behavior=rows)
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.execute(spark, url, [
        "CREATE TABLE item_counts (window_end TIMESTAMP, item_id BIGINT, item_count BIGINT, "
        "PRIMARY KEY (window_end, item_id))",
        "CREATE TABLE item_ranks (window_end TIMESTAMP, rk BIGINT, item_id BIGINT, item_count BIGINT, "
        "PRIMARY KEY (window_end, rk))"], props)
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, SCHEMAS["user_behavior"]).write.mode("append").parquet(src)
        _run_all(jobs.hot_items_upsert_stream(stream_table(spark, src, "user_behavior"), url,
                                              "item_counts", "item_ranks", ck, props))
    got = spark.read.format("jdbc").option("url", url).option("dbtable", "item_ranks").options(**props).load()
    got = got.toDF(*[c.lower() for c in got.columns]).select("window_end", "rk", "item_id", "item_count")
    assert rows_of(got) == rows_of(traffic.hot_items_upsert(spark, base))


def test_feed_totals_upsert_and_quarantine_streams(spark, data_dir, tmp_path):
    from tidewater.plans import feed
    from tidewater.sources import jdbc
    base = os.path.join(data_dir, "sf0.001")
    src = _folder(spark, base, "feed_records", tmp_path)
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.execute(spark, url, ["CREATE TABLE sensor_totals (id VARCHAR(256) PRIMARY KEY, ts BIGINT, vc_sum BIGINT)"],
                 props)
    q = jdbc.upsert_stream(jobs.sensor_totals_stream(stream_table(spark, src, "feed_records")), url,
                           "sensor_totals", ["id"], str(tmp_path / "ck1"), props, trigger={"availableNow": True})
    _run_all(q)
    got = spark.read.format("jdbc").option("url", url).option("dbtable", "sensor_totals").options(**props).load()
    got = got.toDF(*[c.lower() for c in got.columns])
    assert rows_of(got) == rows_of(feed.sensor_totals_upsert(spark, base))
    out = str(tmp_path / "quarantine")
    _run_all(jobs.to_parquet(jobs.feed_quarantine_stream(stream_table(spark, src, "feed_records")), out,
                             str(tmp_path / "ck2")))
    assert rows_of(spark.read.parquet(out)) == rows_of(feed.merged_feed(spark, base)[1])


def test_behavior_ingest_stream_is_repeatable(spark, data_dir, tmp_path):
    from tidewater.plans import traffic
    base = os.path.join(data_dir, "odd")
    src = _folder(spark, base, "user_behavior", tmp_path)
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "bad")
    for run in range(2):
        _run_all(jobs.behavior_ingest_stream(stream_table(spark, src, "user_behavior"), table, quarantine,
                                             str(tmp_path / "ck")))
    clean = spark.read.parquet(table).drop("batch")
    bad = spark.read.parquet(quarantine).drop("batch")
    assert rows_of(clean) == rows_of(traffic.behavior_log_ingest(spark, base))
    total = spark.read.parquet(os.path.join(base, "user_behavior.parquet")).count()
    assert clean.count() + bad.count() == total
    assert clean.join(bad, "seq").count() == 0


def test_sql_declared_csv_export_appends(spark, data_dir, tmp_path):
    from tidewater.plans import feed
    base = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "export")
    rows = feed.export_sensor_csv(spark, base, target, table="export_a")
    feed.export_sensor_csv(spark, base, target, table="export_a")
    back = spark.read.schema("id string, ts long, vc int").csv(target)
    assert rows_of(back) == sorted(rows_of(rows) * 2)


def test_delayed_alerts_stream_matches_batch(spark, tables, tmp_path):
    # Made-up readings in time order, some above the limit, with a repeated instant.
    rows = [(i, f"s{i % 2}", 1000 * (i // 2), 25 if i % 3 else 10) for i in range(40)]
    base = tables(sensor_readings=rows)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(src)
    for k in range(3):
        _run_all(jobs.to_parquet(jobs.delayed_alerts_stream(stream_table(spark, src, "sensor_readings")), out, ck))
        # A far-future high reading of another sensor lets every earlier alert fire.
        flush = [(1000 + k, "flush", 10_000_000 + k, 99)]
        spark.createDataFrame(flush, SCHEMAS["sensor_readings"]).write.mode("append").parquet(src)
    from tidewater.plans import sensor_ops
    got = sorted((r.id, int(r.alert_time.timestamp() * 1000), r.trigger_count)
                 for r in spark.read.parquet(out).where("id <> 'flush'").collect())
    expected = sorted((r.id, r.alert_ts, r.trigger_count) for r in sensor_ops.delayed_high_alerts(spark, base).collect())
    assert got == expected
