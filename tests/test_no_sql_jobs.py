"""Jobs whose answer is not a fixed table: checked by their stated properties."""

import os

from tidewater.plans import sensor_ops, sensor_patterns, traffic, words


def test_approximate_visitors_within_bound(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {r.window_start: r.uv_count for r in traffic.hourly_unique_visitors(spark, base).collect()}
    approx = {r.window_start: r.uv_estimate for r in traffic.hourly_unique_visitors_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for w, n in exact.items():
        assert abs(approx[w] - n) <= 0.05 * n + 2


def test_approximate_visitors_ignore_partitioning(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    a = sorted(traffic.hourly_unique_visitors_approx(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(traffic.hourly_unique_visitors_approx(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_wall_clock_jobs_cover_every_row(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    stamped = sensor_ops.ingest_time_stamp(spark, base)
    assert stamped.where("ingest_time IS NULL").count() == 0
    assert stamped.count() == spark.read.parquet(os.path.join(base, "sensor_readings.parquet")).count()
    total = words.word_count(spark, base).groupBy().sum("word_count").collect()[0][0]
    for fn in (words.proctime_tumbling_word_count, words.proctime_session_word_count):
        assert fn(spark, base).groupBy().sum("word_count").collect()[0][0] == total
    sliding = words.proctime_sliding_word_count(spark, base).groupBy().sum("word_count").collect()[0][0]
    assert total * 2 <= sliding <= total * 3
    alerts = sensor_ops.processing_time_alerts(spark, base)
    high = spark.read.parquet(os.path.join(base, "sensor_readings.parquet")).where("vc > 20")
    assert alerts.groupBy().sum("trigger_count").collect()[0][0] == high.count()


def test_greedy_runs_against_brute_force(spark, tables):
    # Made-up readings: runs of spikes of several lengths, followed by various levels.
    levels = [120, 130, 50, 5, 110, 45, 140, 150, 160, 99, 101, 102, 10, 130, 140, None, 150, 200, 60]
    rows = [(i, "s1", 1000 * i, v) for i, v in enumerate(levels)]
    base = tables(sensor_readings=rows)
    got = sorted(tuple(r.match_seqs) for r in sensor_patterns.pattern_greedy_spikes_next_level(spark, base).collect())
    expected, i = [], 0
    while i < len(levels):
        if levels[i] is not None and levels[i] >= 100:
            j = i
            while j + 1 < len(levels) and levels[j + 1] is not None and levels[j + 1] >= 100:
                j += 1
            nxt = j + 1
            if j - i + 1 >= 2 and nxt < len(levels) and levels[nxt] is not None and 40 <= levels[nxt] < 100:
                expected.append(tuple(range(i, j + 1)) + (nxt,))
            i = j + 1
        else:
            i += 1
    assert got == sorted(expected) and expected
