"""Row-level helpers and the as-of lookup's two plans."""

import time

from pyspark.sql import functions as F

from tidewater.operators import joins, transforms
from tidewater.sources import files
from tidewater.sources.tables import SCHEMAS, stream_table
from tidewater.streaming import jobs
from tests.helpers import rows_of


def test_as_of_plans_agree(spark):
    # Made-up events and rules, with tied rule times and events before the first rule.
    events = spark.createDataFrame([(i, 50 * i) for i in range(40)], "seq long, ts long")
    rules = spark.createDataFrame([(1, 100, "a"), (2, 100, "b"), (3, 700, None), (4, 1500, "c")],
                                  "change_id long, ts long, setting string")
    small = joins.as_of(events, rules, "ts", "ts", "change_id", "setting", "rule")
    scan = joins.as_of(events, rules, "ts", "ts", "change_id", "setting", "rule", broadcast_limit=0)
    assert rows_of(small) == rows_of(scan)
    got = {r.seq: r.rule for r in small.collect()}
    assert got[0] is None and got[2] == "b" and got[14] is None and got[30] == "c"


def test_row_level_helpers(spark):
    df = spark.createDataFrame([(1, 3), (2, 4)], "k long, v long")
    fm = transforms.flat_map(df, [F.col("v") + F.col("v"), F.col("v") * F.col("v")], ["k"])
    assert sorted((r.k, r.pos, r.value) for r in fm.collect()) == [(1, 0, 6), (1, 1, 9), (2, 0, 8), (2, 1, 16)]
    tagged = transforms.tag_route(df, [(F.col("v") > 3, "big"), (F.col("v") > 0, "small")], "none")
    assert sorted((r.k, r.route) for r in tagged.collect()) == [(1, "small"), (2, "big")]
    other = spark.createDataFrame([("x", 1.5)], "name string, w double")
    merged = transforms.co_map(df, other, [F.col("k").cast("string").alias("s")], [F.col("name").alias("s")])
    assert sorted(r.s for r in merged.collect()) == ["1", "2", "x"]
    assert transforms.union_all(df, df, df).count() == 6
    out = transforms.sql_over(spark, "SELECT sum(v) AS s FROM t WHERE k > 1", t=df)
    assert out.collect()[0].s == 4


def test_parse_delimited_flags_bad_lines(spark):
    # Made-up lines: good, short, non-numeric and with an empty level.
    lines = spark.createDataFrame([("s1,5,7",), ("s1,5",), ("s1,x,7",), ("s2,6,",)], "line string")
    parsed = files.parse_delimited(lines, SCHEMAS["sensor_readings"].__class__(
        [f for f in SCHEMAS["sensor_readings"].fields if f.name != "seq"]))
    got = {r.line: (r.valid, r.id, r.ts, r.vc) for r in parsed.collect()}
    assert got["s1,5,7"] == (True, "s1", 5, 7)
    assert not got["s1,5"][0] and not got["s1,x,7"][0]
    assert got["s2,6,"] == (True, "s2", 6, None)


def test_processing_time_alerts_fire_after_the_delay(spark, tmp_path):
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    rows = [(i, f"s{i % 2}", 1000 * i, 30 if i < 6 else 5) for i in range(10)]
    for part in (rows[:4], rows[4:]):
        spark.createDataFrame(part, SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(src)
    readings = stream_table(spark, src, "sensor_readings", max_files_per_trigger=1)
    start = time.time()
    # two files make two micro-batches: the second one comes while the first one's alerts are pending
    jobs.run_until_quiet(jobs.processing_time_alerts_stream(readings, delay_ms=8000), out, ck)
    got = spark.read.parquet(out).collect()
    assert sorted((r.id, r.trigger_count) for r in got) == [("s0", 1), ("s0", 2), ("s1", 1), ("s1", 2)]
    assert len({r.alert_time for r in got}) == 2 and time.time() - start >= 8
