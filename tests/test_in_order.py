"""Streams worked through in time order, with deadlines. All events are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.plans.sensor_ops import sustained_rise
from tidewater.sources.tables import SCHEMAS, follow_table, stream_table
from tidewater.streaming import in_order
from tidewater.streaming.jobs import to_parquet


@pytest.fixture
def log(spark, tmp_path):
    """A stream to which events are added file by file; each call returns all results so far."""
    spark.conf.set("spark.sql.shuffle.partitions", "2")

    def run(table, job, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = stream_table(spark, str(tmp_path / "log"), table)
        in_order.use_disk_state(stream)
        to_parquet(job(stream), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        return sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect()))

    yield run
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")


def test_rises_alert_when_the_watermark_passes_their_deadline(spark, log):
    rnd = random.Random(7)
    rows = [(seq, rnd.choice("ab"), seq * 40 + rnd.randrange(300), rnd.choice([None, 3, 4, 5, 6])) for seq in range(400)]
    job = lambda readings: in_order.rises(readings, span_ms=200, delay_ms=500)
    for end in (150, 151, 400):
        seen = rows[:end]
        last = max(r[2] for r in seen) - 500
        want = sustained_rise(spark.createDataFrame(rows, SCHEMAS["sensor_readings"]), 200).where(F.col("alert_ts") <= last)
        assert log("sensor_readings", job, rows[:end] if end == 150 else rows[150:151] if end == 151 else rows[151:]) == sorted(map(tuple, want.collect()))
    quiet = log("sensor_readings", job, [(999, "c", 10**6, 1)])
    assert quiet == sorted(map(tuple, sustained_rise(spark.createDataFrame(rows, SCHEMAS["sensor_readings"]), 200).collect()))


def test_orders_time_out_while_the_log_runs(log):
    job = lambda events: in_order.unpaid_orders(events, within_s=100, delay_ms=50_000)
    event = lambda seq, order, kind, ts: (seq, order, kind, None, ts)
    assert log("order_events", job, [event(1, 1, "pay", 1010), event(2, 1, "create", 1000), event(3, 2, "create", 1000), event(4, 3, "pay", 1005),
                                     event(5, 4, "create", 1000), event(6, 9, "create", 1149)]) == [(3, "no_create", 4, 1005)]
    assert log("order_events", job, [event(7, 4, "pay", 1100), event(8, 9, "create", 1160)]) == [
        (2, "timeout", 3, 1000), (3, "no_create", 4, 1005), (4, "no_create", 7, 1100), (4, "timeout", 5, 1000)]


ORDERS = ("order_events", in_order.unpaid_orders, [(n, n, "create", None, 1000) for n in range(60)])
SENSORS = ("sensor_readings", in_order.rises, [(n, f"s{n}", 1000, 5) for n in range(60)])


@pytest.mark.parametrize("table, job, rows", [ORDERS, SENSORS])
def test_keys_share_their_state(spark, tables, tmp_path, monkeypatch, table, job, rows):
    monkeypatch.setattr(in_order, "GROUPS", 2, raising=False)
    stream = follow_table(spark, tables(**{table: rows}), table)
    in_order.use_disk_state(stream)
    query = to_parquet(job(stream), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] < 20


def test_events_travel_in_one_pack_per_group(spark):
    rows = [{"group": n % 3 // 2, "key": f"s{n % 3}", "at": n, "vc": n % 5} for n in range(3000)]
    schema = StructType.fromDDL("key string, at long, vc int")
    packs = [p for b in in_order._packs(iter(pa.RecordBatch.from_pylist(rows[i:i + 100]) for i in range(0, 3000, 100)), schema) for p in b.to_pylist()]
    assert [(p["group"], p["latest"]) for p in packs] == [(0, 2998), (1, 2999)]
    got = [e | {"group": p["group"]} for p in packs for e in in_order._unpacked((p["events"],)).to_pylist()]
    assert sorted(got, key=lambda e: e["at"]) == rows


def test_a_late_reading_is_left_out_of_a_pack_with_newer_ones(log):
    job = lambda readings: in_order.rises(readings, span_ms=200, delay_ms=500)
    assert log("sensor_readings", job, [(1, "a", 1000, 5), (2, "a", 10_000, 5)]) == [("a", 1200)]
    assert log("sensor_readings", job, [(3, "a", 1100, 1), (4, "a", 20_000, 5)]) == [("a", 1200), ("a", 10_200)]
