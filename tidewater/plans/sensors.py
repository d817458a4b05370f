"""Water-level sensor jobs: running aggregates, windows, frames and late data.

Readings are (seq, id, ts in epoch ms, vc).  Sensor ids are compared as exact
strings; ``vc`` may be null (counted as a row, never summed) and ``-1`` is a
fault code summed like any value.  "Arrival order" is ``seq``; "event-time
order" is (ts, seq).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.udfs import mean_of
from tidewater.operators import ordered, windows
from tidewater.operators.lateness import arrival_watermark, lateness_status
from tidewater.session import new_folder
from tidewater.sources.files import deliver
from tidewater.sources.tables import follow_table, load_table
from tidewater.streaming import jobs

KEY = ["id"]
ARRIVAL = ["seq"]
EVENT_TIME = ["ts", "seq"]


def readings(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "sensor_readings")


def _ms(col) -> F.Column:
    return F.timestamp_millis(col if not isinstance(col, str) else F.col(col))


# ---------------------------------------------------------------------------
# Running aggregates in arrival order
# ---------------------------------------------------------------------------

def sensor_running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running level total per sensor, carrying the sensor's first timestamp."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    out = ordered.running_aggregates(r, KEY, ARRIVAL, b, [
        ordered.Running("first_ts", "first", F.col("ts")),
        ordered.Running("vc_sum", "sum", F.col("vc").cast("long"))])
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "vc_sum")


SENSOR_RUNNING_SUM_SQL = """
SELECT seq, id, first_value(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_running_max_by(spark: SparkSession, base: str) -> DataFrame:
    """The whole reading holding the sensor's highest level so far; ties go to the latest."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    best = F.when(F.col("vc").isNotNull(), F.struct("vc", "seq", "ts"))
    out = ordered.running_aggregates(r, KEY, ARRIVAL, b, [ordered.Running("_m", "max_struct", best)])
    return out.select("seq", "id", F.col("_m.seq").alias("max_seq"),
                      F.col("_m.ts").alias("max_ts"), F.col("_m.vc").alias("max_vc"))


SENSOR_RUNNING_MAX_BY_SQL = """
SELECT seq, id, m.seq AS max_seq, m.ts AS max_ts, m.vc AS max_vc FROM (
  SELECT seq, id, max(CASE WHEN vc IS NOT NULL THEN {'vc': vc, 'seq': seq, 'ts': ts} END)
         OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM sensor_readings)
"""


def sensor_running_max_first_fields(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum level, keeping the first reading's timestamp."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    out = ordered.running_aggregates(r, KEY, ARRIVAL, b, [
        ordered.Running("first_ts", "first", F.col("ts")),
        ordered.Running("vc_max", "max", F.col("vc"))])
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "vc_max")


SENSOR_RUNNING_MAX_FIRST_FIELDS_SQL = """
SELECT seq, id, first_value(ts) OVER w AS ts, max(vc) OVER w AS vc_max
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Running mean level per sensor, from a running sum and count."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    out = ordered.running_aggregates(r, KEY, ARRIVAL, b, [
        ordered.Running("_s", "sum", F.col("vc").cast("long")),
        ordered.Running("_n", "count", F.col("vc"))])
    return out.select("seq", "id", (F.col("_s") / F.col("_n")).cast("double").alias("vc_avg"))


SENSOR_RUNNING_AVG_SQL = """
SELECT seq, id, CAST(sum(vc) OVER w AS DOUBLE) / count(vc) OVER w AS vc_avg
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def global_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running level total over all sensors together, in arrival order."""
    r = readings(spark, base).select("seq", "vc")
    b = ordered.order_buckets(r, "seq", min_buckets=spark.sparkContext.defaultParallelism)
    out = ordered.running_aggregates(r, [], ARRIVAL, b, [
        ordered.Running("vc_total", "sum", F.col("vc").cast("long"))])
    return out.select("seq", "vc_total")


GLOBAL_RUNNING_TOTAL_SQL = """
SELECT seq, CAST(sum(vc) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS vc_total
FROM sensor_readings
"""


def running_sum_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Retract-and-add change log of the per-sensor running total.

    The first non-null total is one addition; every later change is a
    retraction of the old total and an addition of the new one; readings that
    leave the total unchanged emit nothing.
    """
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    out = ordered.running_aggregates(r, KEY, ARRIVAL, b, [
        ordered.Running("vc_sum", "sum", F.col("vc").cast("long")),
        ordered.Running("_n", "count", F.col("vc"))])
    first = F.col("_n") == 1
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("vc_sum") - F.col("vc")).alias("v"))
    add = F.struct(F.lit(True).alias("is_add"), F.col("vc_sum").alias("v"))
    rows = (F.when(first, F.array(add))
            .when(F.col("vc") != 0, F.array(retract, add))
            .otherwise(F.array()))
    changes = out.where(F.col("vc").isNotNull()).select("seq", "id", F.explode(rows).alias("c"))
    return changes.select("seq", F.col("c.is_add").alias("is_add"), "id",
                          F.col("c.v").alias("vc_sum"))


RUNNING_SUM_CHANGELOG_SQL = """
WITH s AS (
  SELECT seq, id, vc,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cur,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS prev
  FROM sensor_readings)
SELECT seq, false AS is_add, id, prev AS vc_sum FROM s
  WHERE vc IS NOT NULL AND vc <> 0 AND prev IS NOT NULL
UNION ALL
SELECT seq, true AS is_add, id, cur AS vc_sum FROM s
  WHERE vc IS NOT NULL AND (prev IS NULL OR vc <> 0)
"""


def sensor_running_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct levels each sensor has reported so far, after every reading.

    Inside a (sensor, bucket) the set is a running ``collect_set``; the levels
    that are new in each earlier bucket are carried over from bucket to bucket.
    """
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    run = F.collect_set("vc")
    if b.count <= 1:
        w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        return r.select("seq", "id", F.array_sort(run.over(w)).alias("levels"))
    key = ["_id", ordered.BUCKET]
    d = r.withColumns({"_id": F.struct("id"), ordered.BUCKET: b.column})
    local = d.select("seq", "id", *key, run.over(
        Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)).alias("_here"))
    new = (d.groupBy("_id", "vc").agg(F.min(ordered.BUCKET).alias(ordered.BUCKET))
           .groupBy(*key).agg(F.collect_set("vc").alias("_new")))
    earlier = Window.partitionBy("_id").orderBy(ordered.BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = d.select(*key).distinct().join(new, key, "left").select(
        *key, F.flatten(F.collect_list("_new").over(earlier)).alias("_before"))
    return local.join(before, key).select("seq", "id", F.array_sort(F.array_union("_here", "_before")).alias("levels"))


SENSOR_RUNNING_DISTINCT_SQL = """
SELECT seq, id,
       coalesce(list_sort(list_distinct(list(vc) FILTER (WHERE vc IS NOT NULL) OVER (
         PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))),
         []::INTEGER[]) AS levels
FROM sensor_readings
"""

TOP3_SCHEMA = "seq long, id string, top3 array<int>"
SEED_SCHEMA = f"id string, {ordered.BUCKET} long, _seed array<int>"


def _bucket_seeds(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each bucket of one sensor, the top ``k`` values of all earlier buckets."""
    best: list[int] = []
    buckets, out = [], []
    for bucket, g in pdf.groupby(ordered.BUCKET, sort=True):
        buckets.append(int(bucket))
        out.append(list(best))
        vals = [int(v) for v in g["vc"].dropna()]
        best = sorted(best + vals, reverse=True)[:k]
    key = pdf["id"].iloc[0] if len(pdf) else None
    return pd.DataFrame({"id": [key] * len(buckets), ordered.BUCKET: buckets, "_seed": out})


def _running_top(pdf: pd.DataFrame, k: int, seed_col: str | None = None) -> pd.DataFrame:
    pdf = pdf.sort_values("seq")
    best: list[int] = []
    if seed_col is not None and len(pdf) and pdf[seed_col].iloc[0] is not None:
        best = sorted((int(x) for x in pdf[seed_col].iloc[0]), reverse=True)[:k]
    out = []
    for v in pdf["vc"].to_numpy(dtype=object):
        if v is not None and v == v:
            best.append(int(v))
            best.sort(reverse=True)
            del best[k:]
        out.append(list(best))
    return pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": pdf["id"].to_numpy(), "top3": out})


def sensor_running_top3(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """A sensor's ``k`` highest levels so far, highest first, duplicates kept.

    An ordered scan per (sensor, bucket) holding only ``k`` values, in pandas
    batches; the top ``k`` of earlier buckets seeds each bucket's scan.
    """
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    d = r.withColumn(ordered.BUCKET, b.column)
    if b.count > 1:
        bucket_top = (d.where(F.col("vc").isNotNull())
                      .withColumn("_rk", F.row_number().over(
                          Window.partitionBy("id", ordered.BUCKET).orderBy(F.col("vc").desc(), "seq")))
                      .where(F.col("_rk") <= k))
        # Seeds: the top k of all earlier buckets, from one ordered pass per
        # sensor over at most k + 1 summary rows per bucket.
        summary = (bucket_top.select("id", ordered.BUCKET, "vc")
                   .unionByName(d.select("id", ordered.BUCKET).distinct()
                                .withColumn("vc", F.lit(None).cast("int"))))

        def seeds(pdf: pd.DataFrame) -> pd.DataFrame:
            return _bucket_seeds(pdf, k)

        earlier = summary.groupBy("id").applyInPandas(seeds, SEED_SCHEMA)
        d = d.join(earlier, ["id", ordered.BUCKET], "left")
        seed = "_seed"
    else:
        d = d.withColumn("_seed", F.lit(None).cast("array<int>"))
        seed = "_seed"

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        return _running_top(pdf, k, seed)

    return (d.select("seq", "id", "vc", ordered.BUCKET, seed)
            .groupBy("id", ordered.BUCKET).applyInPandas(scan, TOP3_SCHEMA))


SENSOR_RUNNING_TOP3_SQL = """
SELECT seq, id,
       coalesce(list_slice(list_reverse_sort(list(vc) FILTER (WHERE vc IS NOT NULL) OVER (
         PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3),
         []::INTEGER[]) AS top3
FROM sensor_readings
"""


def count_window_sum(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    """Level total over each sensor's last ``size`` readings in arrival order."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    cw = windows.count_window(r, KEY, ARRIVAL, size, ["vc"], b)
    vals = F.transform("_cw", lambda x: x["vc"].cast("long"))
    total = F.aggregate(F.filter(vals, lambda v: v.isNotNull()), F.lit(None).cast("long"),
                        lambda acc, v: F.coalesce(acc, F.lit(0).cast("long")) + v)
    return cw.select("seq", "id", F.size("_cw").cast("int").alias("window_count"),
                     total.alias("vc_sum"))


COUNT_WINDOW_SUM_SQL = """
SELECT seq, id, CAST(count(*) OVER w AS INTEGER) AS window_count, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def consecutive_breach_alerts(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """Alert when a reading and the sensor's previous reading both exceed ``limit``."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "seq")
    p = ordered.with_neighbors(r, KEY, ARRIVAL, b, ["vc"], back=1)
    return (p.where((F.col("vc") > limit) & (F.col("prev1.vc") > limit))
            .select("seq", "id", "ts", "vc", F.col("prev1.vc").alias("prev_vc")))


CONSECUTIVE_BREACH_ALERTS_SQL = """
SELECT seq, id, ts, vc, prev_vc FROM (
  SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM sensor_readings)
WHERE vc > 10 AND prev_vc > 10
"""


def restartable_record_count(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Number of readings streamed in, every row included.

    ``folder`` holds the count and how far the log was read; name that of a
    stopped run to resume it.
    """
    folder = folder or new_folder(spark, "record-count")
    count = jobs.record_count_stream(follow_table(spark, base, "sensor_readings"))
    jobs.snapshot_to_parquet(count, f"{folder}/count", f"{folder}/checkpoint").awaitTermination()
    return jobs.read_snapshot(spark, f"{folder}/count").select("record_count")


RESTARTABLE_RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM sensor_readings"


def sensor_level_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor level total and reading count, through SQL over a named view."""
    readings(spark, base).createOrReplaceTempView("sensor_readings")
    return spark.sql("""
        SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS reading_count
        FROM sensor_readings GROUP BY id""")


SENSOR_LEVEL_TOTALS_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS reading_count
FROM sensor_readings GROUP BY id
"""


# ---------------------------------------------------------------------------
# Frames in event-time order
# ---------------------------------------------------------------------------

def range_window_sum(spark: SparkSession, base: str, lookback_ms: int = 2000) -> DataFrame:
    """Level total over the sensor's readings in ``[ts - 2 s, ts]``, ties included."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "ts")
    out = windows.range_frame(r, KEY, "ts", lookback_ms, b,
                              {"vc_sum": F.sum(F.col("vc").cast("long"))})
    return out.select("seq", "id", "ts", "vc_sum")


RANGE_WINDOW_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts
       RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def rows_cumulative_sum(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative level total row by row in (ts, seq) order."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "ts")
    out = ordered.running_aggregates(r, KEY, EVENT_TIME, b, [
        ordered.Running("vc_sum", "sum", F.col("vc").cast("long"))])
    return out.select("seq", "id", "ts", "vc_sum")


ROWS_CUMULATIVE_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def rows_pair_sum(spark: SparkSession, base: str) -> DataFrame:
    """Each reading's level plus the previous reading's, in (ts, seq) order."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "ts")
    p = ordered.with_neighbors(r, KEY, EVENT_TIME, b, ["vc"], back=1)
    cur, prev = F.col("vc").cast("long"), F.col("prev1.vc").cast("long")
    total = F.when(cur.isNull(), prev).when(prev.isNull(), cur).otherwise(cur + prev)
    return p.select("seq", "id", "ts", total.alias("vc_sum"))


ROWS_PAIR_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
       ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


def range_cumulative_sum(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative level total by timestamp; readings tied at ts share one total.

    A range frame over ts inside each (sensor, time bucket), plus the totals
    of earlier buckets; tied readings always share a bucket.
    """
    r = readings(spark, base)
    b = ordered.order_buckets(r, "ts")
    run = ordered.running_aggregates(r, KEY, ["ts"], b,
                                     [ordered.Running("vc_sum", "sum", F.col("vc").cast("long"))], ties=True)
    return run.select("seq", "id", "ts", "vc_sum")


RANGE_CUMULATIVE_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings
"""


# ---------------------------------------------------------------------------
# Event-time windows
# ---------------------------------------------------------------------------

def _window_sums(df: DataFrame, size: int) -> DataFrame:
    return (windows.tumble(df, "ts", size)
            .groupBy("id", "_ws")
            .agg(windows.null_sum(F.col("vc")).alias("vc_sum"),
                 F.count(F.lit(1)).alias("reading_count"))
            .select("id", _ms("_ws").alias("window_start"),
                    _ms(F.col("_ws") + size).alias("window_end"), "vc_sum", "reading_count"))


def tumbling_window_sum(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Level total and reading count per sensor and five-second window."""
    return _window_sums(readings(spark, base), size_ms)


def _tumble_sql(size: int, aggs: str, where: str = "", table: str = "sensor_readings") -> str:
    return f"""
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size}) * 1000) AS window_end,
       {aggs}
FROM (SELECT *, ts - (ts % {size} + {size}) % {size} AS ws FROM {table}) {where}
GROUP BY id, ws
"""


TUMBLING_WINDOW_SUM_SQL = _tumble_sql(
    5000, "CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS reading_count")


def window_avg_8s(spark: SparkSession, base: str, size_ms: int = 8000) -> DataFrame:
    """Mean level per sensor and eight-second window."""
    return (windows.tumble(readings(spark, base), "ts", size_ms)
            .groupBy("id", "_ws").agg(mean_of(F.col("vc")).alias("vc_avg"))
            .select("id", _ms("_ws").alias("window_start"),
                    _ms(F.col("_ws") + size_ms).alias("window_end"), "vc_avg"))


WINDOW_AVG_8S_SQL = _tumble_sql(8000, "CAST(sum(vc) AS DOUBLE) / count(vc) AS vc_avg")


def window_reading_lists(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Every reading of a sensor's window as one list ordered by (ts, seq)."""
    lists = (windows.tumble(readings(spark, base), "ts", size_ms)
             .groupBy("id", "_ws")
             .agg(F.array_sort(F.collect_list(F.struct("ts", "seq", "vc"))).alias("_l")))
    return lists.select(
        "id", _ms("_ws").alias("window_start"), _ms(F.col("_ws") + size_ms).alias("window_end"),
        F.transform("_l", lambda x: F.struct(x["seq"].alias("seq"), x["ts"].alias("ts"),
                                             x["vc"].alias("vc"))).alias("readings"))


WINDOW_READING_LISTS_SQL = _tumble_sql(
    5000, "list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY ts, seq) AS readings")


def window_min_max(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Lowest and highest level per window, each with the earliest reading holding it."""
    r = readings(spark, base).where(F.col("vc").isNotNull())
    agg = (windows.tumble(r, "ts", size_ms).groupBy("id", "_ws")
           .agg(F.min(F.struct("vc", "seq")).alias("_lo"),
                F.max(F.struct(F.col("vc"), (-F.col("seq")).alias("nseq"))).alias("_hi")))
    return agg.select("id", _ms("_ws").alias("window_start"),
                      _ms(F.col("_ws") + size_ms).alias("window_end"),
                      F.col("_lo.vc").alias("min_vc"), F.col("_hi.vc").alias("max_vc"),
                      F.col("_lo.seq").alias("min_seq"), (-F.col("_hi.nseq")).alias("max_seq"))


WINDOW_MIN_MAX_SQL = _tumble_sql(
    5000, "min(vc) AS min_vc, max(vc) AS max_vc, arg_min(seq, (vc, seq)) AS min_seq, "
    "arg_max(seq, (vc, -seq)) AS max_seq", where="WHERE vc IS NOT NULL")


def window_sum_with_total(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Per window: each sensor's level total plus a grand total row (grouping sets)."""
    t = windows.tumble(readings(spark, base), "ts", size_ms)
    g = t.groupingSets([["_ws", "id"], ["_ws"]], "_ws", "id").agg(
        windows.null_sum(F.col("vc")).alias("vc_sum"),
        (F.grouping("id") == 1).alias("is_total"))
    return g.select(_ms("_ws").alias("window_start"), _ms(F.col("_ws") + size_ms).alias("window_end"),
                    "id", "is_total", "vc_sum")


WINDOW_SUM_WITH_TOTAL_SQL = """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       id, grouping(id) = 1 AS is_total, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws FROM sensor_readings)
GROUP BY GROUPING SETS ((ws, id), (ws))
"""


def sliding_window_sum(spark: SparkSession, base: str, size_ms: int = 4000,
                       slide_ms: int = 2000) -> DataFrame:
    """Level total per sensor in four-second windows starting every two seconds."""
    h = windows.hop(readings(spark, base), "ts", size_ms, slide_ms)
    return (h.groupBy("id", "_ws")
            .agg(windows.null_sum(F.col("vc")).alias("vc_sum"), F.count(F.lit(1)).alias("reading_count"))
            .select("id", _ms("_ws").alias("window_start"), _ms(F.col("_ws") + size_ms).alias("window_end"),
                    "vc_sum", "reading_count"))


SLIDING_WINDOW_SUM_SQL = """
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS reading_count
FROM (SELECT *, ts - (ts % 2000 + 2000) % 2000 - 2000 * k AS ws FROM sensor_readings,
      (VALUES (0), (1)) AS ks(k))
GROUP BY id, ws
"""


def session_window_sum(spark: SparkSession, base: str, gap_ms: int = 2000) -> DataFrame:
    """Level total per sensor session; a session ends after a two-second silence."""
    r = readings(spark, base)
    b = ordered.order_buckets(r, "ts")
    s = windows.sessions(r, KEY, "ts", "seq", gap_ms, b)
    return (s.groupBy("id", "_session")
            .agg(F.max("ts").alias("_last"), windows.null_sum(F.col("vc")).alias("vc_sum"),
                 F.count(F.lit(1)).alias("reading_count"))
            .select("id", _ms("_session").alias("window_start"),
                    _ms(F.col("_last") + gap_ms).alias("window_end"), "vc_sum", "reading_count"))


SESSION_WINDOW_SUM_SQL = """
WITH g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 2000 THEN 1 ELSE 0 END AS brk
  FROM sensor_readings),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 2000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS reading_count
FROM s GROUP BY id, sid
"""


def cumulating_window_sum(spark: SparkSession, base: str, step_ms: int = 2000,
                          size_ms: int = 10000) -> DataFrame:
    """Level totals in windows that share a start and grow by two seconds to ten."""
    c = windows.cumulate(readings(spark, base), "ts", step_ms, size_ms)
    return (c.groupBy("id", "_ws", "_we").agg(windows.null_sum(F.col("vc")).alias("vc_sum"))
            .select("id", _ms("_ws").alias("window_start"), _ms("_we").alias("window_end"), "vc_sum"))


CUMULATING_WINDOW_SUM_SQL = """
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 2000 * j) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, ts - (ts % 10000 + 10000) % 10000 AS s FROM sensor_readings),
     (VALUES (1), (2), (3), (4), (5)) AS js(j)
WHERE s + 2000 * j > ts
GROUP BY id, s, j
"""


def window_level_rank(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Rank readings by level within each sensor's five-second window; ties share a rank.

    A rank is one more than the number of higher readings in the window.  Equal
    levels are counted together first, so a busy window sorts its different
    levels, not its readings.
    """
    r = windows.tumble(readings(spark, base).where(F.col("vc").isNotNull()), "ts", size_ms)
    higher = (Window.partitionBy("id", "_ws").orderBy(F.col("vc").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (r.groupBy("id", "_ws", "vc").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("rk", (1 + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("int")))
    return (r.join(ranks, ["id", "_ws", "vc"])
            .select("seq", "id", _ms("_ws").alias("window_start"), "vc", "rk"))


WINDOW_LEVEL_RANK_SQL = """
SELECT seq, id, make_timestamp(ws * 1000) AS window_start, vc,
       CAST(rank() OVER (PARTITION BY id, ws ORDER BY vc DESC) AS INTEGER) AS rk
FROM (SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws FROM sensor_readings WHERE vc IS NOT NULL)
"""


# ---------------------------------------------------------------------------
# Late data
# ---------------------------------------------------------------------------

def _with_lateness(spark: SparkSession, base: str, size_ms: int, delay_ms: int,
                   lateness_ms: int) -> DataFrame:
    r = readings(spark, base)
    marked = arrival_watermark(r, "seq", "ts", "_wm")
    t = windows.tumble(marked, "ts", size_ms)
    return t.withColumn("_status", lateness_status(F.col("_wm"), F.col("_ws") + size_ms,
                                                   delay_ms, lateness_ms))


def window_sum_drop_late(spark: SparkSession, base: str, size_ms: int = 5000,
                         delay_ms: int = 3000) -> DataFrame:
    """Five-second window totals with a 3 s watermark; rows of closed windows are dropped."""
    t = _with_lateness(spark, base, size_ms, delay_ms, 0).where(F.col("_status") == "on_time")
    return (t.groupBy("id", "_ws")
            .agg(windows.null_sum(F.col("vc")).alias("vc_sum"), F.count(F.lit(1)).alias("reading_count"))
            .select("id", _ms("_ws").alias("window_start"), _ms(F.col("_ws") + size_ms).alias("window_end"),
                    "vc_sum", "reading_count"))


_WM_SQL = """
(SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
 FROM sensor_readings)
"""

WINDOW_SUM_DROP_LATE_SQL = f"""
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS reading_count
FROM {_WM_SQL} WHERE wm IS NULL OR wm - 3000 < ws + 5000
GROUP BY id, ws
"""


def window_sum_allowed_lateness(spark: SparkSession, base: str, size_ms: int = 5000,
                                delay_ms: int = 3000, lateness_ms: int = 2000) -> DataFrame:
    """Window totals that stay open ``lateness_ms`` past the watermark for late rows."""
    t = _with_lateness(spark, base, size_ms, delay_ms, lateness_ms).where(F.col("_status") != "too_late")
    return (t.groupBy("id", "_ws")
            .agg(windows.null_sum(F.col("vc")).alias("vc_sum"), F.count(F.lit(1)).alias("reading_count"),
                 F.count(F.when(F.col("_status") == "late_accepted", 1)).alias("late_count"))
            .select("id", _ms("_ws").alias("window_start"), _ms(F.col("_ws") + size_ms).alias("window_end"),
                    "vc_sum", "reading_count", "late_count"))


WINDOW_SUM_ALLOWED_LATENESS_SQL = f"""
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS reading_count,
       count(*) FILTER (WHERE wm IS NOT NULL AND wm - 3000 >= ws + 5000) AS late_count
FROM {_WM_SQL} WHERE wm IS NULL OR wm - 3000 < ws + 5000 + 2000
GROUP BY id, ws
"""


def late_split(spark: SparkSession, base: str, size_ms: int = 5000,
               delay_ms: int = 3000) -> tuple[DataFrame, DataFrame]:
    """(window totals of on-time readings, late readings with the window they missed)."""
    t = _with_lateness(spark, base, size_ms, delay_ms, 0)
    main = (t.where(F.col("_status") == "on_time").groupBy("id", "_ws")
            .agg(windows.null_sum(F.col("vc")).alias("vc_sum"), F.count(F.lit(1)).alias("reading_count"))
            .select("id", _ms("_ws").alias("window_start"), _ms(F.col("_ws") + size_ms).alias("window_end"),
                    "vc_sum", "reading_count"))
    late = t.where(F.col("_status") != "on_time").select(
        "seq", "id", "ts", "vc", _ms(F.col("_ws") + size_ms).alias("window_end"))
    return main, late


def late_reading_split(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The late output: readings whose window had closed when they arrived. The window totals are written beside it."""
    totals, late = late_split(spark, base)
    return deliver({"totals": totals, "late": late}, folder)["late"]


LATE_READING_SPLIT_SQL = f"""
SELECT seq, id, ts, vc, make_timestamp((ws + 5000) * 1000) AS window_end
FROM {_WM_SQL} WHERE wm IS NOT NULL AND wm - 3000 >= ws + 5000
"""


# ---------------------------------------------------------------------------
# Readings far from the sensor's own recent level
# ---------------------------------------------------------------------------

def unusual_levels(spark: SparkSession, base: str, past_ms: int = 600_000, deviations: int = 3,
                   least: int = 10, fault: int = -1) -> DataFrame:
    """Readings more than ``deviations`` standard deviations from the sensor's last ten minutes.

    A reading's past is every reading of the sensor in ``[ts - past_ms, ts)``.
    It is kept as running totals: each reading adds itself just after its own
    time and takes itself out once ``past_ms`` have gone by, so the work does
    not grow with the readings that a past holds.  Totals are whole numbers,
    and so is the comparison; equal levels therefore have no deviation at all.
    """
    r = readings(spark, base).where(F.col("vc").isNotNull() & (F.col("vc") != fault))
    level = F.col("vc").cast("long")
    square = (level * level).cast("decimal(38,0)")

    def change(after: int, sign: int) -> Column:
        return F.struct((F.col("ts") + after).alias("at"), F.lit(sign).cast("long").alias("n"),
                        (level * sign).alias("total"), (square * sign).cast("decimal(38,0)").alias("squares"))

    look = F.struct(F.col("ts").alias("at"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("total"),
                    F.lit(0).cast("decimal(38,0)").alias("squares"))
    steps = r.select("*", F.explode(F.array(look, change(1, 1), change(past_ms + 1, -1))).alias("_c")).select(
        "seq", "id", "ts", "vc", "_c.*")
    past = ordered.running_aggregates(
        steps, ["id"], ["at"], ordered.order_buckets(steps, "at"),
        [ordered.Running(f"past_{c}", "sum", F.col(c)) for c in ("n", "total", "squares")], ties=True)
    n, total = (F.col(c).cast("decimal(38,0)") for c in ("past_n", "past_total"))
    off = level * n - total
    far = off * off > (n * F.col("past_squares") - total * total) * deviations ** 2
    return past.where((F.col("n") == 0) & (F.col("past_n") >= least) & far).select(
        "seq", "id", "ts", "vc", F.col("past_n").alias("past_count"),
        (F.col("past_total") / F.col("past_n")).alias("past_mean"))


UNUSUAL_LEVELS_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE vc IS NOT NULL AND vc <> -1),
p AS (SELECT *, count(*) OVER w AS n, CAST(sum(vc) OVER w AS HUGEINT) AS s,
             CAST(sum(CAST(vc AS BIGINT) * vc) OVER w AS HUGEINT) AS q
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING))
SELECT seq, id, ts, vc, n AS past_count, s / n AS past_mean
FROM p WHERE n >= 10 AND (vc * n - s) * (vc * n - s) > 9 * (n * q - s * s)
"""


# ---------------------------------------------------------------------------
# Lowest and highest level of the last moments
# ---------------------------------------------------------------------------

def recent_level_range(spark: SparkSession, base: str, past_ms: int = 2000, fault: int = -1) -> DataFrame:
    """Each reading with its sensor's lowest and highest level of the last two seconds, itself included.

    Time is cut into stretches as long as such a past. The past of a reading is then the beginning of its own stretch
    and the end of the one before, and both are running extremes: one over the stretch's readings in order of time,
    one against it.  Every reading is thus looked at twice, however many readings a past holds, and
    no task needs more of a sensor than one stretch.
    """
    length = past_ms + 1
    r = readings(spark, base).withColumn("_level", F.when(F.col("vc") != fault, F.col("vc"))).withColumn("_at", F.col("ts"))

    def extremes(order: Column) -> list[Column]:
        w = Window.partitionBy("id", "_stretch").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return [F.min("_level").over(w), F.max("_level").over(w)]

    low, high = extremes(F.col("_at"))
    begun = r.withColumn("_stretch", F.floor(F.col("_at") / length)).withColumns({"_low": low, "_high": high, "_asks": F.lit(False)})
    # A question for the end of the stretch before stands at the time from which that end counts.
    asked = begun.withColumns({"_at": F.col("ts") - past_ms, "_level": F.lit(None).cast("int"), "_asks": F.lit(True),
                               "_stretch": F.col("_stretch") - 1})
    before_low, before_high = extremes(F.col("_at").desc())
    both = begun.unionByName(asked).withColumns({"_before_low": before_low, "_before_high": before_high})
    return both.filter("_asks").select("seq", "id", "ts", "vc", F.least("_low", "_before_low").alias("min_vc"),
                                       F.greatest("_high", "_before_high").alias("max_vc"))


RECENT_LEVEL_RANGE_SQL = """
SELECT seq, id, ts, vc, min(CASE WHEN vc <> -1 THEN vc END) OVER w AS min_vc, max(CASE WHEN vc <> -1 THEN vc END) OVER w AS max_vc
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW)
"""


def sensor_level_series(spark: SparkSession, base: str, step_ms: int = 5000, longest_gap_ms: int = 60_000) -> DataFrame:
    """Every sensor's level at common instants, on straight lines between its readings.

    Gaps over ``longest_gap_ms`` stay empty, so a reading adds a bounded number of instants.
    """
    readings = (load_table(spark, base, "sensor_readings").where(F.col("vc") != -1)
                .groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc")))
    near = ordered.with_neighbors(readings, ["id"], ["ts"], ordered.order_buckets(readings, "ts"), ["vc"], forward=1)
    ts, after = F.col("ts"), F.col("next1")
    gap = after["ts"] - ts
    end = F.when(gap <= longest_gap_ms, after["ts"] - 1).otherwise(ts)
    first, last = F.ceil(ts / step_ms) * step_ms, F.floor(end / step_ms) * step_ms
    rows = near.where(first <= last).withColumn("at", F.explode(F.sequence(first, last, F.lit(step_ms).cast("long"))))
    is_reading = F.col("at") == ts
    return rows.select(
        "id", F.timestamp_millis("at").alias("instant"),
        F.when(is_reading, F.col("vc").cast("double")).otherwise(F.col("vc") + (after["vc"] - F.col("vc")) * (F.col("at") - ts) / gap).alias("level"),
        F.when(is_reading, F.lit(0)).otherwise(gap).cast("long").alias("gap_ms"))


SENSOR_LEVEL_SERIES_SQL = """
WITH r AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM sensor_readings WHERE vc <> -1 GROUP BY id, ts),
n AS (SELECT *, lead(ts) OVER w AS nts, lead(vc) OVER w AS nvc FROM r WINDOW w AS (PARTITION BY id ORDER BY ts)),
t AS (SELECT unnest(range((SELECT min(ts) // 5000 * 5000 FROM r), (SELECT max(ts) + 1 FROM r), 5000)) AS instant_ms)
SELECT id, make_timestamp(instant_ms * 1000) AS instant,
       CASE WHEN instant_ms = ts THEN vc::DOUBLE ELSE vc + (nvc - vc) * (instant_ms - ts) / (nts - ts) END AS level,
       CASE WHEN instant_ms = ts THEN 0 ELSE nts - ts END AS gap_ms
FROM n JOIN t ON instant_ms = ts OR (instant_ms > ts AND instant_ms < nts AND nts - ts <= 60000)
"""
