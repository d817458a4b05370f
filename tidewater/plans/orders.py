"""Order lifecycle jobs: session status, timeouts and payment reconciliation.

Order events are (seq, order_id, event_type 'create' or 'pay', tx_id, ts in
epoch seconds).  A pay may arrive before its create, and some orders are
paid late, twice, or never.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered, patterns, windows
from tidewater.session import new_folder
from tidewater.sources.files import deliver
from tidewater.sources.tables import follow_table, load_table
from tidewater.streaming import in_order, jobs

ORDER = ["ts", "seq"]
SESSION_GAP_S = 1800
PAY_WITHIN_S = 1800


def order_events(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "order_events")


def order_session_status(spark: SparkSession, base: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Classify each order's event sessions as paid, late_pay or no_create.

    Sessions are runs of an order's events at most ``gap_s`` apart.  A session
    of exactly two events is paid.  Otherwise a session opened by a create is
    remembered silently, and a session opened by a pay is late_pay when an
    earlier session of the order was remembered, else no_create.
    """
    ev = order_events(spark, base).select("seq", "order_id", "event_type", "ts")
    b = ordered.single_bucket()
    s = windows.sessions(ev, ["order_id"], "ts", "seq", gap_s, b)
    per = (s.groupBy("order_id", "_session")
           .agg(F.count(F.lit(1)).alias("event_count"), F.max("ts").alias("_last"),
                F.min_by("event_type", F.struct("ts", "seq")).alias("_first_type")))
    remembered = (F.col("event_count") != 2) & (F.col("_first_type") == "create")
    earlier = Window.partitionBy("order_id").orderBy("_session").rowsBetween(Window.unboundedPreceding, -1)
    flagged = per.withColumn("_seen", F.max(remembered.cast("int")).over(earlier))
    status = (F.when(F.col("event_count") == 2, F.lit("paid"))
              .when(F.col("_first_type") == "pay",
                    F.when(F.col("_seen") == 1, F.lit("late_pay")).otherwise(F.lit("no_create"))))
    out = flagged.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("order_id", F.timestamp_seconds("_session").alias("session_start"),
                      F.timestamp_seconds(F.col("_last") + gap_s).alias("session_end"),
                      "event_count", "status")


ORDER_SESSION_STATUS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS brk
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY order_id ORDER BY ts, seq) AS sid FROM g),
p AS (SELECT order_id, sid, min(ts) AS s0, max(ts) AS s1, count(*) AS event_count,
             arg_min(event_type, (ts, seq)) AS first_type FROM s GROUP BY order_id, sid),
f AS (SELECT *, max(CASE WHEN event_count <> 2 AND first_type = 'create' THEN 1 ELSE 0 END)
                 OVER (PARTITION BY order_id ORDER BY sid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM p)
SELECT order_id, make_timestamp(s0 * 1000000) AS session_start, make_timestamp((s1 + 1800) * 1000000) AS session_end,
       event_count,
       CASE WHEN event_count = 2 THEN 'paid' WHEN seen = 1 THEN 'late_pay' ELSE 'no_create' END AS status
FROM f WHERE event_count = 2 OR first_type = 'pay'
"""


def order_timeout_reports(spark: SparkSession, base: str,
                          within_s: int = PAY_WITHIN_S) -> tuple[DataFrame, DataFrame]:
    """(timed-out creates, pays without a create) as two outputs.

    The pattern is an optional create immediately followed by a pay less than
    ``within_s`` later; a match uses up both events.  A create whose next
    event is a later pay, or that has no next event, timed out; a create
    followed by another create is dropped silently.  A pay that is not the
    second half of a match has no create.
    """
    ev = order_events(spark, base).select("seq", "order_id", "event_type", "ts")
    b = ordered.single_bucket()
    nb = ordered.with_neighbors(ev, ["order_id"], ORDER, b, ["event_type"], back=1, forward=1)
    is_create, is_pay = F.col("event_type") == "create", F.col("event_type") == "pay"
    nxt, prv = F.col("next1"), F.col("prev1")
    timed_out = is_create & (nxt.isNull() | ((nxt["event_type"] == "pay")
                                             & (nxt["ts"] - F.col("ts") >= within_s)))
    matched = prv.isNotNull() & (prv["event_type"] == "create") & (F.col("ts") - prv["ts"] < within_s)
    no_create = is_pay & ~matched

    def report(cond, status):
        return nb.where(cond).select("order_id", F.lit(status).alias("status"), "seq",
                                     F.timestamp_seconds("ts").alias("ts"))

    return report(timed_out, "timeout"), report(no_create, "no_create")


def order_timeouts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Unpaid orders and pays without a create, each written to an output of its own, here together."""
    timeouts, unmatched = order_timeout_reports(spark, base)
    written = deliver({"timeouts": timeouts, "no_create": unmatched}, folder)
    return written["timeouts"].unionByName(written["no_create"])


ORDER_TIMEOUTS_SQL = """
WITH n AS (
  SELECT *, lead(event_type) OVER w AS nt, lead(ts) OVER w AS nts,
            lag(event_type) OVER w AS pt, lag(ts) OVER w AS pts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, 'timeout' AS status, seq, make_timestamp(ts * 1000000) AS ts FROM n
WHERE event_type = 'create' AND (nt IS NULL OR (nt = 'pay' AND nts - ts >= 1800))
UNION ALL
SELECT order_id, 'no_create' AS status, seq, make_timestamp(ts * 1000000) AS ts FROM n
WHERE event_type = 'pay' AND NOT coalesce(pt = 'create' AND ts - pts < 1800, false)
"""


def unpaid_order_watch(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Unpaid orders and pays without a create, reported while the log runs, each kind to an output of its own.

    The log is read as a stream; a report comes once the watermark, half an hour behind the latest event, has passed the
    order's deadline or the pay.  ``folder`` holds the outputs and the progress; name that of a stopped run to resume it.
    """
    folder = folder or new_folder(spark, "unpaid")
    events = follow_table(spark, base, "order_events")
    in_order.use_disk_state(events)
    reports = in_order.unpaid_orders(events, PAY_WITHIN_S)
    kinds = {"timeouts": F.col("status") == "timeout", "no_create": F.col("status") == "no_create"}
    jobs.outputs_to_parquet(reports, kinds, folder).awaitTermination()
    seen = [spark.read.schema(reports.schema).parquet(f"{folder}/{kind}") for kind in kinds]
    return seen[0].unionByName(seen[1]).select("order_id", "status", "seq", F.timestamp_seconds("ts").alias("ts"))


UNPAID_ORDER_WATCH_SQL = """
WITH n AS (
  SELECT *, lead(ts) OVER w AS nts, lag(event_type) OVER w AS pt, lag(ts) OVER w AS pts, max(ts) OVER () - 1800 AS passed
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, 'timeout' AS status, seq, make_timestamp(ts * 1000000) AS ts FROM n
WHERE event_type = 'create' AND ts + 1800 <= least(coalesce(nts, passed), passed)
UNION ALL
SELECT order_id, 'no_create' AS status, seq, make_timestamp(ts * 1000000) AS ts FROM n
WHERE event_type = 'pay' AND ts <= passed AND NOT coalesce(pt = 'create' AND ts - pts < 1800, false)
"""


def reconcile(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Inner equi-join of payments and provider receipts on transaction id.

    Every (payment, receipt) pair with equal tx_id is a row, so repeated
    receipts or repeated pays give repeated pairs.  Spark picks a broadcast
    or sort-merge join from the measured sizes, and adaptive execution
    splits a transaction id that turns out to be skewed.
    """
    p = payments.select("order_id", "tx_id", F.col("seq").alias("pay_seq"),
                        F.timestamp_seconds("ts").alias("pay_ts"))
    r = receipts.select("tx_id", F.timestamp_seconds("ts").alias("receipt_ts"), "pay_channel")
    return p.join(r, "tx_id").select("order_id", "tx_id", "pay_seq", "pay_ts", "receipt_ts", "pay_channel")


def payments(orders: DataFrame) -> DataFrame:
    """Pay events that carry a transaction id; creates never match."""
    return orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull())


def payment_reconciliation(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Payments matched with provider receipts on transaction id, whichever comes first.

    Both logs are read as streams to their present end.  ``folder`` holds the
    pairs and what still waits for a partner; name that of a stopped run to
    resume it.  Either side may wait for ever, so both lie on the executors' disks.
    :func:`reconcile` joins finished tables.
    """
    folder = folder or new_folder(spark, "reconciliation")
    events = follow_table(spark, base, "order_events")
    in_order.use_disk_state(events)
    pairs = jobs.reconcile_stream(events, follow_table(spark, base, "receipts"))
    jobs.to_parquet(pairs, f"{folder}/pairs", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(pairs.schema).parquet(f"{folder}/pairs")


PAYMENT_RECONCILIATION_SQL = """
SELECT p.order_id, p.tx_id, p.seq AS pay_seq, make_timestamp(p.ts * 1000000) AS pay_ts,
       make_timestamp(r.ts * 1000000) AS receipt_ts, r.pay_channel
FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id
WHERE p.event_type = 'pay' AND p.tx_id IS NOT NULL
"""


def unmatched_payments(spark: SparkSession, base: str) -> DataFrame:
    """The two exception lists of reconciliation, in one table.

    ``missing_receipt``: pay events with a transaction id that no receipt
    carries; ``missing_payment``: receipts whose transaction id no pay event
    carries.  Anti-joins on tx_id, planned from measured sizes.
    """
    pays = payments(order_events(spark, base))
    receipts = load_table(spark, base, "receipts")
    no_receipt = pays.join(receipts.select("tx_id"), "tx_id", "left_anti").select(
        F.lit("missing_receipt").alias("status"), "tx_id", "order_id",
        F.timestamp_seconds("ts").alias("ts"), F.lit(None).cast("string").alias("pay_channel"))
    no_payment = receipts.join(pays.select("tx_id"), "tx_id", "left_anti").select(
        F.lit("missing_payment").alias("status"), "tx_id", F.lit(None).cast("long").alias("order_id"),
        F.timestamp_seconds("ts").alias("ts"), "pay_channel")
    return no_receipt.unionByName(no_payment)


UNMATCHED_PAYMENTS_SQL = """
SELECT 'missing_receipt' AS status, p.tx_id, p.order_id, make_timestamp(p.ts * 1000000) AS ts, NULL::VARCHAR AS pay_channel
FROM order_events p WHERE p.event_type = 'pay' AND p.tx_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.tx_id = p.tx_id)
UNION ALL
SELECT 'missing_payment' AS status, r.tx_id, NULL::BIGINT AS order_id, make_timestamp(r.ts * 1000000) AS ts, r.pay_channel
FROM receipts r WHERE NOT EXISTS (
  SELECT 1 FROM order_events p WHERE p.event_type = 'pay' AND p.tx_id IS NOT NULL AND p.tx_id = r.tx_id)
"""


def order_payment_latency(spark: SparkSession, base: str, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Seconds from create to pay for every order paid in time.

    A payment is matched as in :func:`order_timeout_reports`: a create whose
    very next event of the order is a pay less than ``within_s`` later.
    """
    paid = patterns.sequences(order_events(spark, base), ["order_id"], ORDER, ordered.single_bucket(), [
        patterns.Stage(F.col("event_type") == "create"), patterns.Stage(F.col("event_type") == "pay")], within=within_s)
    create, pay = F.col("events")[0], F.col("events")[1]
    return paid.select("order_id", create["seq"].alias("create_seq"), pay["seq"].alias("pay_seq"),
                       F.timestamp_seconds(create["ts"]).alias("create_ts"), (pay["ts"] - create["ts"]).alias("latency_s"))


ORDER_PAYMENT_LATENCY_SQL = """
SELECT order_id, seq AS create_seq, ns AS pay_seq, make_timestamp(ts * 1000000) AS create_ts, nts - ts AS latency_s
FROM (SELECT *, lead(event_type) OVER w AS nt, lead(ts) OVER w AS nts, lead(seq) OVER w AS ns
      FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
WHERE event_type = 'create' AND nt = 'pay' AND nts - ts < 1800
"""


def order_payment_latency_hourly(spark: SparkSession, base: str,
                                 percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact percentiles of the time from create to pay, per UTC hour of the create.

    Every create whose very next event of the order is a pay counts, however
    late the pay.  A percentile is the smallest latency that at least that
    share of the hour's latencies does not exceed.  Equal latencies are counted
    together first, so an hour sorts its different latencies, not its orders.
    """
    ev = order_events(spark, base).select("seq", "order_id", "event_type", "ts")
    nb = ordered.with_neighbors(ev, ["order_id"], ORDER, ordered.single_bucket(), ["event_type"], forward=1)
    hour = Window.partitionBy("_hour")
    counts = (nb.where((F.col("event_type") == "create") & (F.col("next1.event_type") == "pay"))
              .groupBy(windows.window_start(F.col("ts"), 3600).alias("_hour"),
                       (F.col("next1.ts") - F.col("ts")).alias("_latency"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_up_to", F.sum("_n").over(hour.orderBy("_latency")))
              .withColumn("_all", F.sum("_n").over(hour)))
    return (counts.groupBy("_hour")
            .agg(F.sum("_n").alias("pay_count"),
                 *[F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * p, F.col("_latency")))
                   .alias(f"p{p}_seconds") for p in percents])
            .withColumn("_hour", F.timestamp_seconds("_hour")).withColumnRenamed("_hour", "hour_start"))


ORDER_PAYMENT_LATENCY_HOURLY_SQL = """
WITH n AS (
  SELECT ts, event_type, lead(event_type) OVER w AS nt, lead(ts) OVER w - ts AS latency
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
r AS (SELECT ts - (ts % 3600 + 3600) % 3600 AS h, latency,
             row_number() OVER (PARTITION BY h ORDER BY latency) AS k, count(*) OVER (PARTITION BY h) AS n
      FROM n WHERE event_type = 'create' AND nt = 'pay')
SELECT make_timestamp(h * 1000000) AS hour_start, count(*) AS pay_count,
       min(latency) FILTER (k * 100 >= n * 50) AS p50_seconds,
       min(latency) FILTER (k * 100 >= n * 95) AS p95_seconds,
       min(latency) FILTER (k * 100 >= n * 99) AS p99_seconds
FROM r GROUP BY h
"""
