"""Tables that follow the shop's logs: each event once, visitors, abandoned carts and orders.

Every job reads its log as a stream and keeps its tables below ``folder``.  Called again with the
same folder, it takes in only what has arrived since.  Without one it starts anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.session import new_folder
from tidewater.sources.tables import follow_table
from tidewater.streaming.parts import PartTable, by_hash, each_batch

EVENT = ["ts", "user_id", "item_id", "category_id", "behavior"]

#: Events that a task holds at a time to find repeated ones.
EVENTS_PER_TASK = 100_000


def behavior_log_deduplicated(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every event of the behaviour log once, as first delivered, with the number of its deliveries.

    Deliveries of an event share its time, so a batch touches only the hours that its events fall in.  These are dealt
    out in order of time, to as many tasks as keep each one's share small, and written where they were compared.
    """
    folder = folder or new_folder(spark, "events")
    events = PartTable(spark, f"{folder}/events", "seq long, user_id long, item_id long, category_id int, behavior string, "
                       "ts long, delivery_count long", F.floor(F.col("ts") / 3600))

    def combined(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*EVENT).agg(F.min("seq").alias("seq"), F.sum("delivery_count").alias("delivery_count"))

    def once(rows: DataFrame) -> DataFrame:
        is_busy = ordered.busy_keys(rows, "ts", "user_id")
        if is_busy is not None:  # an event delivered millions of times would be one task's
            rows = rows.where(~is_busy).unionByName(combined(rows.where(is_busy)))
        return combined(rows.repartitionByRange(1 + rows.count() // EVENTS_PER_TASK, "ts", "user_id", "item_id"))

    each_batch(follow_table(spark, base, "user_behavior").withColumn("delivery_count", F.lit(1).cast("long")), folder,
               lambda rows, batch: events.merge(rows, batch, once, in_order=True))
    return events.read()


BEHAVIOR_LOG_DEDUPLICATED_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts, count(*) AS delivery_count
FROM user_behavior GROUP BY user_id, item_id, category_id, behavior, ts
"""


def category_audience(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Exact unique visitors per category, hour and day, and over all categories.

    An hour's visitors are kept as the bits of longs, each for 64 user ids in a row, so far-apart ids take no more room
    than a row each.  Days and totals come from joining these, not from the log.  All counts are made where a range
    of user ids lies, and only these are put together.
    """
    folder = folder or new_folder(spark, "audience")
    hours = PartTable(spark, f"{folder}/hours", "hour long, category_id int, users long, visitors long", F.col("hour"))
    views = (follow_table(spark, base, "user_behavior").where((F.col("behavior") == "pv") & F.col("user_id").isNotNull())
             .select(F.floor(F.col("ts") / 3600).alias("hour"), "category_id", "user_id"))
    visitors = F.bit_or("visitors").alias("visitors")

    def add(rows: DataFrame, batch: int) -> None:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("user_id").bitwiseAND(F.lit(63)).cast("int"))
        seen = rows.select("hour", "category_id", F.shiftright("user_id", 6).alias("users"), bit.alias("visitors"))
        hours.merge(seen, batch, lambda r: r.groupBy("hour", "category_id", "users").agg(visitors))

    each_batch(views, folder, add)
    kept = hours.read().repartition("users").withColumn("day", F.floor(F.col("hour") / 24))

    def counts(period: str, seconds: int, *category: str) -> DataFrame:
        """Visitors per period, and per category if one is given."""
        of = [F.col("category_id") if category else F.lit(None).cast("int").alias("category_id")]
        return (kept.groupBy(period, *category, "users").agg(visitors)
                .groupBy(period, *category).agg(F.sum(F.bit_count("visitors")).alias("visitor_count"))
                .select(F.lit(period).alias("period"), F.timestamp_seconds(F.col(period) * seconds).alias("period_start"),
                        F.lit(not category).alias("all_categories"), *of, "visitor_count"))

    parts = [counts(period, seconds, *category) for period, seconds in (("hour", 3600), ("day", 86_400)) for category in ((), ("category_id",))]
    return reduce(DataFrame.unionByName, parts)


CATEGORY_AUDIENCE_SQL = """
WITH v AS (SELECT period, ts - (ts % s + s) % s AS start, category_id, user_id
           FROM user_behavior, (VALUES ('hour', 3600), ('day', 86400)) AS p(period, s)
           WHERE behavior = 'pv' AND user_id IS NOT NULL)
SELECT period, make_timestamp(start * 1000000) AS period_start, false AS all_categories, category_id,
       count(DISTINCT user_id) AS visitor_count FROM v GROUP BY period, start, category_id
UNION ALL
SELECT period, make_timestamp(start * 1000000), true, NULL, count(DISTINCT user_id) FROM v GROUP BY period, start
"""


def left_carts(events: DataFrame, after_s: int = 1800) -> DataFrame:
    """Carts without a purchase or another item within ``after_s`` of their last item.

    ``events`` are the ``cart`` and ``buy`` rows.  A busy user's are cut by time, so no task holds them all.
    """
    buckets = ordered.order_buckets(events, "ts")
    near = ordered.with_neighbors(events, ["user_id"], ["ts", "seq"], buckets, ["behavior"], back=1, forward=1)
    before, after, ts = F.col("prev1"), F.col("next1"), F.col("ts")
    goes_on = F.coalesce((before["behavior"] == "cart") & (ts - before["ts"] < after_s), F.lit(False))
    added = near.where(F.col("behavior") == "cart").select(
        "user_id", "seq", "ts", "item_id", F.when(~goes_on, F.struct("ts", "seq")).alias("opens"),
        (after.isNull() | (after["ts"] - ts >= after_s)).alias("is_left"))
    return (ordered.running_aggregates(added, ["user_id"], ["ts", "seq"], buckets, [ordered.Running("cart", "max_struct", F.col("opens"))])
            .groupBy("user_id", "cart").agg(F.max("ts").alias("last"), F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                            F.bool_or("is_left").alias("is_left"))
            .where("is_left").select("user_id", F.timestamp_seconds("cart.ts").alias("opened_at"),
                                     F.timestamp_seconds(F.col("last") + after_s).alias("abandoned_at"), "item_ids"))


def abandoned_carts(spark: SparkSession, base: str, folder: str | None = None, is_over: bool = True) -> DataFrame:
    """Carts that were left for half an hour without a purchase.

    A batch works out anew the carts of the users' parts it touches, so late events correct them.
    While the log goes on (``is_over=False``), a cart is reported once any event is as late as its deadline.
    """
    folder = folder or new_folder(spark, "carts")
    part = by_hash("user_id")
    events = PartTable(spark, f"{folder}/events", "user_id long, ts long, seq long, behavior string, item_id long", part)
    carts = PartTable(spark, f"{folder}/carts", "user_id long, opened_at timestamp, abandoned_at timestamp, item_ids array<long>", part)
    clock = PartTable(spark, f"{folder}/clock", "latest long", F.lit(0))

    def add(rows: DataFrame, batch: int) -> None:
        clock.merge(rows.agg(F.max("ts").alias("latest")), batch, lambda r: r.agg(F.max("latest").alias("latest")))
        of_carts = rows.where(F.col("user_id").isNotNull() & F.col("behavior").isin("cart", "buy")).drop("category_id")
        present, parts = events.merge(of_carts, batch, lambda r: r)
        carts.replace(left_carts(present), batch, parts)

    each_batch(follow_table(spark, base, "user_behavior"), folder, add)
    if is_over:
        return carts.read()
    return carts.read().join(F.broadcast(clock.read()), F.col("abandoned_at") <= F.timestamp_seconds("latest")).drop("latest")


ABANDONED_CARTS_SQL = """
WITH e AS (
  SELECT *, lag(behavior) OVER w AS pb, lag(ts) OVER w AS pt, lead(ts) OVER w AS nt FROM user_behavior
  WHERE user_id IS NOT NULL AND behavior IN ('cart', 'buy') WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
c AS (SELECT *, sum(CASE WHEN pb = 'cart' AND ts - pt < 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts, seq) AS cart
      FROM e WHERE behavior = 'cart')
SELECT user_id, make_timestamp(min(ts) * 1000000) AS opened_at, make_timestamp((max(ts) + 1800) * 1000000) AS abandoned_at,
       list(DISTINCT item_id ORDER BY item_id) AS item_ids
FROM c GROUP BY user_id, cart HAVING bool_or(nt IS NULL OR nt - ts >= 1800)
"""


def order_ledger(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The present state of every order, from the order log and the payment provider's receipts.

    Three tables are kept: earliest times per transaction, where payments and receipts meet in
    either order; earliest times per order and transaction; and the ledger, one row per order.
    """
    folder = folder or new_folder(spark, "ledger")
    by_order = by_hash("order_id")
    transactions = PartTable(spark, f"{folder}/transactions", "tx_id string, order_id long, is_receipt boolean, ts long", by_hash("tx_id"))
    payments = PartTable(spark, f"{folder}/payments", "order_id long, is_paid boolean, tx_id string, created_at long, paid_at long, "
                         "is_confirmed boolean, confirmed_at long", by_order)
    ledger = PartTable(spark, f"{folder}/orders", "order_id long, status string, created_at timestamp, paid_at timestamp, "
                       "confirmed_at timestamp, payment_count long", by_order)
    nothing = F.lit(None).cast("long")
    is_pay, is_create = (F.coalesce(F.col("event_type") == kind, F.lit(False)) for kind in ("pay", "create"))
    log = follow_table(spark, base, "order_events").select("order_id", "event_type", "tx_id", "ts", F.lit(False).alias("is_receipt"))
    receipts = follow_table(spark, base, "receipts").select(
        nothing.alias("order_id"), F.lit(None).cast("string").alias("event_type"), "tx_id", "ts", F.lit(True).alias("is_receipt"))

    def add(rows: DataFrame, batch: int) -> None:
        paying = rows.where(F.col("tx_id").isNotNull() & (F.col("is_receipt") | is_pay)).select("tx_id", "order_id", "is_receipt", "ts")
        known, _ = transactions.merge(paying, batch, lambda r: r.groupBy("tx_id", "order_id", "is_receipt").agg(F.min("ts").alias("ts")))
        known = known.join(paying.select("tx_id").distinct(), "tx_id", "left_semi")
        confirmed = known.where("NOT is_receipt").select("tx_id", "order_id").join(known.where("is_receipt").select("tx_id", "ts"), "tx_id")
        news = rows.where("NOT is_receipt").select(
            "order_id", is_pay.alias("is_paid"), F.when(is_pay, F.col("tx_id")).alias("tx_id"), F.when(is_create, F.col("ts")).alias("created_at"),
            F.when(is_pay, F.col("ts")).alias("paid_at"), F.lit(False).alias("is_confirmed"), nothing.alias("confirmed_at")
        ).unionByName(confirmed.select(
            "order_id", F.lit(True).alias("is_paid"), "tx_id", nothing.alias("created_at"), nothing.alias("paid_at"),
            F.lit(True).alias("is_confirmed"), F.col("ts").alias("confirmed_at")))
        present, parts = payments.merge(news, batch, lambda r: r.groupBy("order_id", "is_paid", "tx_id").agg(
            F.min("created_at").alias("created_at"), F.min("paid_at").alias("paid_at"),
            F.bool_or("is_confirmed").alias("is_confirmed"), F.min("confirmed_at").alias("confirmed_at")))
        status = (F.when(~F.bool_or("is_paid"), "open").when(F.bool_and(~F.col("is_paid") | F.col("is_confirmed")), "confirmed")
                  .otherwise("unconfirmed"))
        ledger.replace(present.groupBy("order_id").agg(
            status.alias("status"), *(F.timestamp_seconds(F.min(c)).alias(c) for c in ("created_at", "paid_at", "confirmed_at")),
            F.count("tx_id").alias("payment_count")), batch, parts)

    each_batch(log.unionByName(receipts), folder, add)
    return ledger.read()


ORDER_LEDGER_SQL = """
WITH r AS (SELECT tx_id, min(ts) AS ts FROM receipts WHERE tx_id IS NOT NULL GROUP BY tx_id),
e AS (SELECT o.order_id, o.event_type, o.ts, o.tx_id, r.tx_id AS receipt, r.ts AS receipt_ts
      FROM order_events o LEFT JOIN r ON o.tx_id = r.tx_id AND o.event_type = 'pay')
SELECT order_id,
       CASE WHEN count(*) FILTER (event_type = 'pay') = 0 THEN 'open'
            WHEN count(*) FILTER (event_type = 'pay' AND receipt IS NULL) = 0 THEN 'confirmed' ELSE 'unconfirmed' END AS status,
       make_timestamp(min(ts) FILTER (event_type = 'create') * 1000000) AS created_at,
       make_timestamp(min(ts) FILTER (event_type = 'pay') * 1000000) AS paid_at,
       make_timestamp(min(receipt_ts) * 1000000) AS confirmed_at,
       count(DISTINCT tx_id) FILTER (event_type = 'pay') AS payment_count
FROM e GROUP BY order_id
"""
