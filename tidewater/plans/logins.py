"""Suspicious logins: rapid failures, guessed passwords and attacks that belong together.

Login events are (seq, user_id, ip, event_type 'success' or 'fail', ts in
epoch seconds).  Arrival order and event-time order disagree inside
guessing bursts, so both readings of "in a row" are offered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.components import components
from tidewater.session import cut
from tidewater.sources.tables import load_table

WITHIN_S = 2


def failure_pairs(logins: DataFrame, order: list[str], within_s: int = WITHIN_S,
                  absolute: bool = False) -> DataFrame:
    """Adjacent (previous, current) events of a user, both failures, less than ``within_s`` apart.

    A success between two failures breaks adjacency.  The user attacked
    throughout the log is split over tasks by the bucketed neighbour scan.
    """
    b = ordered.order_buckets(logins, order[0])
    nb = ordered.with_neighbors(logins, ["user_id"], order, b, ["seq", "ts", "event_type"], back=1)
    prev = F.col("prev1")
    gap = F.col("ts") - prev["ts"]
    close = (F.abs(gap) if absolute else gap) < within_s
    hit = nb.where((F.col("event_type") == "fail") & (prev["event_type"] == "fail") & close)
    return hit.select("user_id", prev["seq"].alias("first_seq"), F.col("seq").alias("second_seq"),
                      F.timestamp_seconds(prev["ts"]).alias("first_ts"),
                      F.timestamp_seconds("ts").alias("second_ts"))


def login_failures_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Two failures adjacent in arrival order, less than two seconds apart either way."""
    logins = load_table(spark, base, "login_events").select("seq", "user_id", "event_type", "ts")
    return failure_pairs(logins, ["seq"], absolute=True)


def login_failures_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Two failures adjacent in event-time order, less than two seconds apart."""
    logins = load_table(spark, base, "login_events").select("seq", "user_id", "event_type", "ts")
    return failure_pairs(logins, ["ts", "seq"])


_PAIRS = """
SELECT user_id, ps AS first_seq, seq AS second_seq, make_timestamp(pt * 1000000) AS first_ts,
       make_timestamp(ts * 1000000) AS second_ts
FROM (SELECT *, lag(seq) OVER w AS ps, lag(ts) OVER w AS pt, lag(event_type) OVER w AS pe
      FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY {order}))
WHERE event_type = 'fail' AND pe = 'fail' AND {gap} < 2
"""
LOGIN_FAILURES_BY_ARRIVAL_SQL = _PAIRS.format(order="seq", gap="abs(ts - pt)")
LOGIN_FAILURES_BY_TIME_SQL = _PAIRS.format(order="ts, seq", gap="ts - pt")


def failure_runs(logins: DataFrame, within_s: int = WITHIN_S) -> DataFrame:
    """Maximal runs of a user's failed logins, each less than ``within_s`` after the last.

    Events are in (ts, seq) order; any other event, or a gap of ``within_s`` or
    more, ends a run.  Runs are numbered by a running maximum of their start
    events, so an account attacked throughout is still split over tasks.
    Returns user_id, first and last (structs of ts and seq), next (the user's
    event after the run, or null) and fail_count.
    """
    order = ["ts", "seq"]
    b = ordered.order_buckets(logins, "ts")
    nb = ordered.with_neighbors(logins, ["user_id"], order, b, ["event_type"], back=1, forward=1)
    fail = F.col("event_type") == "fail"
    continues = ((F.col("prev1.event_type") == "fail") & (F.col("ts") - F.col("prev1.ts") < within_s))
    starts = nb.withColumn("_start", F.when(fail & ~F.coalesce(continues, F.lit(False)),
                                            F.struct("ts", "seq"))).drop("prev1")
    runs = ordered.running_aggregates(starts, ["user_id"], order, b,
                                      [ordered.Running("first", "max_struct", F.col("_start"))])
    event = F.struct("ts", "seq")
    return (runs.where(fail).groupBy("user_id", "first")
            .agg(F.max(event).alias("last"), F.max_by("next1", event).alias("next"),
                 F.count(F.lit(1)).alias("fail_count")))


def login_attack_bursts(spark: SparkSession, base: str, within_s: int = WITHIN_S,
                        min_failures: int = 2) -> DataFrame:
    """One row per run of at least ``min_failures`` rapid failures, see :func:`failure_runs`."""
    logins = load_table(spark, base, "login_events").select("seq", "user_id", "event_type", "ts")
    return failure_runs(logins, within_s).where(F.col("fail_count") >= min_failures).select(
        "user_id", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"),
        F.timestamp_seconds("first.ts").alias("first_ts"), F.timestamp_seconds("last.ts").alias("last_ts"),
        "fail_count")


LOGIN_ATTACK_BURSTS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN event_type = 'fail' AND NOT coalesce(lag(event_type) OVER w = 'fail'
                 AND ts - lag(ts) OVER w < 2, false) THEN 1 ELSE 0 END AS brk
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, seq) AS bid FROM g)
SELECT user_id, arg_min(seq, (ts, seq)) AS first_seq, arg_max(seq, (ts, seq)) AS last_seq,
       make_timestamp(min(ts) * 1000000) AS first_ts, make_timestamp(max(ts) * 1000000) AS last_ts,
       count(*) AS fail_count
FROM s WHERE event_type = 'fail' GROUP BY user_id, bid HAVING count(*) >= 2
"""


def guessed_logins(spark: SparkSession, base: str, within_s: int = WITHIN_S,
                   min_failures: int = 2) -> DataFrame:
    """Accounts probably broken into: a success right after a run of rapid failures.

    The success is the user's next event after the run and comes less than
    ``within_s`` after its last failure.  Every failure of the run counts.
    """
    logins = load_table(spark, base, "login_events").select("seq", "user_id", "event_type", "ts")
    broken = ((F.col("fail_count") >= min_failures) & (F.col("next.event_type") == "success")
              & (F.col("next.ts") - F.col("last.ts") < within_s))
    return failure_runs(logins, within_s).where(broken).select(
        "user_id", F.col("next.seq").alias("success_seq"), F.timestamp_seconds("next.ts").alias("success_time"),
        F.timestamp_seconds("first.ts").alias("first_failure_time"), F.col("fail_count").alias("failure_count"))


GUESSED_LOGINS_SQL = """
WITH g AS (
  SELECT *, coalesce(lag(event_type) OVER w = 'fail' AND ts - lag(ts) OVER w < 2, false) AS joined
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT *, sum(CASE WHEN joined THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts, seq) AS run FROM g)
SELECT user_id, max(seq) FILTER (event_type = 'success') AS success_seq,
       make_timestamp(max(ts) FILTER (event_type = 'success') * 1000000) AS success_time,
       make_timestamp(min(ts) * 1000000) AS first_failure_time, count(*) FILTER (event_type = 'fail') AS failure_count
FROM s GROUP BY user_id, run
HAVING count(*) FILTER (event_type = 'success') = 1 AND count(*) FILTER (event_type = 'fail') >= 2
"""


def attack_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose failed logins share addresses, directly or through other accounts.

    Every address ties its accounts to the smallest of them, so an address
    that attacks many accounts gives one link each, not all pairs.  Campaigns
    are the connected components of these links, named by their smallest
    account.  Failures without an address tie nothing and are left out.
    """
    logins = load_table(spark, base, "login_events").select("user_id", "ip", "event_type")
    seen = cut(logins.where((F.col("event_type") == "fail") & F.col("ip").isNotNull())
               .select("user_id", "ip").distinct())
    addresses = seen.groupBy("ip").agg(F.min("user_id").alias("lowest"))
    groups = components(seen.join(addresses, "ip").select("user_id", "lowest"))
    campaign = F.coalesce("root", "user_id")
    accounts = (seen.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left")
                .select("user_id", campaign.alias("campaign_id")))
    address_counts = (addresses.withColumnRenamed("lowest", "user_id").join(accounts, "user_id")
                      .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("address_count")))
    account_counts = accounts.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("account_count"))
    return (accounts.join(account_counts.join(address_counts, "campaign_id"), "campaign_id")
            .select("user_id", "campaign_id", "account_count", "address_count"))


ATTACK_CAMPAIGNS_SQL = """
WITH RECURSIVE seen AS (SELECT DISTINCT user_id, ip FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL),
reach AS (
  SELECT user_id, user_id AS other FROM seen
  UNION
  SELECT r.user_id, b.user_id FROM reach r JOIN seen a ON a.user_id = r.other JOIN seen b ON a.ip = b.ip),
campaign AS (SELECT user_id, min(other) AS campaign_id, count(*) AS account_count FROM reach GROUP BY user_id)
SELECT user_id, campaign_id, account_count, address_count
FROM campaign JOIN (SELECT campaign_id, count(DISTINCT ip) AS address_count
                    FROM campaign JOIN seen USING (user_id) GROUP BY campaign_id) USING (campaign_id)
"""
