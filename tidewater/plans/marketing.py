"""Ad-click fraud and app-store funnel counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import load_table

BLACKLIST_AT = 100


def click_blacklist(clicks: DataFrame, limit: int = BLACKLIST_AT) -> DataFrame:
    """Running click count per (user, ad), then one blacklist row, then silence.

    Clicks 1 to ``limit - 1`` emit their count, click ``limit`` emits status
    'blacklisted' and later clicks emit nothing; counts never reset.  As only
    the first ``limit`` clicks of a pair matter, every task drops a bot's other
    clicks before the shuffle.
    """
    in_order = Window.partitionBy("user_id", "ad_id").orderBy("seq")
    counted = clicks.withColumn("click_count", F.row_number().over(in_order).cast("long"))
    status = F.when(F.col("click_count") < limit, F.lit("count")).otherwise(F.lit("blacklisted"))
    return (counted.where(F.col("click_count") <= limit)
            .select("seq", "user_id", "ad_id", "click_count", status.alias("status")))


def ad_click_blacklist(spark: SparkSession, base: str) -> DataFrame:
    clicks = load_table(spark, base, "ad_clicks").select("seq", "user_id", "ad_id")
    return click_blacklist(clicks)


AD_CLICK_BLACKLIST_SQL = """
SELECT seq, user_id, ad_id, n AS click_count, CASE WHEN n < 100 THEN 'count' ELSE 'blacklisted' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS n FROM ad_clicks)
WHERE n <= 100
"""


def billable_ad_clicks(spark: SparkSession, base: str, limit: int = BLACKLIST_AT) -> DataFrame:
    """Clicks per ad and UTC day, split into billable ones and those of users blacklisted for the ad.

    A user's click number ``limit`` on an ad, in arrival order, and all later ones are blocked.  Only
    where that click lies has to be known, so every task drops a bot's later clicks before the shuffle.
    """
    clicks = load_table(spark, base, "ad_clicks").select("seq", "user_id", "ad_id", "ts")
    blocked_from = (click_blacklist(clicks, limit).where(F.col("status") == "blacklisted")
                    .select("user_id", "ad_id", F.col("seq").alias("_from")))
    is_billable = F.col("_from").isNull() | (F.col("seq") < F.col("_from"))
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int"))
    users = (clicks.join(blocked_from, ["user_id", "ad_id"], "left").groupBy("ad_id", day.alias("day"), "user_id")
             .agg(F.count("*").alias("clicks"), F.count_if(is_billable).alias("billable")))
    return users.groupBy("ad_id", "day").agg(
        F.sum("clicks").alias("click_count"), F.sum("billable").alias("billable_count"),
        F.sum(F.col("clicks") - F.col("billable")).alias("blocked_count"), F.count_if(F.col("billable") > 0).alias("user_count"))


BILLABLE_AD_CLICKS_SQL = """
SELECT ad_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS click_count, count(*) FILTER (n < 100) AS billable_count,
       count(*) FILTER (n >= 100) AS blocked_count, count(DISTINCT user_id) FILTER (n < 100) AS user_count
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS n FROM ad_clicks) GROUP BY ad_id, day
"""


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per (behaviour, channel); exact strings, a null channel is its own group."""
    ev = load_table(spark, base, "marketing_events").select("behavior", "channel")
    return ev.groupBy("behavior", "channel").agg(F.count(F.lit(1)).alias("event_count"))


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT behavior, channel, count(*) AS event_count FROM marketing_events GROUP BY behavior, channel
"""


def ad_clicks_by_province_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per UTC hour, province and ad; provinces compared case-insensitively.

    Province names arrive sometimes in lower case, so they are upper-cased
    before grouping; the hot ad is reduced per task before the shuffle.
    """
    clicks = load_table(spark, base, "ad_clicks").select("province", "ad_id", "ts")
    hour = F.col("ts") - F.pmod("ts", F.lit(3600))
    return (clicks.groupBy(hour.alias("hs"), F.upper("province").alias("province"), "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count"))
            .select(F.timestamp_seconds("hs").alias("window_start"), "province", "ad_id", "click_count"))


AD_CLICKS_BY_PROVINCE_HOURLY_SQL = """
SELECT make_timestamp(hs * 1000000) AS window_start, province, ad_id, count(*) AS click_count
FROM (SELECT ts - (ts % 3600 + 3600) % 3600 AS hs, upper(province) AS province, ad_id FROM ad_clicks)
GROUP BY hs, province, ad_id
"""


DAY_MS = 86_400_000


def channel_funnel_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and day: users who downloaded, then installed, then uninstalled.

    A user enters a channel's funnel with the first download there and counts
    on that UTC day, whenever the later steps happen.  Each step counts only
    after the one before it in (ts, seq) order.  One shuffle by channel and
    user orders the steps; a busy channel is spread over its users.
    """
    ev = load_table(spark, base, "marketing_events").select("seq", "user_id", "behavior", "channel", "ts")
    so_far = (Window.partitionBy("channel", "user_id").orderBy("ts", "seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    behavior, downloaded, installed = F.col("behavior"), F.col("downloaded"), F.col("installed")
    steps = (ev.where(behavior.isin("download", "install", "uninstall"))
             .withColumn("downloaded", F.min(F.when(behavior == "download", F.col("ts"))).over(so_far))
             .withColumn("installed", F.max((behavior == "install") & downloaded.isNotNull()).over(so_far)))
    users = (steps.where(downloaded.isNotNull()).groupBy("channel", "user_id")
             .agg(F.min("downloaded").alias("downloaded"), F.max("installed").cast("long").alias("installed"),
                  F.max((behavior == "uninstall") & installed).cast("long").alias("uninstalled")))
    day = F.date_from_unix_date(F.floor(downloaded / DAY_MS).cast("int"))
    return (users.groupBy("channel", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("download_users"), F.sum("installed").alias("installed_users"),
                 F.sum("uninstalled").alias("uninstalled_users"))
            .withColumn("install_share", F.col("installed_users") / F.col("download_users"))
            .withColumn("uninstall_share", F.try_divide("uninstalled_users", "installed_users")))


CHANNEL_FUNNEL_CONVERSION_SQL = """
WITH e AS (SELECT *, coalesce(channel, '(none)') AS c, (ts, seq) AS pos FROM marketing_events),
d AS (SELECT c, channel, user_id, min(pos) AS d_pos, min(ts) AS d_ts FROM e WHERE behavior = 'download' GROUP BY ALL),
i AS (SELECT e.c, e.user_id, min(pos) AS i_pos FROM e JOIN d USING (c, user_id)
      WHERE behavior = 'install' AND pos > d_pos GROUP BY ALL),
u AS (SELECT DISTINCT e.c, e.user_id FROM e JOIN i USING (c, user_id) WHERE behavior = 'uninstall' AND pos > i_pos)
SELECT channel, CAST(make_timestamp(d_ts * 1000) AS DATE) AS day, count(*) AS download_users,
       count(i.user_id) AS installed_users, count(u.user_id) AS uninstalled_users,
       count(i.user_id) / count(*) AS install_share,
       count(u.user_id) / nullif(count(i.user_id), 0) AS uninstall_share
FROM d LEFT JOIN i USING (c, user_id) LEFT JOIN u USING (c, user_id) GROUP BY channel, day
"""
