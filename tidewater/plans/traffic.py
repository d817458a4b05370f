"""Shop clickstream jobs: hot items, page views and unique visitors.

All of them read the behaviour log (user_id, item_id, category_id, behavior,
ts in epoch seconds, seq in arrival order).  A page view is a row whose
behavior is exactly ``'pv'``; variants such as ``'PV'`` or ``' pv'`` are not
views by the log's own rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered, windows
from tidewater.operators.lateness import arrival_watermark
from tidewater.session import cut
from tidewater.sources.files import deliver
from tidewater.sources.tables import load_table

HOUR = 3600


def views(behavior: DataFrame) -> DataFrame:
    """Rows that are page views; the filter reaches the Parquet scan."""
    return behavior.where(F.col("behavior") == "pv")


def sliding_hour_ends(ts: Column, size_hours: int, slide_hours: int = 1) -> Column:
    """Ends of every ``size_hours`` window sliding by ``slide_hours`` that holds ``ts``.

    Windows are [end - size, end) with ends on whole UTC multiples of the
    slide, so a row falls in ``size / slide`` windows.
    """
    slide = slide_hours * HOUR
    first_end = ts - F.pmod(ts, F.lit(slide)) + F.lit(slide)
    return F.array(*[first_end + F.lit(i * slide) for i in range(size_hours // slide_hours)])


def top_n_per_window(counts: DataFrame, window_col: str, item_col: str,
                     count_col: str, n: int) -> DataFrame:
    """Keep the ``n`` largest counts per window; ties go to the smaller item id.

    The rank filter is planned as a window group limit, which already trims
    each map task's output to ``n`` rows per window before the shuffle.
    """
    w = Window.partitionBy(window_col).orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    return (counts.withColumn("rk", F.row_number().over(w).cast("long"))
            .where(F.col("rk") <= n))


def hot_items(behavior: DataFrame, size_hours: int = 2, slide_hours: int = 1,
              n: int = 3, keep: Column | None = None) -> DataFrame:
    """The ``n`` most viewed items per sliding window.

    One shuffle counts (window_end, item_id) after a map-side partial
    aggregate, so a single hot item costs no more than any other; the ranking
    then moves only the per-task top ``n`` of each window.
    ``keep`` is an optional predicate on ``window_end_s`` (epoch seconds) and
    the row's columns, used to leave late rows out of closed windows.
    """
    v = views(behavior).select(
        "*", F.explode(sliding_hour_ends(F.col("ts"), size_hours, slide_hours)).alias("window_end_s"))
    if keep is not None:
        v = v.where(keep)
    counts = (v.groupBy("window_end_s", "item_id")
              .agg(F.count(F.lit(1)).alias("item_count")))
    ranked = top_n_per_window(counts, "window_end_s", "item_id", "item_count", n)
    return ranked.select(F.timestamp_seconds("window_end_s").alias("window_end"),
                         "item_id", "item_count", "rk")


def hot_items_top3(spark: SparkSession, base: str) -> DataFrame:
    """Top three viewed items of every two-hour window sliding by one hour."""
    behavior = load_table(spark, base, "user_behavior").select("behavior", "item_id", "ts")
    return hot_items(behavior)


HOT_ITEMS_TOP3_SQL = """
WITH v AS (
  SELECT item_id, ts - (ts % 3600 + 3600) % 3600 + 3600 * h AS window_end_s
  FROM user_behavior, (VALUES (1), (2)) AS hs(h)
  WHERE behavior = 'pv'),
c AS (SELECT window_end_s, item_id, count(*) AS item_count FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end_s
                                   ORDER BY item_count DESC, item_id) AS rk FROM c)
SELECT make_timestamp(window_end_s * 1000000) AS window_end, item_id, item_count,
       CAST(rk AS BIGINT) AS rk
FROM r WHERE rk <= 3
"""


def hot_items_on_time(spark: SparkSession, base: str, delay_s: int = 3) -> DataFrame:
    """Hot items as a watermarked stream produces them, computed over the log.

    A row is left out of a window once the watermark (the largest ts seen at a
    smaller seq, less ``delay_s``) has reached that window's end.  This is the
    final ranking both of the append-mode stream and of the upserted table.
    """
    behavior = load_table(spark, base, "user_behavior").select("seq", "behavior", "item_id", "ts")
    marked = arrival_watermark(behavior, "seq", "ts", "_wm")
    keep = F.col("_wm").isNull() | (F.col("_wm") - F.lit(delay_s) < F.col("window_end_s"))
    return hot_items(marked, keep=keep)


def hot_items_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final top three per window, each window emitted once after it closes."""
    return hot_items_on_time(spark, base)


def hot_items_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Final content of the (window_end, rk) ranking table kept by upserts."""
    return hot_items_on_time(spark, base).select("window_end", "rk", "item_id", "item_count")


HOT_ITEMS_ON_TIME_SQL = """
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM user_behavior),
v AS (
  SELECT item_id, ts - (ts % 3600 + 3600) % 3600 + 3600 * h AS window_end_s, wm
  FROM m, (VALUES (1), (2)) AS hs(h)
  WHERE behavior = 'pv'),
c AS (SELECT window_end_s, item_id, count(*) AS item_count FROM v
      WHERE wm IS NULL OR wm - 3 < window_end_s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end_s
                                   ORDER BY item_count DESC, item_id) AS rk FROM c)
SELECT make_timestamp(window_end_s * 1000000) AS window_end, item_id, item_count,
       CAST(rk AS BIGINT) AS rk
FROM r WHERE rk <= 3
"""

HOT_ITEMS_UPSERT_SQL = f"""
SELECT window_end, rk, item_id, item_count FROM ({HOT_ITEMS_ON_TIME_SQL}) t
"""


# ---------------------------------------------------------------------------
# Page views and unique visitors
# ---------------------------------------------------------------------------

def hourly_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views per tumbling UTC hour."""
    v = views(load_table(spark, base, "user_behavior").select("behavior", "ts"))
    start = F.col("ts") - F.pmod("ts", F.lit(HOUR))
    return (v.groupBy(start.alias("ws")).agg(F.count(F.lit(1)).alias("pv_count"))
            .select(F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + HOUR).alias("window_end"), "pv_count"))


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 3600) * 1000000) AS window_end, count(*) AS pv_count
FROM (SELECT ts - (ts % 3600 + 3600) % 3600 AS ws FROM user_behavior WHERE behavior = 'pv')
GROUP BY ws
"""


def _hourly_viewers(spark: SparkSession, base: str) -> DataFrame:
    v = views(load_table(spark, base, "user_behavior").select("behavior", "user_id", "ts"))
    return v.where(F.col("user_id").isNotNull()).select(
        "user_id", (F.col("ts") - F.pmod("ts", F.lit(HOUR))).alias("ws"))


def hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct viewing users per UTC hour.

    Deduplicating (hour, user) first is a partial aggregate, so a crawler that
    views constantly contributes one row per task and hour to the shuffle.
    """
    pairs = _hourly_viewers(spark, base).distinct()
    return (pairs.groupBy("ws").agg(F.count(F.lit(1)).alias("uv_count"))
            .select(F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + HOUR).alias("window_end"), "uv_count"))


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM (SELECT user_id, ts - (ts % 3600 + 3600) % 3600 AS ws FROM user_behavior
      WHERE behavior = 'pv' AND user_id IS NOT NULL)
GROUP BY ws
"""


def hourly_unique_visitors_approx(spark: SparkSession, base: str,
                                  relative_sd: float = 0.01) -> DataFrame:
    """Distinct viewing users per hour from a HyperLogLog++ sketch.

    The sketch is a fixed-size mergeable aggregate, so the estimate does not
    depend on how rows are partitioned and nothing per user is shuffled.
    """
    v = _hourly_viewers(spark, base)
    return (v.groupBy("ws")
            .agg(F.approx_count_distinct("user_id", relative_sd).cast("long").alias("uv_estimate"))
            .select(F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + HOUR).alias("window_end"), "uv_estimate"))


def page_view_count(spark: SparkSession, base: str) -> DataFrame:
    """Running count of page views after every view, in arrival order."""
    v = views(load_table(spark, base, "user_behavior").select("seq", "behavior"))
    b = ordered.order_buckets(v, "seq", min_buckets=spark.sparkContext.defaultParallelism)
    out = ordered.running_aggregates(v.select("seq"), [], ["seq"], b,
                                     [ordered.Running("pv_count", "count", F.col("seq"))])
    return out.select("seq", "pv_count")


PAGE_VIEW_COUNT_SQL = """
SELECT seq, count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_count
FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitor_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct viewing users so far, emitted at each user's first view.

    The first view per user is an aggregate (partial per task, so a crawler is
    cheap); the count is then a running count over those first views only.
    """
    v = views(load_table(spark, base, "user_behavior").select("seq", "user_id", "behavior"))
    first = (v.where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min("seq").alias("seq")))
    b = ordered.order_buckets(first, "seq", min_buckets=spark.sparkContext.defaultParallelism)
    out = ordered.running_aggregates(first, [], ["seq"], b,
                                     [ordered.Running("uv_count", "count", F.col("seq"))])
    return out.select("seq", "user_id", "uv_count")


UNIQUE_VISITOR_COUNT_SQL = """
SELECT seq, user_id, count(*) OVER (ORDER BY seq) AS uv_count
FROM (SELECT user_id, min(seq) AS seq FROM user_behavior
      WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY user_id)
"""


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

REQUIRED = ("user_id", "item_id", "category_id", "behavior", "ts")


def validate_behavior(behavior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed rows with event_time, quarantined rows with their seq).

    A row is clean when every field is present; behavior is kept exactly as
    logged.  The two outputs partition the input by seq.
    """
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    tagged = behavior.withColumn("_ok", ok)
    clean = tagged.where("_ok").select(*behavior.columns, F.timestamp_seconds("ts").alias("event_time"))
    bad = tagged.where(~F.col("_ok")).drop("_ok")
    return clean, bad


def write_ingest(clean: DataFrame, quarantine: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write both outputs as Parquet tables, replacing earlier runs.

    Overwriting makes a rerun over the same input leave both tables unchanged.
    """
    clean.write.mode("overwrite").parquet(table_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def behavior_log_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The clean table of the behaviour log, typed and with event times; rows that can't be used are written to ``quarantine``."""
    clean, bad = validate_behavior(load_table(spark, base, "user_behavior"))
    return deliver({"clean": clean, "quarantine": bad}, folder)["clean"]


BEHAVIOR_LOG_INGEST_SQL = """
SELECT *, make_timestamp(ts * 1000000) AS event_time FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL
"""

HOT_ITEMS_STREAM_SQL = HOT_ITEMS_ON_TIME_SQL


def hot_items_late_views(spark: SparkSession, base: str, delay_s: int = 3) -> DataFrame:
    """Page views the watermarked hot-item windows left out: one row per (view, missed window).

    The side output of ``hot_items_stream``: a view misses a window when the
    watermark it met on arrival (largest earlier ts, less ``delay_s``) had
    already reached that window's end.
    """
    behavior = load_table(spark, base, "user_behavior").select("seq", "behavior", "item_id", "ts")
    marked = arrival_watermark(behavior, "seq", "ts", "_wm")
    v = views(marked).select("seq", "item_id", "ts", "_wm",
                             F.explode(sliding_hour_ends(F.col("ts"), 2)).alias("window_end_s"))
    late = v.where(F.col("_wm").isNotNull() & (F.col("_wm") - F.lit(delay_s) >= F.col("window_end_s")))
    return late.select("seq", "item_id", "ts", F.timestamp_seconds("window_end_s").alias("window_end"))


HOT_ITEMS_LATE_VIEWS_SQL = """
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM user_behavior),
v AS (
  SELECT seq, item_id, ts, wm, ts - (ts % 3600 + 3600) % 3600 + 3600 * h AS window_end_s
  FROM m, (VALUES (1), (2)) AS hs(h) WHERE behavior = 'pv')
SELECT seq, item_id, ts, make_timestamp(window_end_s * 1000000) AS window_end FROM v
WHERE wm IS NOT NULL AND wm - 3 >= window_end_s
"""


# ---------------------------------------------------------------------------
# Visits and purchases
# ---------------------------------------------------------------------------

VISIT_GAP_S = 1800


def shop_visits(spark: SparkSession, base: str, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """A user's events at most ``gap_s`` apart, as one visit with what it looked at and bought.

    Visits start and end wherever the user pauses longer, also after midnight.
    A crawler that never pauses is one visit, but is cut into time buckets to
    find that out and aggregated in parts, so no task holds all its events.
    That takes several passes, for which the busy users' events are kept apart.
    All other users' events are shuffled once, by user.
    """
    events = (load_table(spark, base, "user_behavior").select("seq", "user_id", "item_id", "behavior", "ts")
              .where(F.col("user_id").isNotNull()))
    is_busy = ordered.busy_keys(events, "user_id")
    if is_busy is None:
        return _visits(events, gap_s, ordered.single_bucket())
    busy = cut(events.where(is_busy))
    return (_visits(events.where(~is_busy), gap_s, ordered.single_bucket())
            .unionByName(_visits(busy, gap_s, ordered.order_buckets(busy, "ts"))))


def _visits(events: DataFrame, gap_s: int, buckets: ordered.Bucketing) -> DataFrame:
    visits = windows.sessions(events, ["user_id"], "ts", "seq", gap_s, buckets)

    def times(behavior: str) -> Column:
        return F.count_if(F.col("behavior") == behavior)

    return (visits.groupBy("user_id", "_session")
            .agg(F.timestamp_seconds(F.max("ts")).alias("visit_end"), F.count(F.lit(1)).alias("event_count"),
                 times("pv").alias("view_count"), times("cart").alias("cart_count"), times("buy").alias("buy_count"),
                 F.count_distinct("item_id").alias("item_count"),
                 F.min_by("item_id", F.struct("ts", "seq")).alias("entry_item_id"))
            .select("user_id", F.timestamp_seconds("_session").alias("visit_start"), "visit_end", "event_count",
                    "view_count", "cart_count", "buy_count", "item_count", "entry_item_id"))


SHOP_VISITS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800 THEN 0 ELSE 1 END AS brk
  FROM user_behavior WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS visit_start, make_timestamp(max(ts) * 1000000) AS visit_end,
       count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS view_count,
       count(*) FILTER (behavior = 'cart') AS cart_count, count(*) FILTER (behavior = 'buy') AS buy_count,
       count(DISTINCT item_id) AS item_count, arg_min(item_id, (ts, seq)) AS entry_item_id
FROM s GROUP BY user_id, visit
"""

#: Items of one buyer that a task pairs with all items of that buyer.
BASKET_PART = 1000


def items_bought_together(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """For each item the ``n`` others that most of its buyers also bought; ties go to the smaller id.

    Each pair is counted once and then read both ways.  The items of a buyer
    of very many are cut into parts that are paired with the rest in separate
    tasks, and pairs are counted inside each task before they are shuffled.
    """
    bought = (load_table(spark, base, "user_behavior").select("user_id", "item_id", "behavior")
              .where((F.col("behavior") == "buy") & F.col("user_id").isNotNull())
              .select("user_id", "item_id").distinct()
              .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
              .where(F.col("_size") > 1)
              .withColumn("_parts", F.ceil(F.col("_size") / BASKET_PART)))
    one = bought.select("user_id", F.pmod(F.xxhash64("item_id"), "_parts").alias("_part"), "item_id")
    other = bought.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"),
                          F.col("item_id").alias("other_item_id"))
    pairs = (one.join(other, ["user_id", "_part"]).where(F.col("item_id") < F.col("other_item_id"))
             .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyer_count")))
    both = pairs.select(F.explode(F.array(F.struct("item_id", "other_item_id"),
                                          F.struct(F.col("other_item_id").alias("item_id"),
                                                   F.col("item_id").alias("other_item_id")))).alias("p"),
                        "buyer_count").select("p.*", "buyer_count")
    best = Window.partitionBy("item_id").orderBy(F.col("buyer_count").desc(), "other_item_id")
    return (both.withColumn("rk", F.row_number().over(best).cast("long")).where(F.col("rk") <= n)
            .select("item_id", "rk", "other_item_id", "buyer_count"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy' AND user_id IS NOT NULL),
c AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyer_count
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyer_count DESC, other_item_id) AS rk,
       other_item_id, buyer_count
FROM c QUALIFY rk <= 3
"""
