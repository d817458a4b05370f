"""Structured Streaming forms of the jobs.

Every function takes streaming DataFrames (from ``readStream`` over files or
a topic) and returns either the streaming result, for the caller to start
with the sink of its choice, or a started query for jobs whose sink is part
of what the job does (upserts, exactly-once files, topics).  Checkpoints go below the shared folder of
``spark.checkpoint.dir`` unless a location is given, so a restarted job
resumes without losing or repeating output.

Batch equivalents of all results are in :mod:`tidewater.plans`; the two agree
when the stream's watermark never drops rows the batch keeps (see the
``arrival_watermark`` notes in :mod:`tidewater.operators.lateness`).
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.text import words
from tidewater.session import checkpoint_root
from tidewater.sources import feed
from tidewater.sources.jdbc import upsert

# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def location(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}"


def to_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
               available_now: bool = True):
    """Start an exactly-once Parquet file sink (append-mode results only)."""
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode(mode))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def snapshot_to_parquet(df: DataFrame, path: str, checkpoint: str, keys: list[str] | None = None,
                        available_now: bool = True):
    """Keep the latest row per key of an updating result as a Parquet table.

    Each micro-batch's updates replace the matching keys of the version before
    it; the table is rewritten under a folder named by the batch id, so a
    replayed batch rewrites its own folder and the newest complete one is the table.
    Without ``keys`` every micro-batch brings the whole result.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _latest_version(spark, path, before=batch_id) if keys else None
        batch = current = batch.persist()
        if prev is not None:
            old = spark.read.parquet(prev)
            current = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        current.write.mode("overwrite").parquet(f"{path}/v={batch_id:012d}")
        batch.unpersist()

    w = (df.writeStream.outputMode("update" if keys else "complete")
         .option("checkpointLocation", checkpoint).foreachBatch(each))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def outputs_to_parquet(df: DataFrame, outputs: dict[str, Column], folder: str):
    """Write the rows of a stream that meet a condition to that condition's own table below ``folder``.

    Every micro-batch has its own folder in each table, which a repeated batch writes anew.
    """
    def each(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        for name, condition in outputs.items():
            batch.where(condition).write.mode("overwrite").parquet(f"{folder}/{name}/batch={number}")
        batch.unpersist()

    return (df.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(each)
            .trigger(availableNow=True).start())


def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version, or of the newest one older than batch ``before``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    done = [s.getPath().toString() for s in fs.listStatus(hpath)
            if s.getPath().getName().startswith("v=")
            and (before is None or int(s.getPath().getName()[2:]) < before)
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version written by :func:`snapshot_to_parquet`."""
    latest = _latest_version(spark, path)
    return spark.read.parquet(latest) if latest else None


def replace_snapshot(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the newest version of a table that :func:`read_snapshot` reads."""
    latest = _latest_version(rows.sparkSession, path)
    number = int(latest.rsplit("v=", 1)[1]) + 1 if latest else 0
    rows.write.mode("overwrite").parquet(f"{path}/v={number:012d}")


# ---------------------------------------------------------------------------
# Windows with watermarks
# ---------------------------------------------------------------------------


def with_event_time(df: DataFrame, ts_col: str, unit: str, delay: str,
                    out: str = "event_time") -> DataFrame:
    """Declare an epoch column (``'s'`` or ``'ms'``) as event time with a watermark."""
    t = F.timestamp_seconds(ts_col) if unit == "s" else F.timestamp_millis(ts_col)
    return df.withColumn(out, t).withWatermark(out, delay)


def hot_items_stream(behavior: DataFrame, delay: str = "3 seconds", n: int = 3) -> DataFrame:
    """Final top ``n`` items per two-hour window sliding by one hour, in append mode.

    Counts per (window, item) are emitted once the watermark passes the
    window end; a second watermarked aggregate gathers each window's counts
    and keeps the top ``n`` (count descending, item ascending).  This form
    returns a streaming DataFrame for any sink, but its second aggregate
    holds every item of an open window; :func:`hot_items_to_parquet` ranks
    per micro-batch instead and keeps no such state.
    """
    v = with_event_time(behavior.where(F.col("behavior") == "pv"), "ts", "s", delay)
    counts = (v.groupBy(F.window("event_time", "2 hours", "1 hour").alias("w"), "item_id")
              .agg(F.count(F.lit(1)).alias("item_count")))
    # The second aggregate groups by the first one's window through its event
    # time (the window's last instant), which carries the watermark forward:
    # a one-hour tumbling window over that instant ends where the window ends.
    ranked = (counts.groupBy(F.window(F.window_time("w"), "1 hour").alias("w2"))
              .agg(F.slice(F.sort_array(F.collect_list(
                  F.struct(F.col("item_count"), (-F.col("item_id")).alias("neg_item"))), False), 1, n)
                  .alias("top")))
    return ranked.select(F.col("w2.end").alias("window_end"), F.posexplode("top").alias("pos", "t")).select(
        "window_end", (-F.col("t.neg_item")).alias("item_id"), F.col("t.item_count").alias("item_count"),
        (F.col("pos") + 1).cast("long").alias("rk"))


def hot_item_counts_stream(behavior: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Final view counts per (two-hour window sliding by one hour, item), append mode.

    A window's counts are all emitted in the micro-batch in which the
    watermark passes its end.
    """
    v = with_event_time(behavior.where(F.col("behavior") == "pv"), "ts", "s", delay)
    return (v.groupBy(F.window("event_time", "2 hours", "1 hour").alias("w"), "item_id")
            .agg(F.count(F.lit(1)).alias("item_count"))
            .select(F.col("w.end").alias("window_end"), "item_id", "item_count"))


def hot_items_to_parquet(behavior: DataFrame, path: str, checkpoint: str, n: int = 3,
                         delay: str = "3 seconds", available_now: bool = True):
    """Start the hot-items stream, ranking each micro-batch's closed windows.

    Because every count of a closed window arrives in one micro-batch, the
    top ``n`` per window is an ordinary batch ranking of that micro-batch: a
    window group limit trims each task to ``n`` rows per window before the
    shuffle, and no state grows with the number of items.  Each batch is
    written to its own folder (replaced on replay), so output is exactly once.
    """
    from tidewater.plans.traffic import top_n_per_window

    def each(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_window(batch, "window_end", "item_id", "item_count", n)
        ranked.select("window_end", "item_id", "item_count", "rk").write.mode("overwrite") \
            .parquet(f"{path}/batch={batch_id:012d}")

    w = (hot_item_counts_stream(behavior, delay).writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint).foreachBatch(each))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def window_sums_stream(readings: DataFrame, size: str = "5 seconds",
                       delay: str = "3 seconds") -> DataFrame:
    """Five-second window totals per sensor; rows of closed windows are dropped."""
    r = with_event_time(readings, "ts", "ms", delay)
    agg = (r.groupBy("id", F.window("event_time", size).alias("w"))
           .agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"), F.count(F.lit(1)).alias("reading_count")))
    return agg.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "vc_sum", "reading_count")


def hot_items_upsert_stream(behavior: DataFrame, url: str, counts_table: str, rank_table: str,
                            checkpoint: str, props: dict | None = None, delay: str = "3 seconds",
                            n: int = 3, available_now: bool = True):
    """Keep a (window_end, rk) ranking table current by upserts as the log streams in.

    Updated (window, item) counts are upserted into ``counts_table``; the
    windows they touch are re-ranked from that table and their ranks upserted
    into ``rank_table``.  Counts only grow, so a rank once present stays
    present and is always overwritten, never left stale.
    """
    v = with_event_time(behavior.where(F.col("behavior") == "pv"), "ts", "s", delay)
    counts = (v.groupBy(F.window("event_time", "2 hours", "1 hour").alias("w"), "item_id")
              .agg(F.count(F.lit(1)).alias("item_count"))
              .select(F.col("w.end").alias("window_end"), "item_id", "item_count"))
    props = props or {}

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        upsert(batch, url, counts_table, ["window_end", "item_id"], props)
        # A micro-batch touches only the few windows its event times span;
        # their ends are pushed to the database as an IN filter, so each
        # re-ranking reads those windows' counts, not the whole table.
        touched = [r.window_end for r in batch.select("window_end").distinct().collect()]
        table = (spark.read.format("jdbc").option("url", url).option("dbtable", counts_table)
                 .options(**props).load())
        table = table.toDF(*[c.lower() for c in table.columns])
        from tidewater.plans.traffic import top_n_per_window
        ranks = top_n_per_window(table.where(F.col("window_end").isin(touched)),
                                 "window_end", "item_id", "item_count", n)
        upsert(ranks.select("window_end", "rk", "item_id", "item_count"), url, rank_table,
               ["window_end", "rk"], props)

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# ---------------------------------------------------------------------------
# Updating aggregates
# ---------------------------------------------------------------------------


def record_count_stream(df: DataFrame) -> DataFrame:
    """One global row count; with a checkpoint it survives stops and restarts."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("record_count")).withColumn("k", F.lit(0))


def word_count_stream(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Running count per word, for update mode."""
    return (lines.select(F.explode(words(F.col(line_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))


def channel_counts_stream(events: DataFrame) -> DataFrame:
    """Running count per (behaviour, channel), for update mode."""
    return events.groupBy("behavior", "channel").agg(F.count(F.lit(1)).alias("event_count"))


def sensor_totals_stream(records: DataFrame) -> DataFrame:
    """Running per-sensor total and first timestamp from CSV feed records, for update mode."""
    parsed = feed.parse_sensor_csv(records.withColumnRenamed("ts", "append_ts")).where("valid")
    return parsed.groupBy("id").agg(F.min_by("ts", F.struct("offset", "partition")).alias("ts"),
                                    F.sum(F.col("vc").cast("long")).alias("vc_sum"))


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def reconcile_stream(payments: DataFrame, receipts: DataFrame, bound: str | None = None) -> DataFrame:
    """Streaming inner join of payments and receipts on tx_id; either may come first.

    Without ``bound`` both sides are kept forever, as an exact reconciliation
    requires.  With ``bound`` (e.g. ``"1 hour"``) both sides are watermarked
    and pairs must lie within that span, so state is evicted.
    """
    p = payments.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()).select(
        "order_id", "tx_id", F.col("seq").alias("pay_seq"), F.timestamp_seconds("ts").alias("pay_ts"))
    r = receipts.select(F.col("tx_id").alias("r_tx"), F.timestamp_seconds("ts").alias("receipt_ts"),
                        "pay_channel")
    cond = F.col("tx_id") == F.col("r_tx")
    if bound:
        p, r = p.withWatermark("pay_ts", bound), r.withWatermark("receipt_ts", bound)
        cond = cond & F.expr(f"receipt_ts BETWEEN pay_ts - INTERVAL {bound} AND pay_ts + INTERVAL {bound}")
    return p.join(r, cond).select("order_id", "tx_id", "pay_seq", "pay_ts", "receipt_ts", "pay_channel")


# ---------------------------------------------------------------------------
# Keyed state
# ---------------------------------------------------------------------------

#: Message numbers of a word that are laid out in one array.
NUMBERS = 1 << 20


def _count_each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts = frame["word"].value_counts()
        yield pd.DataFrame({"word": counts.index.astype(object), "n": counts.to_numpy()})


def _number_words(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    total = seen + sum(int(b["n"].sum()) for b in batches)
    state.update((total,))
    yield pd.DataFrame({"word": [key[0]], "first": [seen + 1], "last": [total]})


def numbered_messages(ranges: DataFrame) -> DataFrame:
    """The messages ``word_k`` for k from ``first`` to ``last`` of every row, in arrays of ``NUMBERS`` at most."""
    begin = F.explode(F.sequence("first", "last", F.lit(NUMBERS).cast("long"))).alias("_begin")
    end = F.least(F.col("_begin") + (NUMBERS - 1), "last")
    return (ranges.select("word", "last", begin)
            .select("word", F.explode(F.sequence("_begin", end)).alias("running_count"))
            .withColumn("message", F.concat_ws("_", "word", "running_count")))


def word_messages_stream(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``word_k`` message per word occurrence, k rising by one per occurrence.

    The running count per word is keyed state in the checkpoint, so after a
    restart numbering continues where it stopped; with an exactly-once sink
    every message is written once.  Words are counted before the shuffle and
    numbered as ranges, so no task gathers the occurrences of a frequent word.
    """
    counts = (lines.select(F.explode(words(F.col(line_col))).alias("word"))
              .mapInPandas(_count_each, "word string, n long"))
    return numbered_messages(counts.groupBy("word").applyInPandasWithState(
        _number_words, "word string, first long, last long", "count long", "append", GroupStateTimeout.NoTimeout))


def word_messages_to_topic(lines: DataFrame, bootstrap: str, topic: str, checkpoint: str,
                           every: str = "2 seconds"):
    """Publish one ``word_k`` message per word occurrence to ``topic``.

    Running counts live in checkpointed keyed state, committed every
    ``every``; each message is keyed by itself, so a micro-batch replayed
    after a failure rewrites identical keyed messages that a compacted or
    deduplicating consumer collapses.
    """
    from tidewater.sources.topics import write_topic
    msgs = word_messages_stream(lines).select(F.col("message").alias("key"), F.col("message").alias("value"))
    return write_topic(msgs, bootstrap, checkpoint, topic, every=every)


ALERT_SCHEMA = "id string, alert_time timestamp, trigger_count long"


def processing_time_alerts_stream(readings: DataFrame, limit: int = 20, delay_ms: int = 5000) -> DataFrame:
    """Alert ``delay_ms`` of wall-clock time after each reading above ``limit`` is processed.

    High readings of a sensor that are processed in one micro-batch share an
    alert, which counts them; those of later ones get their own, also while
    earlier alerts are pending.  ``alert_time`` is when the alert was due.
    """
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        pending = list(zip(*state.get)) if state.exists else []
        new = sum(len(b) for b in batches)
        pending += [(now + delay_ms, new)] if new else []
        waiting = [(due, n) for due, n in pending if due > now]
        fired = [(due, n) for due, n in pending if due <= now]
        if waiting:
            state.update(tuple([int(x) for x in part] for part in zip(*waiting)))
            state.setTimeoutDuration(int(waiting[0][0] - now))
        elif state.exists:
            state.remove()
        if fired:
            yield pd.DataFrame({"id": [key[0]] * len(fired),
                                "alert_time": pd.to_datetime([due for due, _ in fired], unit="ms"),
                                "trigger_count": [n for _, n in fired]})

    high = readings.where(F.col("vc") > limit).select("id")
    return high.groupBy("id").applyInPandasWithState(
        fn, ALERT_SCHEMA, "due array<long>, counts array<long>", "append", GroupStateTimeout.ProcessingTimeTimeout)


def run_until_quiet(df: DataFrame, path: str, checkpoint: str, every: str = "1 second") -> None:
    """Write a stream with wall-clock timers to Parquet files until its input is read and no timer is pending."""
    query = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
             .trigger(processingTime=every).start())
    while query.isActive:
        last = query.lastProgress
        if last and not last["numInputRows"] and not any(s["numRowsTotal"] for s in last["stateOperators"]):
            query.stop()
        time.sleep(0.2)
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Late data on streams
# ---------------------------------------------------------------------------


WINDOW_RESULT = ("id string, window_start timestamp, window_end timestamp, vc_sum long, reading_count long, "
                 "late_count long")


def window_sums_allowed_lateness_stream(readings: DataFrame, size_ms: int = 5000, delay_ms: int = 3000,
                                        lateness_ms: int = 2000) -> DataFrame:
    """Window totals that come when the watermark passes the window's end, and again for every late reading.

    A window stays open for late readings until the watermark is ``lateness_ms``
    past its end; each gives a further row, with all readings so far.  The row
    with the largest ``reading_count`` is a window's last word.

    Spark drops rows older than its own watermark, which therefore stays behind
    by as much as a reading of an open window can be late.
    """
    behind = size_ms + lateness_ms

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, watermark = int(key[1]), state.getCurrentWatermarkMs() + behind
        end = start + size_ms
        closed, over = watermark >= end, watermark >= end + lateness_ms
        total, known, count, late, told = state.get if state.exists else (0, 0, 0, 0, False)

        def results(total: pd.Series, known: pd.Series, count: pd.Series, late: pd.Series) -> pd.DataFrame:
            return pd.DataFrame({"id": key[0], "window_start": pd.Timestamp(start, unit="ms"),
                                 "window_end": pd.Timestamp(end, unit="ms"),
                                 "vc_sum": total.astype("Int64").where(known > 0),
                                 "reading_count": count, "late_count": late})

        if closed and count and not told:
            yield results(*(pd.Series([x]) for x in (total, known, count, late)))
        for batch in batches:
            if over or batch.empty:
                continue
            batch = batch.sort_values("seq", ignore_index=True)
            number = pd.Series(range(1, len(batch) + 1))
            totals, values = total + batch["vc"].fillna(0).cumsum(), known + batch["vc"].notna().cumsum()
            if closed:
                yield results(totals, values, count + number, late + number)
                late += len(batch)
            total, known, count = int(totals.iloc[-1]), int(values.iloc[-1]), count + len(batch)
        if not over:
            state.update((total, known, count, late, closed))
            state.setTimeoutTimestamp(end + (lateness_ms if closed else 0) - behind - 1)
        elif state.exists:
            state.remove()

    rows = with_event_time(readings, "ts", "ms", f"{delay_ms + behind} milliseconds")
    start = F.col("ts") - F.pmod("ts", F.lit(size_ms))
    return (rows.select("seq", "id", "vc", "event_time", start.alias("start")).groupBy("id", "start")
            .applyInPandasWithState(fn, WINDOW_RESULT, "total long, known long, count long, late long, told boolean",
                                    "append", GroupStateTimeout.EventTimeTimeout))


LATE_SCHEMA = "seq long, id string, ts long, vc int, window_end timestamp"


def late_rows_stream(readings: DataFrame, size_ms: int = 5000, delay: str = "3 seconds") -> DataFrame:
    """The side output of late readings: rows whose window had closed on arrival.

    Keyed state sees every row together with the current watermark (no
    timeout is set, so Spark does not drop rows before the function), and
    emits those whose window end the watermark has already reached.  The
    main output is :func:`window_sums_stream` over the same source.
    """
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        for b in batches:
            ends = b["ts"] - b["ts"] % size_ms + size_ms
            late = b[ends <= wm]
            if len(late):
                yield pd.DataFrame({"seq": late["seq"], "id": late["id"], "ts": late["ts"], "vc": late["vc"],
                                    "window_end": pd.to_datetime(ends[ends <= wm], unit="ms")})

    r = with_event_time(readings, "ts", "ms", delay)
    return (r.select("seq", "id", "ts", "vc", "event_time")
            .groupBy("id").applyInPandasWithState(fn, LATE_SCHEMA, "n long", "append",
                                                   GroupStateTimeout.NoTimeout))


# ---------------------------------------------------------------------------
# Processing-time windows
# ---------------------------------------------------------------------------


def _clock(column: str) -> Column:
    """Microseconds of the wall clock when a batch of rows is processed."""
    @F.pandas_udf("long")
    def now(rows: pd.Series) -> pd.Series:
        return pd.Series(time.time_ns() // 1000, index=rows.index)

    return now.asNondeterministic()(column)


def proctime_word_counts_stream(lines: DataFrame, kind: str = "tumbling", size: str = "5 seconds",
                                slide: str = "2 seconds", gap: str = "3 seconds") -> DataFrame:
    """Word counts per window of the wall clock at which each line is processed.

    ``kind`` is ``'tumbling'``, ``'sliding'`` or ``'session'``.  The
    processing time is watermarked with no delay, so in append mode a window is
    emitted once, when the clock has moved past it; complete mode also gives
    the windows that are still open.
    """
    t = (lines.select(F.timestamp_micros(_clock("line")).alias("proc_time"), "line")
         .withWatermark("proc_time", "0 seconds")
         .select("proc_time", F.explode(words(F.col("line"))).alias("word")))
    if kind == "tumbling":
        w = F.window("proc_time", size)
    elif kind == "sliding":
        w = F.window("proc_time", size, slide)
    else:
        w = F.session_window("proc_time", gap)
    agg = t.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("word_count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "word_count")


def feed_quarantine_stream(records: DataFrame) -> DataFrame:
    """Feed records that neither parser can read, with their bus coordinates and value."""
    r = records.withColumnRenamed("ts", "append_ts")
    csv = feed.parse_sensor_csv(r.where(F.col("topic") == "sensor_csv"))
    js = feed.parse_sensor_json(r.where(F.col("topic") == "sensor_json"))
    cols = ["topic", "partition", "offset", "value"]
    return csv.where(~F.col("valid")).select(*cols).unionByName(js.where(~F.col("valid")).select(*cols))


def behavior_ingest_stream(behavior: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                           available_now: bool = True):
    """Stream the behaviour log into a clean typed table and a quarantine table.

    Each micro-batch writes both outputs under a folder named by its batch
    id, replaced on replay, so a restarted or repeated run leaves both
    tables unchanged.
    """
    from tidewater.plans.traffic import validate_behavior

    def each(batch: DataFrame, batch_id: int) -> None:
        clean, bad = validate_behavior(batch)
        clean.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id:012d}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id:012d}")

    w = behavior.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def delayed_alerts_stream(readings: DataFrame, limit: int = 20, delay_ms: int = 5000,
                          lateness: str = "3 seconds") -> DataFrame:
    """Event-time alerts ``delay_ms`` after each reading above ``limit``, in append mode.

    The alert instant itself carries the watermark, so an alert is emitted
    once event time has passed it, with the number of readings that
    scheduled it; readings of one sensor scheduling the same instant share
    one alert.
    """
    high = readings.where(F.col("vc") > limit).select(
        "id", F.timestamp_millis(F.col("ts") + delay_ms).alias("alert_time"))
    return (high.withWatermark("alert_time", lateness).groupBy("id", "alert_time")
            .agg(F.count(F.lit(1)).alias("trigger_count")))
