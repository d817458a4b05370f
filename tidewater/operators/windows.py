"""Event-time windows over epoch-number timestamps.

Windows are half-open ``[start, end)`` and aligned to epoch 0; empty windows
produce nothing.  Sizes are in the unit of the time column (seconds or
milliseconds), so the same code serves both kinds of log.

Every fixed-size window is an aggregate on (key, window start): rows are
assigned to windows with plain arithmetic, partially aggregated inside each
task and shuffled once, so a hot key costs no more than any other.  Session
windows and frames over ordered rows use the bucketed scans of
:mod:`tidewater.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered


def window_start(ts: Column, size: int) -> Column:
    """Start of the tumbling window of ``size`` holding ``ts``."""
    return ts - F.pmod(ts, F.lit(size).cast("long"))


def tumble(df: DataFrame, ts_col: str, size: int, start_col: str = "_ws") -> DataFrame:
    """Tag each row with the start of its tumbling window."""
    return df.withColumn(start_col, window_start(F.col(ts_col), size))


def hop(df: DataFrame, ts_col: str, size: int, slide: int,
        start_col: str = "_ws") -> DataFrame:
    """One row per sliding window holding the row: windows of ``size`` every ``slide``.

    ``size`` need not be a multiple of ``slide``.  The row lands in every
    window ``[k * slide, k * slide + size)`` that contains it.
    """
    ts = F.col(ts_col)
    last = window_start(ts, slide)
    n = -(-size // slide)
    starts = F.filter(F.array(*[last - F.lit(i * slide) for i in range(n)]),
                      lambda s: s + F.lit(size) > ts)
    return df.withColumn(start_col, F.explode(starts))


def cumulate(df: DataFrame, ts_col: str, step: int, size: int,
             start_col: str = "_ws", end_col: str = "_we") -> DataFrame:
    """One row per cumulating window holding the row.

    Windows share a start ``s`` (a multiple of ``size``) and end at
    ``s + step``, ``s + 2 step`` ... ``s + size``; a row at ``ts`` belongs to
    every window of its block whose end exceeds ``ts``.
    """
    ts = F.col(ts_col)
    s = window_start(ts, size)
    first = F.floor((ts - s) / F.lit(step)).cast("long") + 1
    ends = F.sequence(s + first * F.lit(step), s + F.lit(size), F.lit(step).cast("long"))
    return df.withColumn(start_col, s).withColumn(end_col, F.explode(ends))


def count_window(df: DataFrame, keys: list[str], order: list[str], size: int,
                 value_cols: list[str], bucketing: ordered.Bucketing, slide: int = 1) -> DataFrame:
    """The key's last ``size`` rows, this one included, as ``_cw`` (array of structs).

    The first windows of a key are partial.  With ``slide`` > 1 a window is
    emitted only at every ``slide``-th row of the key (positions counted by
    a bucketed running count).  Neighbours across bucket edges come from halo
    rows, so the hottest key is still split across tasks.
    """
    back = size - 1
    with_prev = ordered.with_neighbors(df, keys, order, bucketing, value_cols, back=back)
    cur = F.struct(*[F.col(c) for c in dict.fromkeys([*order, *value_cols])])
    items = [F.col(f"prev{i}") for i in range(back, 0, -1)] + [cur]
    out = with_prev.withColumn("_cw", F.filter(F.array(*items), lambda x: x.isNotNull())) \
        .drop(*[f"prev{i}" for i in range(1, back + 1)])
    if slide > 1:
        pos = ordered.running_aggregates(out, keys, order, bucketing,
                                         [ordered.Running("_pos", "count", F.lit(1))])
        out = pos.where(F.col("_pos") % slide == 0).drop("_pos")
    return out


def range_frame(df: DataFrame, keys: list[str], ts_col: str, lookback: int,
                bucketing: ordered.Bucketing, aggs: dict[str, Column]) -> DataFrame:
    """Aggregates over the key's rows with ``ts`` in ``[ts - lookback, ts]``.

    Rows tied at ``ts`` are all inside the frame, whatever their arrival.  The
    rows of each time bucket are joined by copies of the rows of earlier
    buckets that are at most ``lookback`` before its start, so every frame is
    complete within one (key, bucket) task.
    """
    w = Window.partitionBy(*keys, ordered.BUCKET).orderBy(F.col(ts_col)).rangeBetween(-lookback, 0)
    if bucketing.count <= 1:
        d = df.withColumn(ordered.BUCKET, F.lit(0).cast("long"))
        return d.select(*df.columns, *[a.over(w).alias(n) for n, a in aggs.items()])
    ts = F.col(ts_col)
    d = df.withColumn(ordered.BUCKET, bucketing.of(ts)).withColumn("_halo", F.lit(False))
    reach = bucketing.of(ts + F.lit(lookback))
    halo = (d.where(reach > F.col(ordered.BUCKET))
            .withColumn(ordered.BUCKET, F.explode(F.sequence(F.col(ordered.BUCKET) + 1, reach)))
            .withColumn("_halo", F.lit(True)))
    both = d.unionByName(halo)
    out = both.select(*df.columns, "_halo", *[a.over(w).alias(n) for n, a in aggs.items()])
    return out.where(~F.col("_halo")).drop("_halo")


def sessions(df: DataFrame, keys: list[str], ts_col: str, seq_col: str, gap: int,
             bucketing: ordered.Bucketing, start_col: str = "_session") -> DataFrame:
    """Tag each row with the first ts of its session.

    Rows of a key sorted by (ts, seq) share a session while consecutive rows
    are at most ``gap`` apart.  A session start is a row whose predecessor is
    more than ``gap`` earlier; the session of a row is the latest start at or
    before it, a running maximum, so the whole computation is a bucketed scan.
    """
    order = [ts_col, seq_col]
    prev = ordered.with_neighbors(df, keys, order, bucketing, [], back=1, prefix="_s")
    starts = prev.withColumn(
        "_start_ts",
        F.when(F.col("_sprev1").isNull() | (F.col(ts_col) - F.col(f"_sprev1.{ts_col}") > gap),
               F.col(ts_col))).drop("_sprev1")
    tagged = ordered.running_aggregates(starts, keys, order, bucketing,
                                        [ordered.Running(start_col, "max", F.col("_start_ts"))])
    return tagged.drop("_start_ts")


def null_sum(col: Column) -> Column:
    """Sum of non-null values as bigint; null when every value is null."""
    return F.sum(col.cast("long"))
