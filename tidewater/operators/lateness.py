"""Late data: per-row watermarks from arrival order, and what they decide.

A stream's watermark is the largest event time seen so far less a delay.  On
a log with an arrival column (``seq``) the watermark each row met on arrival
is well defined: the largest event time among rows that arrived before it.
Computing it per row makes late-data handling reproducible and independent
of how a stream happened to be cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered


def arrival_watermark(df: DataFrame, seq_col: str, ts_col: str, out: str,
                      min_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``ts_col`` among rows with a smaller ``seq_col``.

    Null for the first row.  This is an unkeyed running maximum, computed in
    two levels (per arrival bucket, then a small prefix table of bucket
    maxima broadcast back) so that no task has to see the whole log.
    """
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    b = ordered.order_buckets(df, seq_col, min_buckets=min_buckets)
    return ordered.running_aggregates(df, [], [seq_col], b,
                                      [ordered.Running(out, "max", F.col(ts_col))],
                                      include_current=False)


def lateness_status(wm: Column, window_end: Column, delay: int,
                    allowed_lateness: int = 0) -> Column:
    """``'on_time'``, ``'late_accepted'`` or ``'too_late'`` for a row and its window.

    A row is on time while ``wm - delay < window_end``; it is accepted late
    while ``wm - delay < window_end + allowed_lateness``; otherwise its window
    is closed for good.  ``wm`` null (the first row) is on time.
    """
    mark = wm - F.lit(delay)
    return (F.when(wm.isNull() | (mark < window_end), F.lit("on_time"))
            .when(mark < window_end + F.lit(allowed_lateness), F.lit("late_accepted"))
            .otherwise(F.lit("too_late")))
