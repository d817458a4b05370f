"""Ordered scans that stay distributed when one key holds a large share of rows.

Running aggregates, "the row before", "the next matching row" and similar
order-dependent operators are naturally written as window functions
partitioned by a key.  On a log where one sensor, item or user holds a third
of all rows, such a window puts that third into a single task.  The helpers
here split every key's ordered rows into *buckets* (consecutive ranges of the
order column, sized from the data) and compute in two levels:

1. inside each (key, bucket) partition with an ordinary window, and
2. across buckets, from a per-(key, bucket) summary that is a million times
   smaller than the input, combined back with one join.

Results are exact: neighbours across bucket edges are supplied as *halo* rows
taken from the adjacent buckets, and associative aggregates (sum, count, min,
max, first, arg-max) are carried over as prefixes.  With a single bucket the
helpers fall back to the plain window, which is the fastest plan for small
inputs.

A null key is a key like any other: the cross-bucket prefixes are joined back
on a struct of the keys, which compares nulls as equal.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows per (key, bucket) partition.  One task sorts at most
# about this many rows of the hottest key.
ROWS_PER_BUCKET = 1 << 20

# Largest number of buckets whose prefix table is broadcast to every task.
BROADCAST_BUCKETS = 200_000

# Groups in which keys are counted to find the busy ones.
KEY_GROUPS = 1 << 16

BUCKET = "_bucket"


@dataclass(frozen=True)
class Bucketing:
    """A bucket-id column over an order column, and how many buckets exist."""

    column: Column
    count: int
    lo: int = 0
    width: int = 0

    def of(self, value: Column) -> Column:
        """Bucket id of an arbitrary value of the order column."""
        if self.count <= 1 or not self.width:
            return F.lit(0).cast("long")
        return F.floor((value - F.lit(self.lo)) / F.lit(self.width)).cast("long")


def order_buckets(df: DataFrame, order_col: str,
                  rows_per_bucket: int | None = None,
                  min_buckets: int = 1) -> Bucketing:
    """Cut the range of ``order_col`` into equal-width buckets.

    The width is chosen so that an average bucket holds ``rows_per_bucket``
    rows over all keys together; a single key can never hold more rows in a
    bucket than the bucket holds in total.  It comes from the range of the
    middle 98 % of the rows, so that a few far-off values don't crowd all
    others into one bucket.  ``min_buckets`` spreads an unkeyed scan over at
    least that many tasks.
    """
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    if not n or lo is None:
        return Bucketing(F.lit(0).cast("long"), 1)
    span = int(hi) - int(lo) + 1
    wanted = max(1, min_buckets, math.ceil(n / rows_per_bucket))
    width = span
    if wanted > 1:
        low, high = df.agg(F.percentile_approx(order_col, [0.01, 0.99], 1000)).first()[0]
        width = max(1, int((int(high) - int(low) + 1) / (0.98 * wanted)))
    count = min(n, -(-span // width))
    column = F.expr(f"cast((`{order_col}` - {int(lo)}) div {width} as bigint)")
    return Bucketing(column, count, int(lo), width)


def single_bucket() -> Bucketing:
    """Bucketing that keeps every key whole (for inputs known to be small)."""
    return Bucketing(F.lit(0).cast("long"), 1)


def busy_keys(df: DataFrame, *keys: str) -> Column | None:
    """True for the rows of keys that may have more rows than a bucket should hold, or None if there are none.

    Keys are counted in groups by hash, so that each task sends on a few numbers, whatever the number of keys.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    busy = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > ROWS_PER_BUCKET)
    groups = [r["_group"] for r in busy.collect()]
    return group.isin(groups) if groups else None


def _with_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Gather the keys in one column that is never null itself."""
    return (df.withColumn("_key_of", F.struct(*keys)), ["_key_of"]) if keys else (df, [])


def _join_prefix(local: DataFrame, prefix: DataFrame, keys: list[str],
                 bucketing: Bucketing) -> DataFrame:
    if not keys and bucketing.count <= BROADCAST_BUCKETS:
        prefix = F.broadcast(prefix)
    return local.join(prefix, on=[*keys, BUCKET], how="left")


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Running:
    """One running aggregate: output name, kind and input expression.

    Kinds: ``sum`` (null until a non-null value), ``count`` (non-null values),
    ``max``, ``min``, ``first`` (value at the first row of the key) and
    ``max_struct`` (the largest struct, used for arg-max with tie rules).
    """

    name: str
    kind: str
    expr: Column


def _local(spec: Running, order: list[str]) -> Column:
    if spec.kind == "sum":
        return F.sum(spec.expr)
    if spec.kind == "count":
        return F.count(spec.expr)
    if spec.kind in ("max", "max_struct"):
        return F.max(spec.expr)
    if spec.kind == "min":
        return F.min(spec.expr)
    if spec.kind == "first":
        return F.first(spec.expr)
    raise ValueError(spec.kind)


def _summary(spec: Running, order: list[str]) -> Column:
    if spec.kind == "first":
        return F.min_by(spec.expr, F.struct(*order))
    return _local(spec, order)


def _across(spec: Running, col: Column) -> Column:
    if spec.kind in ("sum", "count"):
        return F.sum(col)
    if spec.kind in ("max", "max_struct"):
        return F.max(col)
    if spec.kind == "min":
        return F.min(col)
    if spec.kind == "first":
        return F.first(col)
    raise ValueError(spec.kind)


def _combine(spec: Running, local: Column, before: Column) -> Column:
    if spec.kind == "sum":
        return (F.when(before.isNull(), local)
                .when(local.isNull(), before)
                .otherwise(local + before))
    if spec.kind == "count":
        return local + F.coalesce(before, F.lit(0))
    if spec.kind in ("max", "max_struct"):
        return F.greatest(local, before)
    if spec.kind == "min":
        return F.least(local, before)
    if spec.kind == "first":
        return F.when(before.isNotNull(), before).otherwise(local)
    raise ValueError(spec.kind)


def running_aggregates(df: DataFrame, keys: list[str], order: list[str],
                       bucketing: Bucketing, specs: list[Running],
                       include_current: bool = True, ties: bool = False) -> DataFrame:
    """Add one column per spec: its aggregate over the key's rows up to this one.

    ``order`` must be unique within a key.  With ``include_current=False`` the
    aggregate covers only the rows strictly before the current one.  With
    ``ties=True`` the frame is a range over the single ``order`` column, so
    rows with equal values share one result; the buckets must then be cut on
    that column, which keeps tied rows in one bucket.
    """
    end = 0 if include_current else -1

    def frame(w):
        if ties:
            return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return w.rowsBetween(Window.unboundedPreceding, end)

    if bucketing.count <= 1:
        w = frame(Window.partitionBy(*keys).orderBy(*order))
        return df.select("*", *[_local(s, order).over(w).alias(s.name) for s in specs])

    d, keys = _with_key(df.withColumn(BUCKET, bucketing.column), keys)
    run = frame(Window.partitionBy(*keys, BUCKET).orderBy(*order))
    local = d.select("*", *[_local(s, order).over(run).alias(f"_l_{s.name}") for s in specs])
    summary = d.groupBy(*keys, BUCKET).agg(*[_summary(s, order).alias(f"_s_{s.name}") for s in specs])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*keys, BUCKET, *[
        _across(s, F.col(f"_s_{s.name}")).over(earlier).alias(f"_p_{s.name}") for s in specs])
    joined = _join_prefix(local, prefix, keys, bucketing)
    out = joined.select(*df.columns, *[
        _combine(s, F.col(f"_l_{s.name}"), F.col(f"_p_{s.name}")).alias(s.name) for s in specs])
    return out


# ---------------------------------------------------------------------------
# Neighbours: the k rows before and after each row
# ---------------------------------------------------------------------------

def with_neighbors(df: DataFrame, keys: list[str], order: list[str],
                   bucketing: Bucketing, fields: list[str],
                   back: int = 0, forward: int = 0,
                   prefix: str = "") -> DataFrame:
    """Add ``{prefix}prev1..prev{back}`` and ``{prefix}next1..next{forward}``.

    Each is a struct of ``order`` and ``fields`` for the key's row that many
    places before or after the current one, or null at the key's edge.
    Across bucket edges the missing neighbours come from halo rows: for every
    bucket, the last ``back`` rows of the key before it and the first
    ``forward`` rows after it.
    """
    cols = list(dict.fromkeys([*order, *fields]))
    row = F.struct(*[F.col(c) for c in cols])

    def _add(frame: DataFrame, w) -> DataFrame:
        extra = [F.lag(row, i).over(w).alias(f"{prefix}prev{i}") for i in range(1, back + 1)]
        extra += [F.lead(row, i).over(w).alias(f"{prefix}next{i}") for i in range(1, forward + 1)]
        return frame.select("*", *extra)

    if bucketing.count <= 1:
        return _add(df, Window.partitionBy(*keys).orderBy(*order))

    d = df.withColumn(BUCKET, bucketing.column)
    inner = Window.partitionBy(*keys, BUCKET)
    by_key = Window.partitionBy(*keys).orderBy(*order)
    halos = []
    if back:
        desc = inner.orderBy(*[F.col(c).desc() for c in order])
        tail = d.withColumn("_rk", F.row_number().over(desc)).filter(F.col("_rk") <= back)
        tail = tail.select(*keys, BUCKET, *cols,
                           F.collect_list(row).over(by_key.rowsBetween(-back, -1)).alias("_h"),
                           F.lag(BUCKET).over(by_key).alias("_ob"))
        halos.append(tail.filter(F.col("_ob").isNull() | (F.col("_ob") != F.col(BUCKET)))
                     .select(*keys, BUCKET, F.explode("_h").alias("_r")))
    if forward:
        asc = inner.orderBy(*order)
        head = d.withColumn("_rk", F.row_number().over(asc)).filter(F.col("_rk") <= forward)
        head = head.select(*keys, BUCKET, *cols,
                           F.collect_list(row).over(by_key.rowsBetween(1, forward)).alias("_h"),
                           F.lead(BUCKET).over(by_key).alias("_ob"))
        halos.append(head.filter(F.col("_ob").isNull() | (F.col("_ob") != F.col(BUCKET)))
                     .select(*keys, BUCKET, F.explode("_h").alias("_r")))

    base = d.withColumn("_halo", F.lit(False))
    for h in halos:
        h = h.select(*keys, BUCKET, "_r.*").withColumn("_halo", F.lit(True))
        base = base.unionByName(h, allowMissingColumns=True)
    out = _add(base, inner.orderBy(*order)).filter(~F.col("_halo"))
    return out.drop("_halo", BUCKET)


# ---------------------------------------------------------------------------
# The next (or previous) row of the key that satisfies a predicate
# ---------------------------------------------------------------------------

def next_matching(df: DataFrame, keys: list[str], order: list[str],
                  bucketing: Bucketing, pred: Column, fields: list[str],
                  name: str, include_current: bool = False) -> DataFrame:
    """Add ``name``: a struct of the first later row of the key where ``pred`` holds.

    Rows in between are skipped however far away the match is.  Null when no
    later row matches.  The lookup runs over the rows in reverse order, where
    "the next match" is "the latest match so far": a growing frame that
    Spark evaluates incrementally, not a shrinking one recomputed per row.
    """
    cols = list(dict.fromkeys([*order, *fields]))
    row = F.struct(*[F.col(c) for c in cols])
    hit = F.when(pred, row)
    end = 0 if include_current else -1
    desc = [F.col(c).desc() for c in order]
    if bucketing.count <= 1:
        w = Window.partitionBy(*keys).orderBy(*desc).rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", F.last(hit, ignorenulls=True).over(w).alias(name))

    d, keys = _with_key(df.withColumn(BUCKET, bucketing.column), keys)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*desc).rowsBetween(Window.unboundedPreceding, end)
    local = d.select("*", F.last(hit, ignorenulls=True).over(w).alias("_local"))
    summary = d.groupBy(*keys, BUCKET).agg(F.min(hit).alias("_s"))
    later = (Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    suffix = summary.select(*keys, BUCKET, F.last("_s", ignorenulls=True).over(later).alias("_after"))
    joined = _join_prefix(local, suffix, keys, bucketing)
    return joined.select(*df.columns, F.coalesce("_local", "_after").alias(name))
