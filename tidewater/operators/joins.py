"""Joins the event logs need: as-of rule lookup and lateral table functions.

Spark has no as-of join.  Looking up "the latest rule in force at this
event's time" is written here two ways: a broadcast range join when the rule
table is proven small (its row count is measured first), and otherwise an
ordered scan over the union of events and rules, where each event picks up
the running maximum of the rules before it.  Both give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered

# Largest rule table shared with every task; each event is compared with
# every rule of the broadcast table, so this also bounds the per-row work.
BROADCAST_RULES = 1000


def latest_rules(rules: DataFrame, ts: str, order: str, value: str) -> DataFrame:
    """One rule per timestamp (the largest ``order`` wins), with its validity range."""
    per_ts = rules.groupBy(ts).agg(F.max_by(value, order).alias(value),
                                   F.max(order).alias(order))
    w = Window.orderBy(ts)
    return per_ts.select(F.col(ts).alias("_from"), F.lead(ts).over(w).alias("_to"), order, value)


def as_of(events: DataFrame, rules: DataFrame, event_ts: str, rule_ts: str,
          rule_order: str, rule_value: str, out: str,
          broadcast_limit: int = BROADCAST_RULES) -> DataFrame:
    """Add ``out``: ``rule_value`` of the rule with the largest ``rule_ts`` <= the event's.

    Ties in ``rule_ts`` go to the largest ``rule_order``; events before the
    first rule get null.
    """
    n = rules.count()
    if n <= broadcast_limit:
        ranges = latest_rules(rules, rule_ts, rule_order, rule_value)
        cond = (F.col(event_ts) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(event_ts) < F.col("_to")))
        joined = events.join(F.broadcast(ranges), cond, "left")
        return joined.select(*events.columns, F.col(rule_value).alias(out))
    return as_of_scan(events, rules, event_ts, rule_ts, rule_order, rule_value, out)


def _instant(df: DataFrame, ts: str):
    """A time column as a whole number: microseconds of a timestamp, numbers as they are."""
    kind = df.schema[ts].dataType.typeName()
    if kind == "timestamp_ntz":
        return F.unix_micros(F.col(ts).cast("timestamp"))
    return F.unix_micros(ts) if kind == "timestamp" else F.col(ts).cast("long")


def as_of_scan(events: DataFrame, rules: DataFrame, event_ts: str, rule_ts: str,
               rule_order: str, rule_value: str, out: str) -> DataFrame:
    """The as-of lookup as an ordered scan, for rule tables of any size."""
    cols = events.columns
    kind = f"struct<t:bigint,o:bigint,v:{rules.schema[rule_value].dataType.simpleString()}>"
    e = events.select(F.struct(*cols).alias("_e"), _instant(events, event_ts).alias("_t"),
                      F.lit(1).alias("_kind"), F.monotonically_increasing_id().alias("_i"),
                      F.lit(None).cast(kind).alias("_rule"))
    r = rules.select(F.lit(None).alias("_e"), _instant(rules, rule_ts).alias("_t"),
                     F.lit(0).alias("_kind"), F.col(rule_order).cast("long").alias("_i"),
                     F.struct(_instant(rules, rule_ts).alias("t"), F.col(rule_order).cast("long").alias("o"),
                              F.col(rule_value).alias("v")).alias("_rule"))
    both = e.unionByName(r, allowMissingColumns=True).withColumn("_key", F.struct("_t", "_kind", "_i"))
    b = ordered.order_buckets(both, "_t", min_buckets=events.sparkSession.sparkContext.defaultParallelism)
    scanned = ordered.running_aggregates(both, [], ["_key"], b,
                                         [ordered.Running("_cur", "max_struct", F.col("_rule"))])
    return scanned.where(F.col("_kind") == 1).select("_e.*", F.col("_cur.v").alias(out))
