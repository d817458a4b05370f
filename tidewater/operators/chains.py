"""Chains of rows that each name the next one, followed through keys of any size.

"After this match, go on behind its end" and "this reading sets the next deadline"
make every step depend on the one before.  No window function can follow such
links, and a scan per key puts a busy key into one task.  Here every time range is
a task: it finds for each of its rows where the chain leaves the range.  Only rows
at which some chain enters a range are then followed from range to range, by
doubling the length of their links, and each task finally walks from its entries.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.session import cut

#: Parts into which the keys of a time range are dealt.
PARTS = 16


def _targets(rows: pd.DataFrame, at: list[str], to: list[str]) -> np.ndarray:
    """The place of each row's next row: its own at the end of a chain, -1 if that row isn't here."""
    here = pd.MultiIndex.from_frame(rows[["_key", *at]])
    return here.get_indexer(pd.MultiIndex.from_frame(rows[["_key", *to]].set_axis(["_key", *at], axis=1)))


def follow(links: DataFrame, keys: list[str], order: list[str], next: str = "next", first: str = "first") -> DataFrame:
    """The rows of ``links`` on the chains that begin at rows where ``first`` holds.

    ``order`` holds numeric columns that are never null and tell the rows of a key apart; ``next`` is a struct of them
    that names a later row of the same key, or null at a chain's end.
    """
    b = ordered.order_buckets(links, order[0])
    at, to = [f"_at{i}" for i in range(len(order))], [f"_to{i}" for i in range(len(order))]
    # Beside the end of a chain stands the row itself: pandas would turn columns with nulls into inexact ones.
    rows = cut(links.select(
        F.to_json(F.struct(*keys)).alias("_key"), *(F.col(o).cast("long").alias(a) for o, a in zip(order, at)),
        *(F.coalesce(F.col(next)[o], F.col(o)).cast("long").alias(t) for o, t in zip(order, to)),
        F.coalesce(first, F.lit(False)).alias("_in"), b.column.alias("_range"),
        F.pmod(F.hash(*keys), F.lit(PARTS)).alias("_part")))
    places = ", ".join(f"{a} long" for a in at)
    entered = rows.filter("_in").select("_key", *at)
    if b.count > 1:
        def leave(rows: pd.DataFrame) -> pd.DataFrame:
            step = _targets(rows, at, to)
            end = np.where(step < 0, np.arange(len(rows)), step)
            while (end[end] != end).any():
                end = end[end]
            out = rows[["_key", *at]].copy()
            out[to] = rows[to].to_numpy()[end]
            return out[step[end] < 0]

        exits = cut(rows.groupBy("_range", "_part").applyInPandas(leave, f"_key string, {places}, {places.replace('_at', '_to')}"))
        entries = exits.select("_key", *(F.col(t).alias(a) for t, a in zip(to, at))).union(entered).distinct()
        hops = [cut(exits.join(entries, ["_key", *at]))]
        while hops[-1].take(1):
            further = hops[-1].select("_key", *(F.col(c).alias(n) for c, n in zip([*at, *to], [*to, *(f"_far{i}" for i in range(len(at)))])))
            hops.append(cut(hops[-1].join(further, ["_key", *to]).select(
                "_key", *at, *(F.col(f"_far{i}").alias(t) for i, t in enumerate(to)))))
        for hop in reversed(hops[:-1]):
            entered = cut(entered.union(entered.join(hop, ["_key", *at]).select("_key", *to)).distinct())

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        step, on = _targets(rows, at, to).tolist(), np.zeros(len(rows), bool)
        for now in np.flatnonzero(rows["_in"]).tolist():
            while now >= 0 and not on[now]:
                on[now] = True
                now = step[now]
        return rows.loc[on, ["_key", *at]]

    marked = rows.drop("_in").join(entered.withColumn("_in", F.lit(True)), ["_key", *at], "left").fillna(False, ["_in"])
    on_chain = marked.groupBy("_range", "_part").applyInPandas(walk, f"_key string, {places}")
    same = reduce(lambda a, b: a & b, (F.col(o) == F.col(a) for o, a in zip(order, at)), F.to_json(F.struct(*keys)) == F.col("_key"))
    return links.join(on_chain, same, "left_semi")
