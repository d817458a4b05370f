"""Sharding: pack documents into shards of nearly equal size, equal texts together."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import look_up, match, others
from tidewater.llm.exact import digest
from tidewater.session import cut

#: Rows of one key that a task puts in order.
ROWS_PER_CHUNK = 1_000_000


class Bins:
    """Open bins in a balanced search tree (a treap) by remaining capacity."""

    def __init__(self):
        self.root, self.random = None, random.Random(0)

    def add(self, left: int, bin: int) -> None:
        low, high = self._split(self.root, (left, bin))
        self.root = self._join(self._join(low, [None, (left, bin), self.random.random(), None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        node = high
        while node and node[0]:
            node = node[0]
        if node:
            high = self._split(high, (node[1][0], node[1][1] + 1))[1]
        self.root = self._join(low, high)
        return node and node[1]

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if not node:
            return None, None
        if node[1] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[0], key)
        return low, [high, node[1], node[2], node[3]]

    def _join(self, low: list | None, high: list | None) -> list | None:
        if not low or not high:
            return low or high
        if low[2] < high[2]:
            return [low[0], low[1], low[2], self._join(low[3], high)]
        return [self._join(low, high[0]), high[1], high[2], high[3]]


def best_fit(groups: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int, int]] | None:
    """Place groups, given as (size, how many) with the largest size first: the (size, bin, how many) that go together.

    Every group enters the fullest bin with room, or a new one.  That bin stays the fullest one
    for the next group of the same size, so equal groups enter it at once.  None if it takes over ``most`` bins.
    """
    bins, made, placed = Bins(), 0, []
    for size, count in groups:
        while count:
            found = bins.take(size)
            if not found:
                if made == most:
                    return None
                found, made = (capacity, made), made + 1
            left, bin = found
            fit = min(count, left // size)
            bins.add(left - fit * size, bin)
            placed.append((size, bin, fit))
            count -= fit
    return placed


def spread(groups: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Place groups as :func:`best_fit` does, in so many shards, with the least capacity that it needs for them.

    A group above the mean of what is left gets a shard of its own.
    """
    groups, alone, rest = list(groups), [], sum(size * count for size, count in groups)
    while groups and len(alone) < shards - 1 and groups[0][0] * (shards - len(alone)) > rest:
        size, count = groups[0]
        alone.append((size, len(alone), 1))
        rest -= size
        groups[:1] = [(size, count - 1)] if count > 1 else []
    bins = shards - len(alone)
    low = high = max([-(-rest // bins), *(size for size, _ in groups[:1])])
    step = 1
    while (best := best_fit(groups, high, bins)) is None:
        low, high, step = high + 1, high + step, step * 2
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(groups, middle, bins)
        if tried is None:
            low = middle + 1
        else:
            best, high = tried, middle
    return alone + [(size, len(alone) + bin, count) for size, bin, count in best]


def _numbered(rows: DataFrame, key: str, order: list[str], name: str, chunks: int) -> DataFrame:
    """Number the rows of every ``key`` from 0 without gaps; each is ordered in so many chunks, so no task holds a frequent one."""
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = cut(rows.groupBy(key, "_chunk").agg(F.count("*").alias("n"))).selectExpr(
        key, "_chunk", f"sum(n) OVER (PARTITION BY {key} ORDER BY _chunk) - n AS _before")
    place = F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order))
    return match(rows, before, [key, "_chunk"]).withColumn(name, F.col("_before") - 1 + place).drop("_chunk", "_before")


def pack(docs: DataFrame, shards: int = 40, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every document.

    A document's size is its UTF-8 bytes plus 16; a null text has none and counts
    as equal to the empty one. Equal texts share a shard. Slots number a shard's
    documents from 0 without gaps. The new columns replace those of the same names.

    Best-fit-decreasing packing places every group of equal texts. Groups of one
    size are interchangeable, so Spark's driver only sees how many there are of each
    size: at most the square root of twice the corpus's bytes, as different sizes
    add up. A group then takes its shard by its rank among those of its size.
    """
    spark = docs.sparkSession
    rows = docs.select(*others(docs, "size", "shard", "slot"), digest(F.col(text)).alias("_digest"),
                       (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16).alias("size"))
    groups = cut(rows.groupBy("_digest").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_copies")))
    sizes = sorted((tuple(r) for r in groups.groupBy("_bytes").count().collect()), reverse=True)
    runs, until = [], dict.fromkeys((size for size, _ in sizes), 0)
    for size, shard, count in spread(sizes, shards):
        until[size] += count
        runs.append((size, until[size], shard))
    runs = (spark.createDataFrame(runs, "_bytes long, until long, shard int").groupBy("_bytes")
            .agg(F.sort_array(F.collect_list(F.struct("until", "shard"))).alias("_runs")))
    ranked = _numbered(groups, "_bytes", ["_digest"], "_rank", 1 + sum(count for _, count in sizes) // ROWS_PER_CHUNK)
    placed = cut(match(ranked, runs, ["_bytes"]).select(
        "_digest", "_copies", F.filter("_runs", lambda run: run["until"] > F.col("_rank"))[0]["shard"].alias("shard")))
    count = groups.agg(F.sum("_copies")).first()[0] or 0
    return (_numbered(look_up(rows, placed, "_digest", "_copies"), "shard", [id, "_digest"], "slot", 16 + count // (ROWS_PER_CHUNK * shards))
            .select(*others(docs, "size", "shard", "slot"), "size", "shard", "slot"))
