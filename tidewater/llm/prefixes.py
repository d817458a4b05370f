"""Prefix tree of conversations: which beginnings they share, and how much of their text that repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import look_up
from tidewater.session import checkpoint_root

#: Counters in each row of the sketch: four per prefix, within these bounds. A sketch is sent to every task.
FEWEST_CELLS, MOST_CELLS = 1 << 16, 1 << 24
#: Odd factors, one per row of the sketch, by which a prefix finds its counters.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Counters that are added up as one piece.
PIECE = 1 << 16
#: Conversations whose ids lie in one range of this width are joined as text before they are gathered.
ID_RANGE = 4096


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of conversations, as a tree.

    ``turns`` holds the turns of conversations, ``conversations`` the ids of all of them if some have no turns.
    Turns are ordered by ``order`` (null first, then by role and text); null roles and texts count as empty.

    The first result has one row per node, that is per distinct sequence of the first ``depth`` turns (role and text):
    ``node`` (a key), ``depth``, ``conv_id`` (the smallest member; members are the conversations that begin so),
    ``parent_conv_id`` (null at the root, which all conversations share), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes below or at this one without children) and ``saved_tokens`` (characters that needn't be stored again
    below or at this node, if equal beginnings are stored once). The second says in which ``node`` every
    conversation (``conv_id``) ends. Without conversations both are empty.

    A count-min sketch never counts too little, so a prefix that it counts once is a conversation's own, with all
    that follows. Such tails need no grouping; only the prefixes before them are shuffled. The sketch is bounded, so
    it proves fewer tails on a corpus of many more prefixes than it has counters; the result is the same.
    """
    checkpoint_root(turns.sparkSession)
    prefixes = _prefixes(turns, conversations, id, order, role, text).checkpoint()
    alone = _counted_once(prefixes)
    own = Window.partitionBy("conv_id")
    marked = (prefixes.withColumn("_first_own", F.min(F.when(alone(F.xxhash64("node")), F.col("depth"))).over(own))
              .withColumn("_tail", F.coalesce(F.col("depth") > F.col("_first_own"), F.lit(False))).checkpoint())
    tail = marked.filter("_tail").select(
        "node", "depth", "conv_id", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"))
    return (tail.unionByName(_shared(marked.filter(~F.col("_tail")))),
            prefixes.filter("depth = length").select("node", "conv_id"))


def _prefixes(turns: DataFrame, conversations: DataFrame | None, id: str, order: str, role: str, text: str) -> DataFrame:
    """One row per conversation and depth from 0 on, with a key of all turns so far.

    The key comes from running sums of hashes, each of a turn and its place, so texts are read once and not moved again.
    """
    said = turns.select(F.col(id).cast("long").alias("conv_id"), F.col(order).alias("_at"),
                        F.coalesce(role, F.lit("")).alias("_role"), F.coalesce(text, F.lit("")).alias("_text"))
    said = said.select("conv_id", "_at", "_role", F.char_length("_text").alias("_length"),
                       *(F.xxhash64(F.lit(i), "_role", "_text").alias(f"_turn{i}") for i in range(3)))
    in_order = Window.partitionBy("conv_id").orderBy("_at", "_role", "_turn0", "_turn1", "_turn2")
    placed = said.withColumn("depth", F.row_number().over(in_order).cast("long"))
    sums = [F.sum(F.shiftright(F.xxhash64("depth", f"_turn{i}"), 24)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
            for i in range(3)]
    steps = placed.select("conv_id", "depth", F.col("_length").cast("long").alias("characters"),
                          F.md5(F.concat_ws(",", "depth", *sums)).alias("node"))
    lengths = said.groupBy("conv_id").agg(F.count("*").alias("length"))
    if conversations is not None:
        every = conversations.select(F.col(id).cast("long").alias("conv_id")).distinct()
        lengths = every.join(lengths, "conv_id", "left").fillna(0, ["length"])
    root = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("characters"),
                          F.lit("root").alias("node"))
    return root.unionByName(steps).join(lengths, "conv_id")


def _counted_once(prefixes: DataFrame):
    """A function from the hash of a prefix to whether a count-min sketch of all prefixes counts it only once."""
    cells = FEWEST_CELLS
    while cells < min(MOST_CELLS, 4 * prefixes.count()):
        cells *= 2
    shift = np.uint64(64 - cells.bit_length() + 1)

    def places(hashes: pd.Series) -> Iterator[np.ndarray]:
        for factor in FACTORS:
            yield ((hashes.to_numpy(np.int64).view(np.uint64) * np.uint64(factor)) >> shift).astype(np.int64)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = np.zeros((len(FACTORS), cells), np.uint8)
        for frame in frames:
            for row, at in zip(sketch, places(frame["hash"])):
                cell, times = np.unique(at, return_counts=True)
                row[cell] = np.minimum(row[cell] + times, 2)
        pieces = sketch.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pd.DataFrame({"piece": used, "counts": [pieces[i].tobytes() for i in used]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for piece, counts in zip(frame["piece"], frame["counts"]):
                counts = np.frombuffer(counts, np.uint8)
                total[piece] = np.minimum(total[piece] + counts, 2) if piece in total else counts
        yield pd.DataFrame({"piece": list(total), "counts": [c.tobytes() for c in total.values()]})

    layout = "piece long, counts binary"
    sketch = np.zeros((len(FACTORS) * cells // PIECE, PIECE), np.uint8)
    summed = prefixes.select(F.xxhash64("node").alias("hash")).mapInPandas(count, layout).repartition("piece").mapInPandas(add, layout)
    for piece, counts in summed.toLocalIterator():
        sketch[piece] = np.frombuffer(counts, np.uint8)
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch.reshape(len(FACTORS), cells))

    @F.pandas_udf("boolean")
    def alone(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.min([row[at] for row, at in zip(shared.value, places(hashes))], axis=0) == 1)

    return alone


def _shared(prefixes: DataFrame) -> DataFrame:
    """The nodes of prefixes that may be shared, by exact grouping.

    Every node belongs to its smallest member, which then also owns all nodes that follow in its own turns. What
    a node's whole subtree adds up to is therefore the sum over its members of what each of them owns from that
    depth on: a running sum within a conversation, then a sum per node.
    """
    members = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n"), F.count(F.when(F.col("depth") == F.col("length"), 1)).alias("n_ends"))
    known = look_up(prefixes, members, "node", "n")
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = upward.rowsBetween(Window.unboundedPreceding, 0)
    owned = F.col("owner") == F.col("conv_id")
    has_tail = (F.col("depth") == F.col("_first_own")) & (F.col("depth") < F.col("length"))
    summed = known.select(
        "node", "depth", "conv_id", F.lead("owner").over(upward).alias("parent"),
        (F.coalesce(F.lag(owned).over(upward), F.lit(False)) | F.coalesce(has_tail, F.lit(False))).cast("long").alias("child"),
        F.sum((owned & ((F.col("n_ends") == F.col("n")) | F.coalesce(has_tail, F.lit(False)))).cast("long")).over(below).alias("leaves"),
        F.sum(F.when(owned, (F.col("n") - 1) * F.col("characters")).otherwise(0)).over(below).alias("saved"))
    return summed.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))


def id_digests(members: DataFrame, group: str = "node", id: str = "conv_id") -> DataFrame:
    """SHA-256 (lowercase hex, ``digest``) of each group's ids: in decimal, ascending and joined by commas.

    Ids must be unique within a group. Those close to each other are joined first, and the pieces then pass one by
    one through the digest, so that a group of any size takes little memory.
    """
    pieces = (members.groupBy(F.col(group).alias("group"), F.floor(F.col(id) / ID_RANGE).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list(id)), ",").alias("ids")))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, hashlib.sha256()
        for frame in frames:
            done = []
            for group_, ids in zip(frame["group"], frame["ids"]):
                if group_ == now:
                    state.update(b",")
                else:
                    if now is not None:
                        done.append((now, state.hexdigest()))
                    now, state = group_, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["group", "digest"])
        if now is not None:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["group", "digest"])

    return (pieces.repartition("group").sortWithinPartitions("group", "range").mapInPandas(digest, "group string, digest string")
            .withColumnRenamed("group", group))
