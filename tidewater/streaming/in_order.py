"""Keyed streams worked through in event-time order, with deadlines that can be moved and lifted.

Events arrive in disorder.  They wait in the state until the watermark has passed them, so
that none can come before them any more, and are then handed on key by key and by time.  A
deadline fires between events at its own time, also if no further event comes.  Keys are dealt
into groups whose state is read and written as a whole, since each access costs far more than
an event.  Events travel to their group in packs for the same reason, so that a busy key's task
doesn't unpack them one by one.  State lies in RocksDB on the executors' disks and in the checkpoint, not in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Groups of keys. A kept state belongs to this number.
GROUPS = 1024
#: Events that are Python objects at one time.
AT_ONCE = 10_000
#: Events that a task deals into packs at one time.
DEALT = 1_000_000

#: What a step knows, its results, and the time in ms at which it wants to be called without an event, or None.
Step = Callable[[tuple | None, tuple | None, int], tuple[tuple | None, list[tuple], int | None]]


def _packed(table: pa.Table) -> tuple[bytes]:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return (sink.getvalue().to_pybytes(),)


def _unpacked(state: tuple[bytes]) -> pa.Table:
    return pa.ipc.open_stream(bytes(state[0])).read_all()


def _packs(batches: Iterator[pa.RecordBatch], events: StructType) -> Iterator[pa.RecordBatch]:
    """One row for the events of a group, with the time of the latest one."""
    names, kind = events.names, to_arrow_schema(events)

    def deal(gathered: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(gathered).sort_by("group").combine_chunks()
        counts = rows.group_by("group", use_threads=False).aggregate([("at", "max"), ("at", "count")])
        ends = pc.cumulative_sum(counts["at_count"]).to_pylist()
        sorted_events = rows.select(names).cast(kind)
        packs = [_packed(sorted_events.slice(end - n, n))[0] for end, n in zip(ends, counts["at_count"].to_pylist())]
        return pa.RecordBatch.from_pydict({"group": counts["group"].combine_chunks(), "latest": counts["at_max"].combine_chunks(),
                                           "events": pa.array(packs, pa.binary())})

    gathered = []
    for batch in batches:
        if batch.num_rows:
            gathered.append(batch)
        if sum(b.num_rows for b in gathered) >= DEALT:
            yield deal(gathered)
            gathered = []
    if gathered:
        yield deal(gathered)


class InOrder(StatefulProcessor):
    """Calls ``step`` with each event of a key by event time, and without one when a deadline is reached.

    ``events`` is the schema of an event, which begins with its key and its time in ms; ``memory`` is that of a key, its
    deadline and what is kept of it in between.
    """

    def __init__(self, step: Step, events: StructType, memory: StructType, result: list[str]):
        self.step, self.events, self.memory, self.result = step, events, memory, result

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "events binary")
        self.known = handle.getValueState("known", "keys binary")
        self.timer = handle.getValueState("timer", "at long")
        self.worked = handle.getValueState("worked", "until long")

    def _wake_at(self, time: int | None) -> None:
        """Keep one timer per group: at its first deadline or waiting event."""
        before = self.timer.get()[0] if self.timer.exists() else None
        if before == time:
            return
        if before is not None:
            self.handle.deleteTimer(before)
        if time is None:
            self.timer.clear()
        else:
            self.handle.registerTimer(time)
            self.timer.update((time,))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = [self.timer.get()[0]] if self.timer.exists() else []
        until = self.worked.get()[0] if self.worked.exists() else None
        for frame in rows:
            for pack in frame["events"]:
                events = _unpacked((pack,))
                if until is not None:
                    events = events.filter(pc.greater(events["at"], until))
                if len(events):
                    self.waiting.appendValue(_packed(events))
                    times.append(pc.min(events["at"]).as_py())
        self._wake_at(min(times, default=None))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        waiting = pa.concat_tables([to_arrow_schema(self.events).empty_table(), *map(_unpacked, self.waiting.get())])
        is_ready = pc.less_equal(waiting["at"], now)
        later = waiting.filter(pc.invert(is_ready))
        ready = waiting.filter(is_ready).sort_by([(name, "ascending") for name in self.events.names], null_placement="at_start")
        known = {}
        if self.known.exists():
            known = {of: (memory and tuple(memory.values()), deadline)
                     for of, deadline, memory in zip(*(c.to_pylist() for c in _unpacked(self.known.get()).columns))}
        out = []

        def work(of, event: tuple | None, time: int) -> None:
            """Fire what is due for a key until ``time``, then hand on its event, if any."""
            memory, deadline = known.pop(of, (None, None))
            while deadline is not None and deadline <= time:
                memory, found, deadline = self.step(memory, None, deadline)
                out.extend((of, *row) for row in found)
            if event is not None:
                memory, found, deadline = self.step(memory, event, time)
                out.extend((of, *row) for row in found)
            if memory is not None or deadline is not None:
                known[of] = memory, deadline

        for part in ready.to_batches(AT_ONCE):
            for of, *event in zip(*(c.to_pylist() for c in part.columns)):
                work(of, tuple(event), event[0])
        for of in list(known):
            work(of, None, now)

        self.worked.update((now,))
        if len(ready):
            self.waiting.put([_packed(later)]) if len(later) else self.waiting.clear()
        if known:
            keys = [{"key": of, "deadline": deadline, "memory": memory} for of, (memory, deadline) in known.items()]
            self.known.update(_packed(pa.Table.from_pylist(keys, to_arrow_schema(self.memory))))
        else:
            self.known.clear()
        times = [deadline for _, deadline in known.values() if deadline is not None]
        self._wake_at(min([*times, pc.min(later["at"]).as_py()] if len(later) else times, default=None))
        if out:
            yield pd.DataFrame(out, columns=self.result)


def in_order(events: DataFrame, key: str, time: str, fields: list[str], step: Step, memory: str, result: str,
             delay_ms: int, unit_ms: int = 1) -> DataFrame:
    """Run ``step`` over a stream's events, key by key in the order of ``time``, then of ``fields``.

    ``time`` counts units of ``unit_ms``, but steps see milliseconds. ``result`` is the schema of the results, the key first. Events that
    are more than ``delay_ms`` behind the latest one may be left out, and those without a time are. Start the query with the session's
    state store set to RocksDB, as :func:`use_disk_state` does.
    """
    rows = events.select(F.col(key).alias("key"), (F.col(time) * unit_ms).alias("at"), *fields).where("at IS NOT NULL")
    kept = StructType.fromDDL(f"key {rows.schema['key'].dataType.simpleString()}, deadline long, memory struct<{memory}>")
    schema = rows.schema
    processor = InOrder(step, schema, kept, StructType.fromDDL(result).names)
    return (rows.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(GROUPS)))
            .mapInArrow(lambda batches: _packs(batches, schema), "group long, latest long, events binary")
            .withColumn("event_time", F.timestamp_millis("latest"))
            .withWatermark("event_time", f"{delay_ms} milliseconds").groupBy("group")
            .transformWithStateInPandas(processor, result, "append", "eventTime"))


def use_disk_state(events: DataFrame) -> None:
    """Keep the state of streams that start from now on in RocksDB, so that it may outgrow the executors' memory."""
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


# ---------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------


def rises(readings: DataFrame, span_ms: int = 5000, delay_ms: int = 60_000) -> DataFrame:
    """Alert once a sensor's level has not fallen below its baseline for ``span_ms``: (id, alert_ts).

    The rule is that of the batch job; an alert comes as soon as the watermark has passed its deadline.
    """
    def step(known, event, now):
        if event is None:
            return None, [(now,)], None
        deadline, base = known or (None, None)
        if known is None or event[1] < base:
            deadline, base = now + span_ms, event[1]
        return (deadline, base), [], deadline

    return in_order(readings.where(F.col("vc").isNotNull()), "id", "ts", ["vc"], step, "deadline long, base int",
                    "id string, alert_ts long", delay_ms)


def unpaid_orders(events: DataFrame, within_s: int = 1800, delay_ms: int = 1_800_000) -> DataFrame:
    """Orders not paid within ``within_s`` of their create (``timeout``) and pays without one (``no_create``).

    Returns (order_id, status, seq, ts in s) as soon as the watermark allows. An order that is created again counts
    from then on, unless its deadline has passed before.
    """
    def step(known, event, now):
        if event is None:
            return None, [("timeout", *known)], None
        _, seq, kind = event
        if kind == "create":
            return (seq, now // 1000), [], now + within_s * 1000
        if known is None and kind == "pay":
            return None, [("no_create", seq, now // 1000)], None
        return None, [], None

    return in_order(events, "order_id", "ts", ["seq", "event_type"], step, "seq long, ts long",
                    "order_id long, status string, seq long, ts long", delay_ms, unit_ms=1000)
