"""Sequence pattern matching over keyed, ordered events.

A pattern is a sequence of stages, each a boolean ``Column`` over one event.
Events of a key are matched in (time, arrival) order.  Rather than running an
automaton row by row, every pattern shape the library supports is expressed
with set-oriented building blocks that Spark runs in the JVM:

* *next* / *not next* (strict contiguity): neighbours from an ordered scan;
* *followed by* (skip till next match): the next row satisfying a predicate;
* *followed by any* and bounded repetition ``within`` a time span: a band
  join on (key, time bucket), which only pairs events close in time;
* repetition between stop events (*until*): segments numbered by a running
  count of stop events.

Non-matching rows are never filtered out before adjacency is decided, since
they break contiguity.  A match is returned as one row with the key, the
matched events' arrival numbers in order (``match_seqs``) and the first and
last event time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.chains import follow
from tidewater.session import cut


def match_row(key: str, events: Column, seq: str = "seq", ts: str = "ts") -> list[Column]:
    """Columns of a match from an ordered array of event structs."""
    return [F.col(key).alias(key),
            F.transform(events, lambda e: e[seq]).alias("match_seqs"),
            events[0][ts].alias("first_ts"),
            F.element_at(events, -1)[ts].alias("last_ts")]


def single(df: DataFrame, key: str, stage: Column) -> DataFrame:
    """One-stage pattern: each event satisfying ``stage`` is a match."""
    ev = F.array(F.struct("ts", "seq"))
    return df.where(stage).select(*match_row(key, ev))


def strict_sequence(df: DataFrame, key: str, order: list[str], bucketing: ordered.Bucketing,
                    stages: list, within: int | None = None) -> DataFrame:
    """Stages matched by consecutive events of the key (``next`` contiguity).

    ``stages`` are functions from an event struct-like accessor to a Column;
    the first receives the current row, the following ones its successors.
    """
    n = len(stages)
    nb = ordered.with_neighbors(df, [key], order, bucketing, ["vc"], forward=n - 1)
    cur = F.struct(*[F.col(c) for c in dict.fromkeys([*order, "vc"])])
    events = [cur] + [F.col(f"next{i}") for i in range(1, n)]
    cond = F.lit(True)
    for ev, stage in zip(events, stages):
        cond = cond & ev.isNotNull() & F.coalesce(stage(ev), F.lit(False))
    if within is not None:
        cond = cond & (events[-1]["ts"] - F.col("ts") < within)
    return nb.where(cond).select(*match_row(key, F.array(*events)))


@dataclass(frozen=True)
class Stage:
    """A stage of :func:`sequences`: ``least`` to ``most`` events in a row for which ``when`` holds.

    The first of them comes directly after the stage before or, with ``skip``,
    is the first such event after it.  A stage with ``least`` 0 may be left out.
    """

    when: Column
    least: int = 1
    most: int = 1
    skip: bool = False


def sequences(df: DataFrame, keys: list[str], order: list[str], bucketing: ordered.Bucketing,
              stages: list[Stage], fields: tuple[str, ...] = (), within: int | None = None) -> DataFrame:
    """Every way in which events of a key pass all stages, as ``events``: structs of ``order`` and ``fields``.

    With ``within``, the last event is less than that after the first in the
    first ``order`` column.  Matches may overlap.  Stages without ``skip``
    between them are decided together from a row's neighbours, so a pattern
    takes one ordered scan, and two more for every ``skip``.
    """
    if any(s.skip and not s.least for s in stages):
        raise ValueError("a stage with skip needs at least one event")
    blocks: list[list[int]] = [[]]
    for number, stage in enumerate(stages):
        if stage.skip and number:
            blocks.append([])
        blocks[-1].append(number)
    shown = list(dict.fromkeys([*order, *fields]))
    rows = df.select(*dict.fromkeys([*keys, *shown]),
                     F.array(*(F.coalesce(s.when, F.lit(False)) for s in stages)).alias("_is"))
    later: list[str] = []
    for block in reversed(blocks):
        longest = sum(stages[i].most for i in block)
        near = ordered.with_neighbors(rows, keys, order, bucketing, [*shown, "_is", *later], forward=longest - 1)
        here = [F.struct(*shown, "_is", *later), *(F.col(f"next{i}") for i in range(1, longest))]
        found = []
        for counts in product(*(range(stages[i].least, stages[i].most + 1) for i in block)):
            kinds = [i for i, n in zip(block, counts) for _ in range(n)]
            if kinds:
                fits = reduce(and_, (F.coalesce(e["_is"][i], F.lit(False)) for e, i in zip(here, kinds)))
                events = F.array(*(F.struct(*(e[c].alias(c) for c in shown)) for e, _ in zip(here, kinds)))
                rest = here[len(kinds) - 1]["_later"]["_found"] if later else None
                found.append(F.when(fits, F.array(events) if rest is None else _joined(events, rest)))
        rows = near.select(*rows.columns, F.array_distinct(F.flatten(F.array_compact(F.array(*found)))).alias("_found"))
        if block is not blocks[0]:
            rows = ordered.next_matching(rows.drop(*later), keys, order, bucketing, F.col("_is")[block[0]],
                                         ["_found"], "_later").drop("_found")
            later = ["_later"]
    matches = rows.select(*keys, F.explode("_found").alias("events"))
    if within is None:
        return matches
    return matches.where(F.element_at("events", -1)[order[0]] - F.col("events")[0][order[0]] < within)


def _joined(events: Column, rest: Column) -> Column:
    """``events`` in front of each of the lists in ``rest``."""
    return F.transform(rest, lambda r: F.concat(events, r))


def non_overlapping(matches: DataFrame, keys: list[str], order: list[str], resume: int | None = None) -> DataFrame:
    """Of the matches found by :func:`sequences`, those that are left if each one reported hides what overlaps it.

    The match that ends first is reported, of several such the one that starts first.  The search then goes on
    with matches that start behind its last event or, with ``resume``, at its event of that number (from 1) or later,
    if it has as many.
    The ``order`` columns must be numeric and never null.
    """
    if resume is not None and resume < 2:
        raise ValueError("the search must go on behind the first event of a match")

    def place(event: Column, side: int | Column) -> Column:
        return F.struct(*(event[c].cast("long").alias(c) for c in order), F.lit(side).cast("long").alias("_side"))

    # A position lies before (-1) or behind (1) an event; matches start at events (0).
    events, start, end = F.col("events"), F.col("events")[0], F.element_at("events", -1)
    is_long = F.size("events") >= (resume or 1 << 30)
    going_on = place(F.when(is_long, F.get("events", F.lit((resume or 1) - 1))).otherwise(end), F.when(is_long, -1).otherwise(1))
    found = cut(matches.groupBy(*keys, place(start, 0).alias("_at")).agg(
        F.min(F.struct(place(end, 0).alias("end"), place(start, 0).alias("start"), events.alias("events"),
                       going_on.alias("next"))).alias("_match")))
    none = F.lit(None).cast(found.schema["_match"].dataType)
    begin = found.groupBy(*keys).agg(F.min("_at").alias("_at")).select(
        *keys, F.struct(*(F.col("_at")[c].alias(c) for c in order), F.lit(-1).cast("long").alias("_side")).alias("_at"),
        none.alias("_match"), F.lit(True).alias("first"))
    after = found.select(*keys, F.col("_match.next").alias("_at")).distinct().select(
        "*", none.alias("_match"), F.lit(False).alias("first"))
    # The next match from a position is the least one that starts later: a running minimum from the end on.
    back = [f"_back_{c}" for c in (*order, "_side")]
    rows = found.withColumn("first", F.lit(None).cast("boolean")).unionByName(begin).unionByName(after).select(
        *keys, "_match", "first", "_at.*", *((-F.col("_at")[c]).alias(n) for c, n in zip((*order, "_side"), back)))
    led = ordered.running_aggregates(rows, keys, back, ordered.order_buckets(rows, back[0]),
                                     [ordered.Running("_next", "min", F.col("_match"))])
    positions = cut(led.filter(F.col("first").isNotNull()).select(*keys, *order, "_side", "first", "_next", F.col("_next.next").alias("next")))
    return (follow(positions, keys, [*order, "_side"]).filter(F.col("_next").isNotNull())
            .select(*keys, F.col("_next.events").alias("events")))


def band_pairs(left: DataFrame, right: DataFrame, key: str, span: int,
               strict: bool = True) -> DataFrame:
    """All (l, r) of a key with r after l in (ts, seq) order and r.ts - l.ts < span.

    A band join: both sides carry a time bucket of width ``span``; the right
    side is offered to its own and the previous bucket, so only events less
    than ``span`` apart meet and nothing else is paired.  With
    ``strict=False`` an event is also paired with itself.
    """
    lb = left.select(F.col(key), F.struct("ts", "seq").alias("l"),
                     F.floor(F.col("ts") / span).cast("long").alias("_tb"))
    rb = right.select(F.col(key).alias("_rk"), F.struct("ts", "seq").alias("r"),
                      F.explode(F.array(F.floor(F.col("ts") / span).cast("long"),
                                        F.floor(F.col("ts") / span).cast("long") - 1)).alias("_rtb"))
    after = (F.col("r") > F.col("l")) if strict else (F.col("r") >= F.col("l"))
    return (lb.join(rb, (F.col(key) == F.col("_rk")) & (F.col("_tb") == F.col("_rtb")))
            .where(after & (F.col("r.ts") - F.col("l.ts") < span))
            .select(key, "l", "r"))


def runs_within(events: DataFrame, key: str, span: int, min_len: int = 1) -> DataFrame:
    """Every run S(i) .. S(i+k-1) of the key's events with last.ts - first.ts < span.

    Each start's candidates come from a band join, so the work is
    proportional to the number of matches.
    """
    pairs = band_pairs(events, events, key, span, strict=False)
    lists = pairs.groupBy(key, "l").agg(F.array_sort(F.collect_list("r")).alias("_after"))
    return _prefixes(lists, key, min_len)


def contiguous_runs(events: DataFrame, key: str, segment: str, min_len: int = 1) -> DataFrame:
    """Every run of consecutive events within each (key, segment).

    For each start, the events after it in its segment are gathered and all
    prefixes of length at least ``min_len`` are matches.  They are gathered
    from the last event on, where each list extends the one before, and the
    lists of a long segment are spread over all tasks before they are expanded.
    """
    w = (Window.partitionBy(key, segment).orderBy(F.desc("ts"), F.desc("seq"))
         .rowsBetween(Window.unboundedPreceding, 0))
    lists = events.select(key, "seq", F.collect_list(F.struct("ts", "seq")).over(w).alias("_after"))
    return _prefixes(lists.repartition("seq").withColumn("_after", F.reverse("_after")), key, min_len)


def _prefixes(lists: DataFrame, key: str, min_len: int) -> DataFrame:
    """Every prefix of ``_after`` of length at least ``min_len`` as a match."""
    k = F.explode(F.sequence(F.lit(min_len), F.size("_after"))).alias("_k")
    runs = lists.where(F.size("_after") >= min_len).select(key, "_after", k)
    return runs.select(*match_row(key, F.slice("_after", 1, F.col("_k"))))
