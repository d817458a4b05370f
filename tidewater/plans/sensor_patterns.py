"""Pattern searches over each sensor's readings in event-time order.

Stages: a *spike* is ``vc >= 100``, a *low* reading ``0 <= vc < 20``, a
*high* one ``40 <= vc < 100``; a null level matches no stage but is still an
event that breaks adjacency.  Every query returns one row per match:
(id, match_seqs, first_ts, last_ts), except ``pattern_flat_select``, which
flattens matches into one row per matched event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ordered, patterns
from tidewater.operators.automaton import Loop, repetitions
from tidewater.sources.tables import load_table

ORDER = ["ts", "seq"]
SPIKE, LOW_MAX, HIGH_MIN = 100, 20, 40


def is_spike(vc: Column) -> Column:
    return vc >= SPIKE


def is_low(vc: Column) -> Column:
    return (vc >= 0) & (vc < LOW_MAX)


def is_high(vc: Column) -> Column:
    return (vc >= HIGH_MIN) & (vc < SPIKE)


def _readings(spark: SparkSession, base: str) -> tuple[DataFrame, ordered.Bucketing]:
    r = load_table(spark, base, "sensor_readings").select("seq", "id", "ts", "vc")
    return r, ordered.order_buckets(r, "ts")


def _spikes(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "sensor_readings").where(is_spike(F.col("vc"))).select("seq", "id", "ts", "vc")


def pattern_spike_events(spark: SparkSession, base: str) -> DataFrame:
    """Every spike as a one-event match."""
    return patterns.single(_spikes(spark, base), "id", F.lit(True))


def pattern_spike_or_fault(spark: SparkSession, base: str) -> DataFrame:
    """Readings that are a spike or carry the fault code -1."""
    r = load_table(spark, base, "sensor_readings")
    return patterns.single(r, "id", is_spike(F.col("vc")) | (F.col("vc") == -1))


def pattern_spike_next_low(spark: SparkSession, base: str) -> DataFrame:
    """A spike whose very next reading is low."""
    r, b = _readings(spark, base)
    return patterns.strict_sequence(r, "id", ORDER, b,
                                    [lambda e: is_spike(e["vc"]), lambda e: is_low(e["vc"])])


def pattern_spike_next_low_within(spark: SparkSession, base: str, within_ms: int = 2000) -> DataFrame:
    """A spike whose very next reading is low and less than two seconds later."""
    r, b = _readings(spark, base)
    return patterns.strict_sequence(r, "id", ORDER, b,
                                    [lambda e: is_spike(e["vc"]), lambda e: is_low(e["vc"])],
                                    within=within_ms)


def pattern_adjacent_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Two spikes that are adjacent readings."""
    r, b = _readings(spark, base)
    return patterns.strict_sequence(r, "id", ORDER, b,
                                    [lambda e: is_spike(e["vc"]), lambda e: is_spike(e["vc"])])


def pattern_up_down_twice(spark: SparkSession, base: str, level: int = 30) -> DataFrame:
    """Four adjacent readings going up, down, up, down around ``level``."""
    r, b = _readings(spark, base)

    def up(e):
        return e["vc"] >= level

    def down(e):
        return e["vc"] < level

    return patterns.strict_sequence(r, "id", ORDER, b, [up, down, up, down])


def pattern_optional_spike_next_low(spark: SparkSession, base: str) -> DataFrame:
    """Every low reading, and every spike immediately followed by a low reading."""
    r, b = _readings(spark, base)
    short = patterns.single(r, "id", is_low(F.col("vc")))
    long = patterns.strict_sequence(r, "id", ORDER, b,
                                    [lambda e: is_spike(e["vc"]), lambda e: is_low(e["vc"])])
    return short.unionByName(long)


def pattern_spike_followed_by_low(spark: SparkSession, base: str) -> DataFrame:
    """Each spike with the first later low reading, however far away."""
    r, b = _readings(spark, base)
    nm = ordered.next_matching(r, ["id"], ORDER, b, is_low(F.col("vc")), [], "_low")
    hit = nm.where(is_spike(F.col("vc")) & F.col("_low").isNotNull())
    return hit.select(*patterns.match_row("id", F.array(F.struct("ts", "seq"), F.col("_low"))))


def pattern_spike_not_next_low_then_high(spark: SparkSession, base: str) -> DataFrame:
    """A spike whose next reading is not low, with the first high reading after it."""
    r, b = _readings(spark, base)
    nb = ordered.with_neighbors(r, ["id"], ORDER, b, ["vc"], forward=1)
    nm = ordered.next_matching(nb, ["id"], ORDER, b, is_high(F.col("vc")), [], "_high")
    next_low = F.coalesce(is_low(F.col("next1.vc")), F.lit(False))
    hit = nm.where(is_spike(F.col("vc")) & F.col("next1").isNotNull() & ~next_low
                   & F.col("_high").isNotNull())
    return hit.select(*patterns.match_row("id", F.array(F.struct("ts", "seq"), F.col("_high"))))


def pattern_spike_followed_by_any_low(spark: SparkSession, base: str, within_ms: int = 10000) -> DataFrame:
    """Each spike with every later low reading less than ten seconds after it."""
    r = load_table(spark, base, "sensor_readings").select("seq", "id", "ts", "vc")
    spikes = r.where(is_spike(F.col("vc")))
    lows = r.where(is_low(F.col("vc")))
    pairs = patterns.band_pairs(spikes, lows, "id", within_ms)
    return pairs.select(*patterns.match_row("id", F.array("l", "r")))


def pattern_spike_pairs_any(spark: SparkSession, base: str, within_ms: int = 10000) -> DataFrame:
    """Every pair of spikes less than ten seconds apart, skipping spikes between."""
    spikes = _spikes(spark, base)
    pairs = patterns.band_pairs(spikes, spikes, "id", within_ms)
    return pairs.select(*patterns.match_row("id", F.array("l", "r")))


def pattern_spike_one_or_more(spark: SparkSession, base: str, within_ms: int = 10000) -> DataFrame:
    """Every run of consecutive spikes spanning less than ten seconds."""
    return patterns.runs_within(_spikes(spark, base), "id", within_ms)


def _spike_list_neighbors(spark: SparkSession, base: str, forward: int) -> DataFrame:
    spikes = _spikes(spark, base)
    b = ordered.order_buckets(spikes, "ts")
    return ordered.with_neighbors(spikes, ["id"], ORDER, b, [], forward=forward), b


def pattern_spike_twice(spark: SparkSession, base: str) -> DataFrame:
    """Each spike and the next spike of the sensor, whatever lies between."""
    nb, _ = _spike_list_neighbors(spark, base, 1)
    return nb.where(F.col("next1").isNotNull()).select(
        *patterns.match_row("id", F.array(F.struct("ts", "seq"), F.col("next1"))))


def pattern_spike_two_to_four(spark: SparkSession, base: str) -> DataFrame:
    """Runs of two, three and four consecutive spikes of the sensor's spike list."""
    nb, _ = _spike_list_neighbors(spark, base, 3)
    events = F.array(F.struct("ts", "seq"), F.col("next1"), F.col("next2"), F.col("next3"))
    runs = nb.select("id", F.explode(F.array(*[
        F.when(F.col(f"next{k - 1}").isNotNull(), F.slice(events, 1, k)) for k in (2, 3, 4)])).alias("_ev"))
    return runs.where(F.col("_ev").isNotNull()).select(*patterns.match_row("id", F.col("_ev")))


def pattern_spike_pairs_skip_past(spark: SparkSession, base: str) -> DataFrame:
    """Spike pairs cut from the start of the spike list: (S1, S2), (S3, S4), ...

    After a match is reported, every match that starts at or before its last
    event is discarded, so matches never share an event.
    """
    nb, b = _spike_list_neighbors(spark, base, 1)
    ranked = ordered.running_aggregates(nb, ["id"], ORDER, b,
                                        [ordered.Running("_n", "count", F.col("seq"))])
    return ranked.where((F.col("_n") % 2 == 1) & F.col("next1").isNotNull()).select(
        *patterns.match_row("id", F.array(F.struct("ts", "seq"), F.col("next1"))))


def pattern_spikes_until_low(spark: SparkSession, base: str) -> DataFrame:
    """Every run of consecutive spikes within a stretch between low readings."""
    r, b = _readings(spark, base)
    seg = ordered.running_aggregates(r, ["id"], ORDER, b, [
        ordered.Running("_seg", "count", F.when(is_low(F.col("vc")), F.lit(1)))])
    spikes = seg.where(is_spike(F.col("vc")))
    return patterns.contiguous_runs(spikes, "id", "_seg")


def pattern_greedy_spikes_next_level(spark: SparkSession, base: str, min_run: int = 2) -> DataFrame:
    """A greedy run of adjacent spikes followed directly by a high reading.

    The run takes every adjacent spike, even though a spike would also pass
    the next stage (level 40 or above), so the next-stage reading is the first
    reading after the run; it must be high.  Runs shorter than ``min_run``
    do not match.
    """
    r, b = _readings(spark, base)
    nb = ordered.with_neighbors(r, ["id"], ORDER, b, ["vc"], back=1, forward=1)
    spike = is_spike(F.col("vc"))
    prev_spike = F.coalesce(is_spike(F.col("prev1.vc")), F.lit(False))
    starts = nb.withColumn("_start", F.when(spike & ~prev_spike, F.struct("ts", "seq")))
    runs = ordered.running_aggregates(starts, ["id"], ORDER, b,
                                      [ordered.Running("_run", "max_struct", F.col("_start"))])
    in_run = runs.where(spike)
    next_is_level = F.coalesce(is_high(F.col("next1.vc")), F.lit(False))
    grouped = in_run.groupBy("id", "_run").agg(
        F.array_sort(F.collect_list(F.struct("ts", "seq"))).alias("_ev"),
        F.max(F.when(next_is_level, F.struct(F.col("next1.ts").alias("ts"),
                                             F.col("next1.seq").alias("seq")))).alias("_next"))
    hit = grouped.where((F.size("_ev") >= min_run) & F.col("_next").isNotNull())
    return hit.select(*patterns.match_row("id", F.concat("_ev", F.array("_next"))))


def pattern_flat_select(spark: SparkSession, base: str) -> DataFrame:
    """Spike-next-low matches flattened to one row per matched event."""
    r, b = _readings(spark, base)
    nb = ordered.with_neighbors(r, ["id"], ORDER, b, ["vc"], forward=1)
    hit = nb.where(is_spike(F.col("vc")) & F.coalesce(is_low(F.col("next1.vc")), F.lit(False)))
    events = F.array(
        F.struct(F.lit("spike").alias("stage"), F.col("seq"), F.col("ts"), F.col("vc")),
        F.struct(F.lit("low").alias("stage"), F.col("next1.seq").alias("seq"),
                 F.col("next1.ts").alias("ts"), F.col("next1.vc").alias("vc")))
    return hit.select(F.col("seq").alias("match_start"), F.inline(events))


# ---------------------------------------------------------------------------
# SQL stating the expected result of each query above
# ---------------------------------------------------------------------------

_NB = """(SELECT *, lead(seq, 1) OVER w AS s1, lead(ts, 1) OVER w AS t1, lead(vc, 1) OVER w AS v1,
        lead(seq, 2) OVER w AS s2, lead(ts, 2) OVER w AS t2, lead(vc, 2) OVER w AS v2,
        lead(seq, 3) OVER w AS s3, lead(ts, 3) OVER w AS t3, lead(vc, 3) OVER w AS v3
 FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq))"""
_SP = "(SELECT * FROM sensor_readings WHERE vc >= 100)"

PATTERN_SPIKE_EVENTS_SQL = "SELECT id, [seq] AS match_seqs, ts AS first_ts, ts AS last_ts FROM sensor_readings WHERE vc >= 100"
PATTERN_SPIKE_OR_FAULT_SQL = ("SELECT id, [seq] AS match_seqs, ts AS first_ts, ts AS last_ts FROM sensor_readings "
                              "WHERE vc >= 100 OR vc = -1")
PATTERN_SPIKE_NEXT_LOW_SQL = f"""SELECT id, [seq, s1] AS match_seqs, ts AS first_ts, t1 AS last_ts FROM {_NB}
WHERE vc >= 100 AND v1 >= 0 AND v1 < 20"""
PATTERN_SPIKE_NEXT_LOW_WITHIN_SQL = PATTERN_SPIKE_NEXT_LOW_SQL + " AND t1 - ts < 2000"
PATTERN_ADJACENT_SPIKES_SQL = f"""SELECT id, [seq, s1] AS match_seqs, ts AS first_ts, t1 AS last_ts FROM {_NB}
WHERE vc >= 100 AND v1 >= 100"""
PATTERN_UP_DOWN_TWICE_SQL = f"""SELECT id, [seq, s1, s2, s3] AS match_seqs, ts AS first_ts, t3 AS last_ts FROM {_NB}
WHERE vc >= 30 AND v1 < 30 AND v2 >= 30 AND v3 < 30"""
PATTERN_OPTIONAL_SPIKE_NEXT_LOW_SQL = f"""SELECT id, [seq] AS match_seqs, ts AS first_ts, ts AS last_ts
FROM sensor_readings WHERE vc >= 0 AND vc < 20
UNION ALL {PATTERN_SPIKE_NEXT_LOW_SQL}"""
PATTERN_SPIKE_FOLLOWED_BY_LOW_SQL = """
SELECT s.id, [s.seq, l.seq] AS match_seqs, s.ts AS first_ts, l.ts AS last_ts
FROM sensor_readings s JOIN LATERAL (
  SELECT seq, ts FROM sensor_readings l WHERE l.id = s.id AND (l.ts, l.seq) > (s.ts, s.seq)
    AND l.vc >= 0 AND l.vc < 20 ORDER BY l.ts, l.seq LIMIT 1) l ON true
WHERE s.vc >= 100"""
PATTERN_SPIKE_NOT_NEXT_LOW_THEN_HIGH_SQL = f"""
SELECT s.id, [s.seq, h.seq] AS match_seqs, s.ts AS first_ts, h.ts AS last_ts
FROM {_NB} s JOIN LATERAL (
  SELECT seq, ts FROM sensor_readings h WHERE h.id = s.id AND (h.ts, h.seq) > (s.ts, s.seq)
    AND h.vc >= 40 AND h.vc < 100 ORDER BY h.ts, h.seq LIMIT 1) h ON true
WHERE s.vc >= 100 AND s.s1 IS NOT NULL AND NOT coalesce(s.v1 >= 0 AND s.v1 < 20, false)"""
PATTERN_SPIKE_FOLLOWED_BY_ANY_LOW_SQL = """
SELECT s.id, [s.seq, l.seq] AS match_seqs, s.ts AS first_ts, l.ts AS last_ts
FROM sensor_readings s JOIN sensor_readings l ON l.id = s.id AND (l.ts, l.seq) > (s.ts, s.seq)
  AND l.ts - s.ts < 10000
WHERE s.vc >= 100 AND l.vc >= 0 AND l.vc < 20"""
PATTERN_SPIKE_PAIRS_ANY_SQL = f"""
SELECT a.id, [a.seq, b.seq] AS match_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM {_SP} a JOIN {_SP} b ON a.id = b.id AND (b.ts, b.seq) > (a.ts, a.seq) AND b.ts - a.ts < 10000"""
PATTERN_SPIKE_ONE_OR_MORE_SQL = f"""
WITH l AS (
  SELECT a.id, a.seq AS s0, list(b.seq ORDER BY b.ts, b.seq) AS seqs, list(b.ts ORDER BY b.ts, b.seq) AS tss
  FROM {_SP} a JOIN {_SP} b ON a.id = b.id AND (b.ts, b.seq) >= (a.ts, a.seq) AND b.ts - a.ts < 10000
  GROUP BY a.id, a.seq)
SELECT id, list_slice(seqs, 1, k) AS match_seqs, tss[1] AS first_ts, tss[k] AS last_ts
FROM l, (SELECT unnest(range(1, 100000)) AS k) ks WHERE k <= len(seqs)"""
_SPN = f"""(SELECT *, lead(seq, 1) OVER w AS s1, lead(ts, 1) OVER w AS t1,
        lead(seq, 2) OVER w AS s2, lead(ts, 2) OVER w AS t2,
        lead(seq, 3) OVER w AS s3, lead(ts, 3) OVER w AS t3,
        row_number() OVER w AS n
 FROM {_SP} WINDOW w AS (PARTITION BY id ORDER BY ts, seq))"""
PATTERN_SPIKE_TWICE_SQL = f"SELECT id, [seq, s1] AS match_seqs, ts AS first_ts, t1 AS last_ts FROM {_SPN} WHERE s1 IS NOT NULL"
PATTERN_SPIKE_TWO_TO_FOUR_SQL = f"""
SELECT id, [seq, s1] AS match_seqs, ts AS first_ts, t1 AS last_ts FROM {_SPN} WHERE s1 IS NOT NULL
UNION ALL SELECT id, [seq, s1, s2], ts, t2 FROM {_SPN} WHERE s2 IS NOT NULL
UNION ALL SELECT id, [seq, s1, s2, s3], ts, t3 FROM {_SPN} WHERE s3 IS NOT NULL"""
PATTERN_SPIKE_PAIRS_SKIP_PAST_SQL = f"""SELECT id, [seq, s1] AS match_seqs, ts AS first_ts, t1 AS last_ts
FROM {_SPN} WHERE s1 IS NOT NULL AND n % 2 = 1"""
PATTERN_SPIKES_UNTIL_LOW_SQL = """
WITH g AS (SELECT *, count(CASE WHEN vc >= 0 AND vc < 20 THEN 1 END)
                       OVER (PARTITION BY id ORDER BY ts, seq) AS seg FROM sensor_readings),
sp AS (SELECT * FROM g WHERE vc >= 100),
l AS (SELECT a.id, a.seq AS s0, list(b.seq ORDER BY b.ts, b.seq) AS seqs, list(b.ts ORDER BY b.ts, b.seq) AS tss
      FROM sp a JOIN sp b ON a.id = b.id AND a.seg = b.seg AND (b.ts, b.seq) >= (a.ts, a.seq)
      GROUP BY a.id, a.seq)
SELECT id, list_slice(seqs, 1, k) AS match_seqs, tss[1] AS first_ts, tss[k] AS last_ts
FROM l, (SELECT unnest(range(1, 100000)) AS k) ks WHERE k <= len(seqs)"""
PATTERN_FLAT_SELECT_SQL = f"""
SELECT seq AS match_start, 'spike' AS stage, seq, ts, vc FROM {_NB} WHERE vc >= 100 AND v1 >= 0 AND v1 < 20
UNION ALL
SELECT seq AS match_start, 'low' AS stage, s1 AS seq, t1 AS ts, v1 AS vc FROM {_NB}
WHERE vc >= 100 AND v1 >= 0 AND v1 < 20"""


def spikes_before_fault(spark: SparkSession, base: str, within_ms: int = 60_000) -> DataFrame:
    """Two or three adjacent spikes and the sensor's first fault after them, all less than ``within_ms`` apart.

    Shows which faults a sensor announces, so that it can be serviced in time.
    """
    r, b = _readings(spark, base)
    found = patterns.sequences(r, ["id"], ORDER, b, [
        patterns.Stage(is_spike(F.col("vc")), least=2, most=3), patterns.Stage(F.col("vc") == -1, skip=True)],
        within=within_ms)
    return found.select(*patterns.match_row("id", F.col("events")))


SPIKES_BEFORE_FAULT_SQL = """
WITH f AS (
  SELECT *, min(CASE WHEN vc = -1 THEN {'ts': ts, 'seq': seq} END) OVER (
           PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS fault
  FROM sensor_readings),
n AS (SELECT *, lead(vc) OVER w AS vc2, lead(seq) OVER w AS seq2, lead(fault) OVER w AS fault2,
             lead(vc, 2) OVER w AS vc3, lead(seq, 2) OVER w AS seq3, lead(fault, 2) OVER w AS fault3
      FROM f WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, [seq, seq2, fault2.seq] AS match_seqs, ts AS first_ts, fault2.ts AS last_ts
FROM n WHERE vc >= 100 AND vc2 >= 100 AND fault2.ts - ts < 60000
UNION ALL
SELECT id, [seq, seq2, seq3, fault3.seq], ts, fault3.ts
FROM n WHERE vc >= 100 AND vc2 >= 100 AND vc3 >= 100 AND fault3.ts - ts < 60000
"""


def surge_relapses(spark: SparkSession, base: str, within_ms: int = 300_000) -> DataFrame:
    """Surges that ebbed away and came back within five minutes, each reported once.

    A spike, the first low reading after it and the first high one after that make a relapse; the next one
    is looked for behind its end.  ``spike_count`` tells how many spikes the surge had before it ebbed away.
    """
    r, b = _readings(spark, base)
    counted = ordered.running_aggregates(r, ["id"], ORDER, b, [
        ordered.Running("spikes", "count", F.when(is_spike(F.col("vc")), F.lit(1)))])
    found = patterns.sequences(counted, ["id"], ORDER, b, [
        patterns.Stage(is_spike(F.col("vc"))), patterns.Stage(is_low(F.col("vc")), skip=True),
        patterns.Stage(F.col("vc") >= 40, skip=True)], fields=("spikes",), within=within_ms)
    spike, low, end = (F.col("events")[i] for i in range(3))
    return patterns.non_overlapping(found, ["id"], ORDER).select(
        "id", spike["seq"].alias("start_seq"), low["seq"].alias("low_seq"), end["seq"].alias("end_seq"),
        (low["spikes"] - spike["spikes"] + 1).alias("spike_count"), spike["ts"].alias("first_ts"), end["ts"].alias("last_ts"))


SURGE_RELAPSES_SQL = """
WITH RECURSIVE r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS n,
                            count(CASE WHEN vc >= 100 THEN 1 END) OVER (PARTITION BY id ORDER BY ts, seq) AS spikes FROM sensor_readings),
low AS (SELECT *, min(CASE WHEN vc >= 40 THEN n END) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS high
        FROM r),
spike AS (SELECT id, n, vc, seq, ts, spikes,
                 min(CASE WHEN vc >= 0 AND vc < 20 THEN {'n': n, 'seq': seq, 'spikes': spikes, 'high': high} END)
                 OVER (PARTITION BY id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS low FROM low),
m AS (SELECT s.id, s.n, e.n AS e, s.seq AS start_seq, s.low.seq AS low_seq, e.seq AS end_seq, s.low.spikes - s.spikes + 1 AS spike_count,
             s.ts AS first_ts, e.ts AS last_ts
      FROM spike s JOIN r e ON e.id = s.id AND e.n = s.low.high WHERE s.vc >= 100 AND e.ts - s.ts < 300000),
kept AS (SELECT id, min(n) AS n FROM m GROUP BY id
         UNION ALL
         SELECT k.id, min(b.n) FROM kept k JOIN m a ON a.id = k.id AND a.n = k.n JOIN m b ON b.id = a.id AND b.n > a.e GROUP BY k.id, k.n)
SELECT m.id, start_seq, low_seq, end_seq, spike_count, first_ts, last_ts FROM kept JOIN m USING (id, n)
"""


def pattern_spikes_until_low_then_high(spark: SparkSession, base: str, within_ms: int = 60_000) -> DataFrame:
    """One or more spikes before the sensor's next low reading, then the first high one after them, within a minute.

    Shows how long a surge takes to settle at a high level.  Other readings may lie between.
    """
    r, b = _readings(spark, base)
    found = repetitions(r, ["id"], ORDER, b, [Loop(is_spike(F.col("vc")), most=None, until=is_low(F.col("vc"))), Loop(is_high(F.col("vc")))],
                        within_ms)
    return found.select(*patterns.match_row("id", F.col("events")))


PATTERN_SPIKES_UNTIL_LOW_THEN_HIGH_SQL = """
WITH g AS (SELECT *, count(CASE WHEN vc >= 0 AND vc < 20 THEN 1 END) OVER w AS stretch,
                  min(CASE WHEN vc >= 40 AND vc < 100 THEN {'ts': ts, 'seq': seq} END) OVER (
                    PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS high
           FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
s AS (SELECT * FROM g WHERE vc >= 100)
SELECT a.id, list_append(list(m.seq ORDER BY m.ts, m.seq), any_value(b.high.seq)) AS match_seqs, any_value(a.ts) AS first_ts,
       any_value(b.high.ts) AS last_ts
FROM s a JOIN s b ON b.id = a.id AND b.stretch = a.stretch AND (b.ts, b.seq) >= (a.ts, a.seq) AND b.high.ts - a.ts < 60000
JOIN s m ON m.id = a.id AND (m.ts, m.seq) BETWEEN (a.ts, a.seq) AND (b.ts, b.seq)
GROUP BY a.id, a.seq, b.seq
"""
