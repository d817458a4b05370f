"""Small hand-worked inputs with known answers for the sensor jobs."""

import pytest

from tidewater.plans import sensor_ops, sensor_patterns, sensors, words

# All readings, lines and facts in this module are made up for the tests.


def readings(*rows):
    """(id, ts_ms, vc) in arrival order; seq is the position."""
    return [(i, sid, ts, vc) for i, (sid, ts, vc) in enumerate(rows)]


# Late rows and a tie at the highest level.
DISORDER = readings(("quay", 7200, 14), ("quay", 5100, 39), ("dam", 6000, 8), ("quay", 9800, 39),
                    ("dam", 5900, 27), ("quay", 5150, 12))
# Readings just before, on and after window edges.
EDGES = readings(("weir", 2500, 7), ("weir", 4999, 3), ("weir", 5000, 11), ("weir", 9700, 5),
                 ("lock", 0, 6), ("lock", 10000, 4))
# Two readings of one instant, and one exactly two seconds after another.
TIES = readings(("pier", 3000, 5), ("pier", 3000, 8), ("pier", 4100, 1), ("pier", 6200, 9),
                ("mole", 500, 2), ("mole", 2500, 6))


def by_id(df, col):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r.seq):
        out.setdefault(r.id, []).append(r[col])
    return out


@pytest.fixture(params=[False, True], ids=["one_bucket", "many_buckets"])
def buckets(request):
    from tidewater.operators import ordered
    old = ordered.ROWS_PER_BUCKET
    if request.param:
        ordered.ROWS_PER_BUCKET = 2
    yield
    ordered.ROWS_PER_BUCKET = old


def test_running_aggregates_in_arrival_order(spark, tables, buckets):
    base = tables(sensor_readings=DISORDER)
    sums = sensors.sensor_running_sum(spark, base)
    assert by_id(sums, "vc_sum") == {"quay": [14, 53, 92, 104], "dam": [8, 35]}
    assert by_id(sums, "ts") == {"quay": [7200] * 4, "dam": [6000] * 2}
    assert by_id(sensors.sensor_running_max_by(spark, base), "max_ts") == {
        "quay": [7200, 5100, 9800, 9800], "dam": [6000, 5900]}
    mf = sensors.sensor_running_max_first_fields(spark, base)
    assert by_id(mf, "vc_max") == {"quay": [14, 39, 39, 39], "dam": [8, 27]}
    assert by_id(mf, "ts") == {"quay": [7200] * 4, "dam": [6000] * 2}
    total = [r.vc_total for r in sorted(sensors.global_running_total(spark, base).collect(), key=lambda r: r.seq)]
    assert total == [14, 53, 61, 100, 127, 139]
    top = by_id(sensors.sensor_running_top3(spark, base), "top3")
    assert top["quay"][-1] == [39, 39, 14] and top["dam"][-1] == [27, 8]
    alerts = [r.id for r in sensors.consecutive_breach_alerts(spark, base).collect()]
    assert alerts == ["quay"] * 3
    assert by_id(sensors.sensor_running_distinct(spark, base), "levels")["quay"][-1] == [12, 14, 39]


def test_windows_on_edges(spark, tables, buckets):
    base = tables(sensor_readings=EDGES)
    sums = {r.id: r.vc_sum for r in sensors.sensor_level_totals(spark, base).collect()}
    assert sums == {"weir": 26, "lock": 10}
    assert {r.id: r.vc_avg for r in sensor_ops.sensor_mean(spark, base).collect()} == {"weir": 6.5, "lock": 5.0}
    top2 = {(r.id, r.rk): r.vc for r in sensor_ops.top_two_per_sensor(spark, base).collect()}
    assert top2 == {("weir", 1): 11, ("weir", 2): 7, ("lock", 1): 6, ("lock", 2): 4}

    def win(df):
        return sorted((r.id, int(r.window_start.timestamp() * 1000), r.vc_sum) for r in df.collect())

    assert win(sensors.tumbling_window_sum(spark, base)) == [
        ("lock", 0, 6), ("lock", 10000, 4), ("weir", 0, 10), ("weir", 5000, 16)]
    totals = [r.vc_sum for r in sensors.window_sum_with_total(spark, base).where("is_total").orderBy("window_start").collect()]
    assert totals == [16, 16, 4]
    assert win(sensors.sliding_window_sum(spark, base)) == [
        ("lock", -2000, 6), ("lock", 0, 6), ("lock", 8000, 4), ("lock", 10000, 4),
        ("weir", 0, 7), ("weir", 2000, 21), ("weir", 4000, 14), ("weir", 6000, 5), ("weir", 8000, 5)]
    sess = sorted((r.id, int(r.window_start.timestamp() * 1000), int(r.window_end.timestamp() * 1000), r.vc_sum)
                  for r in sensors.session_window_sum(spark, base).collect())
    assert sess == [("lock", 0, 2000, 6), ("lock", 10000, 12000, 4),
                    ("weir", 2500, 4500, 7), ("weir", 4999, 7000, 14), ("weir", 9700, 11700, 5)]


def test_frames_with_tied_timestamps(spark, tables, buckets):
    base = tables(sensor_readings=TIES)
    assert by_id(sensors.range_window_sum(spark, base), "vc_sum") == {"pier": [13, 13, 14, 9], "mole": [2, 8]}
    assert by_id(sensors.rows_cumulative_sum(spark, base), "vc_sum") == {"pier": [5, 13, 14, 23], "mole": [2, 8]}
    assert by_id(sensors.rows_pair_sum(spark, base), "vc_sum") == {"pier": [5, 13, 9, 10], "mole": [2, 8]}
    assert by_id(sensors.range_cumulative_sum(spark, base), "vc_sum") == {"pier": [13, 13, 14, 23], "mole": [2, 8]}


def test_cumulating_windows(spark, tables):
    # Three readings in the first four seconds, one before ten, one in the fourth step of the third window.
    base = tables(sensor_readings=readings(("gate", 1500, 1), ("gate", 3500, 2), ("gate", 3999, 4),
                                           ("gate", 9000, 8), ("gate", 26000, 16)))
    got = sorted((int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.vc_sum)
                 for r in sensors.cumulating_window_sum(spark, base).collect())
    assert got == [(0, 2, 1), (0, 4, 7), (0, 6, 7), (0, 8, 7), (0, 10, 15), (20, 28, 16), (20, 30, 16)]


def test_cube(spark, tables):
    # Two facts that differ only in b, and one of the next window without a d.
    base = tables(cube_facts=[(1, "x", "p", "m", "u", 100, 3), (2, "x", "q", "m", "u", 2600, 4),
                              (3, "y", "p", "n", None, 5000, 5)])
    cube = sensor_ops.window_cube(spark, base).collect()
    # first window: eight groupings with b give two rows, eight without it one; second window: sixteen rows
    assert len(cube) == 8 * 2 + 8 + 16
    assert sorted(r.score_sum for r in cube if r.grouping_id == 15) == [5, 7]


def test_word_lengths(spark, tables):
    # Made-up lines: three, two and three words; the last holds the stop word.
    base = tables(text_lines=[(1, "hello big world"), (2, "hi there"), (3, "a zs b")])
    assert len(words.word_lengths_inner(spark, base).collect()) == 5
    left = words.word_lengths_left(spark, base).collect()
    assert len(left) == 6 and sum(1 for r in left if r.word is None) == 1


def test_word_cutting_rules(spark, tables):
    # Made-up lines covering empty, blank, trailing, doubled and tab-separated spaces.
    base = tables(text_lines=[(1, ""), (2, "   "), (3, "a  b "), (4, "x\ty"), (5, " lead")])
    got = sorted((r.seq, r.pos, r.word) for r in words.word_lengths_inner(spark, base).collect())
    assert got == [(1, 0, ""), (3, 0, "a"), (3, 1, ""), (3, 2, "b"), (4, 0, "x\ty"), (5, 0, ""), (5, 1, "lead")]
    counts = {r.word: r.word_count for r in words.word_count(spark, base).collect()}
    assert counts == {"": 3, "a": 1, "b": 1, "x\ty": 1, "lead": 1}


def test_spike_patterns(spark, tables, buckets):
    # Four close spikes with ordinary readings between them, then a low reading.
    rows = readings(("s1", 1000, 120), ("s1", 1500, 30), ("s1", 2000, 130), ("s1", 3000, 140),
                    ("s1", 3500, 25), ("s1", 4000, 150), ("s1", 4500, 5), ("s2", 1000, 100), ("s2", 9000, 10))
    base = tables(sensor_readings=rows)
    assert len(sensor_patterns.pattern_spike_one_or_more(spark, base).where("id = 's1'").collect()) == 10
    assert len(sensor_patterns.pattern_spike_pairs_any(spark, base).where("id = 's1'").collect()) == 6
    assert len(sensor_patterns.pattern_spike_two_to_four(spark, base).where("id = 's1'").collect()) == 6
    assert len(sensor_patterns.pattern_spike_twice(spark, base).collect()) == 3
    skip = sorted(tuple(r.match_seqs) for r in sensor_patterns.pattern_spike_pairs_skip_past(spark, base).collect())
    assert skip == [(0, 2), (3, 5)]
    nxt = sorted(tuple(r.match_seqs) for r in sensor_patterns.pattern_spike_next_low(spark, base).collect())
    assert nxt == [(5, 6), (7, 8)]
    follow = sorted(tuple(r.match_seqs) for r in sensor_patterns.pattern_spike_followed_by_low(spark, base).collect())
    assert follow == [(0, 6), (2, 6), (3, 6), (5, 6), (7, 8)]
    adj = sorted(tuple(r.match_seqs) for r in sensor_patterns.pattern_adjacent_spikes(spark, base).collect())
    assert adj == [(2, 3)]
    until = sensor_patterns.pattern_spikes_until_low(spark, base).where("id = 's1'").collect()
    assert len(until) == 10
    flat = sensor_patterns.pattern_flat_select(spark, base).collect()
    assert sorted((r.match_start, r.stage, r.seq) for r in flat) == [
        (5, "low", 6), (5, "spike", 5), (7, "low", 8), (7, "spike", 7)]


def test_sustained_rise_matches_a_brute_force_scan(spark, tables):
    import random
    rnd = random.Random(7)
    rows, t = [], 0
    for i in range(300):
        t += rnd.choice([200, 500, 1000, 1500, 6000])
        rows.append((f"s{rnd.randrange(3)}", t, rnd.choice([None, rnd.randrange(0, 40)])))
    data = readings(*rows)
    base = tables(sensor_readings=data)
    got = sorted((r.id, r.alert_ts) for r in sensor_ops.sustained_rise_alerts(spark, base).collect())
    expected = []
    for sid in {r[1] for r in data}:
        deadline = base_vc = None
        for seq, _, ts, vc in sorted((r for r in data if r[1] == sid and r[3] is not None), key=lambda r: (r[2], r[0])):
            if deadline is not None and ts >= deadline:
                expected.append((sid, deadline))
                deadline = None
            if deadline is None or vc < base_vc:
                deadline, base_vc = ts + 5000, vc
        if deadline is not None:
            expected.append((sid, deadline))
    assert got == sorted(expected)


def test_rise_compares_with_the_run_baseline(spark, tables):
    base = tables(sensor_readings=readings(("s1", 0, 10), ("s1", 1000, 30), ("s1", 2000, 20)))
    assert [r.alert_ts for r in sensor_ops.sustained_rise_alerts(spark, base).collect()] == [5000]
