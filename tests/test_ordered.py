"""The bucketed ordered scans against brute force on random keyed rows."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordered


def _rows(seed, n=120, keys=3):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(10_000), n)
    return [(s, f"k{rnd.randrange(keys)}", rnd.randrange(0, 50), None if rnd.random() < 0.15 else rnd.randrange(-5, 60))
            for s in seqs]


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_running_aggregates_match_brute_force(spark, rows_per_bucket):
    data = _rows(rows_per_bucket)
    df = spark.createDataFrame(data, "seq long, k string, ts long, v int")
    b = ordered.order_buckets(df, "seq", rows_per_bucket=rows_per_bucket)
    out = ordered.running_aggregates(df, ["k"], ["seq"], b, [
        ordered.Running("s", "sum", F.col("v").cast("long")),
        ordered.Running("c", "count", F.col("v")),
        ordered.Running("mx", "max", F.col("v")),
        ordered.Running("mn", "min", F.col("v")),
        ordered.Running("f", "first", F.col("ts")),
        ordered.Running("arg", "max_struct", F.when(F.col("v").isNotNull(), F.struct("v", "seq"))),
    ]).toPandas().set_index("seq")
    pdf = pd.DataFrame(data, columns=["seq", "k", "ts", "v"]).sort_values("seq")
    for k, g in pdf.groupby("k"):
        seen = []
        for row in g.itertuples():
            seen.append(row)
            vals = [r.v for r in seen if r.v == r.v and r.v is not None]
            got = out.loc[row.seq]
            assert (None if not vals else sum(vals)) == (None if pd.isna(got.s) else got.s)
            assert len(vals) == got.c
            assert (max(vals) if vals else None) == (None if pd.isna(got.mx) else got.mx)
            assert (min(vals) if vals else None) == (None if pd.isna(got.mn) else got.mn)
            assert seen[0].ts == got.f
            best = max(((r.v, r.seq) for r in seen if r.v == r.v and r.v is not None), default=None)
            assert best == (None if got.arg is None else (got.arg["v"], got.arg["seq"]))


@pytest.mark.parametrize("rows_per_bucket", [1, 5, 1000])
def test_neighbors_and_next_match(spark, rows_per_bucket):
    data = _rows(100 + rows_per_bucket)
    df = spark.createDataFrame(data, "seq long, k string, ts long, v int")
    b = ordered.order_buckets(df, "ts", rows_per_bucket=rows_per_bucket)
    nb = ordered.with_neighbors(df, ["k"], ["ts", "seq"], b, ["v"], back=2, forward=2)
    nm = ordered.next_matching(nb, ["k"], ["ts", "seq"], b, F.col("v") > 40, ["v"], "hit")
    got = {r.seq: r for r in nm.collect()}
    pdf = pd.DataFrame(data, columns=["seq", "k", "ts", "v"]).sort_values(["ts", "seq"])
    for k, g in pdf.groupby("k"):
        recs = list(g.itertuples())
        for i, r in enumerate(recs):
            row = got[r.seq]
            for j in (1, 2):
                p = recs[i - j].seq if i - j >= 0 else None
                n = recs[i + j].seq if i + j < len(recs) else None
                assert (row[f"prev{j}"] and row[f"prev{j}"]["seq"]) == p
                assert (row[f"next{j}"] and row[f"next{j}"]["seq"]) == n
            later = [x.seq for x in recs[i + 1:] if x.v == x.v and x.v is not None and x.v > 40]
            assert (row.hit and row.hit["seq"]) == (later[0] if later else None)


def test_far_off_values_leave_the_buckets_balanced(spark):
    # Made-up times: one clock runs decades ahead, another one behind.
    df = spark.range(10_000).selectExpr("id + 1000000 AS ts").union(spark.sql("VALUES (0L), (4102444800000L)"))
    b = ordered.order_buckets(df, "ts", rows_per_bucket=100)
    largest = df.groupBy(b.column.alias("b")).count().agg({"count": "max"}).first()[0]
    assert 50 <= largest <= 200


def test_unkeyed_prefix_is_spread_over_buckets(spark):
    data = [(i, "x", i, i % 7) for i in range(200)]
    df = spark.createDataFrame(data, "seq long, k string, ts long, v int")
    b = ordered.order_buckets(df, "seq", min_buckets=8)
    assert b.count >= 8
    out = ordered.running_aggregates(df, [], ["seq"], b, [ordered.Running("s", "sum", F.col("v").cast("long"))],
                                     include_current=False)
    got = {r.seq: r.s for r in out.collect()}
    total = 0
    for i in range(200):
        assert got[i] == (None if i == 0 else total)
        total += i % 7


@pytest.mark.parametrize("rows_per_bucket", [2, 1000])
def test_sliding_count_window(spark, rows_per_bucket):
    from tidewater.operators import windows
    # Made-up rows: two keys interleaved in arrival order.
    data = [(i, f"k{i % 2}", i, i) for i in range(20)]
    df = spark.createDataFrame(data, "seq long, k string, ts long, v int")
    b = ordered.order_buckets(df, "seq", rows_per_bucket=rows_per_bucket)
    out = windows.count_window(df, ["k"], ["seq"], 3, ["v"], b, slide=2)
    got = sorted((r.seq, [x["v"] for x in r._cw]) for r in out.collect())
    expected = []
    for k in (0, 1):
        seqs = [i for i in range(20) if i % 2 == k]
        for pos, s in enumerate(seqs, start=1):
            if pos % 2 == 0:
                expected.append((s, seqs[max(0, pos - 3):pos]))
    assert got == sorted(expected)


def test_null_keys_have_running_totals_with_any_number_of_buckets(spark):
    df = spark.createDataFrame([(None if i % 2 else "a", i, 1) for i in range(12)], "k string, seq long, v int")
    for rows in (100, 2):
        b = ordered.order_buckets(df, "seq", rows_per_bucket=rows)
        out = ordered.running_aggregates(df, ["k"], ["seq"], b, [ordered.Running("n", "sum", F.col("v"))])
        got = {k: [r.n for r in sorted(out.collect(), key=lambda r: r.seq) if r.k == k] for k in ("a", None)}
        assert got == {"a": [1, 2, 3, 4, 5, 6], None: [1, 2, 3, 4, 5, 6]}


def test_as_of_keeps_types_and_times_on_both_plans(spark):
    from tidewater.operators.joins import as_of
    events = spark.sql("SELECT id, timestamp_millis(id) AS at FROM range(1000, 1006)")
    rules = spark.sql("SELECT timestamp_millis(1002) AS since, 1 AS n, 7 AS rule "
                      "UNION ALL SELECT timestamp_millis(1004), 2, 9")
    for limit in (10, 0):
        out = as_of(events, rules, "at", "since", "n", "rule", "rule", broadcast_limit=limit)
        assert out.schema["rule"].dataType.simpleString() == "int"
        assert [r.rule for r in out.orderBy("id").collect()] == [None, None, 7, 7, 9, 9]
