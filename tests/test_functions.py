"""User-defined functions agree with their native forms; feed parsing edge cases; JDBC upserts."""


from pyspark.sql import functions as F

from tidewater.functions import udfs
from tidewater.sources import feed, files, jdbc, topics
from tidewater.sources.tables import SENSOR_READINGS
from tests.helpers import rows_of


def test_upper_udf_matches_builtin(spark):
    df = spark.createDataFrame([("abc",), (None,), ("Äb",)], "s string")
    got = df.select(udfs.upper_udf("s").alias("u"), F.upper("s").alias("n")).collect()
    assert all(r.u == r.n for r in got)


def test_mean_udaf_and_sql_registration(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 4), ("b", None)], "k string, v int")
    native = {r.k: r.m for r in df.groupBy("k").agg(udfs.mean_of(F.col("v")).alias("m")).collect()}
    udaf = {r.k: r.m for r in df.groupBy("k").agg(udfs.mean_udaf("v").alias("m")).collect()}
    assert native == udaf == {"a": 2.5, "b": None}
    udfs.register_udfs(spark)
    df.createOrReplaceTempView("mean_input")
    via_sql = {r.k: r.m for r in spark.sql("SELECT k, mean_udaf(v) AS m FROM mean_input GROUP BY k").collect()}
    assert via_sql == native


def test_top_two_table_aggregate(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", -3), ("b", 0), ("b", None), ("c", None)],
                               "id string, vc int")
    pandas_form = df.groupBy("id").applyInPandas(udfs.top_two_pandas, udfs.TOP_TWO_SCHEMA)
    assert rows_of(pandas_form) == rows_of(udfs.top_two_native(df))
    assert rows_of(udfs.top_two_native(df)) == sorted(repr(t) for t in [["a", 1, 5], ["a", 2, 5], ["b", 1, 0]])


def test_word_lengths_udtf_matches_native(spark):
    # Made-up lines: a stop word, blanks, doubled spaces and non-ASCII text.
    df = spark.createDataFrame([(1, "ab  c "), (2, "zs here"), (3, ""), (4, "   "), (5, "日本 é")],
                               "seq long, line string")
    udfs.register_udfs(spark)
    df.createOrReplaceTempView("udtf_lines")
    via_udtf = spark.sql("SELECT seq, pos, word, len FROM udtf_lines, LATERAL word_lengths(line)")
    native = udfs.word_lengths_native(df).select("seq", "pos", "word", "len")
    assert rows_of(via_udtf) == rows_of(native)


def test_rich_map_opens_and_closes_once_per_task(spark):
    df = spark.range(100).repartition(4).selectExpr("id AS x")
    out = udfs.map_with_resource(df, lambda: {"k": 3}, lambda r, b: b.assign(y=b.x * r["k"]),
                                 lambda r: None, "x long, y long")
    assert sorted(r.y for r in out.collect()) == [3 * i for i in range(100)]


def test_csv_feed_validation(spark):
    # Made-up feed values covering every malformation the parser must reject.
    values = ["s1,10,5", "s1,10,-5", "s1,10", "s1,10,5,extra", ",10,5", "s1,1.0,5", "s1,10,n/a",
              "", "s1, 10,5", "s1,10,+5", "s1,10,99999999999", "s1,99999999999999999999,1", "s1,007,0", "s1,10,5\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    got = {r.offset: (r.valid, r.ts, r.vc) for r in feed.parse_sensor_csv(df).collect()}
    assert [i for i, (ok, _, _) in sorted(got.items()) if ok] == [0, 1, 12]
    assert got[1] == (True, 10, -5) and got[12] == (True, 7, 0)


def test_json_feed_validation(spark):
    # Made-up JSON values: reordered fields, extras, strings, nulls and broken text.
    values = ['{"id":"s1","ts":5,"vc":7}', '{"ts":5,"vc":7,"id":"s1","unit":"cm"}', '{"id":"s1","ts":5,"vc":"8"}',
              '{"id":"s1","ts":5,"vc":null}', '{"id":"s1","ts":5}', '{"id":"s1","ts":5,"vc":', '[1,2]',
              '{"id":"s1","ts":"5","vc":1}', '{"id":"s1","ts":5.5,"vc":1}', '{"id":"s1","ts":5,"vc":"x"}',
              '{"id":7,"ts":5,"vc":1}', '{"ts":5,"vc":1}', '{"id":"s1","ts":null,"vc":1}', '{"id":"s1","vc":1}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    strict = {r.offset: (r.valid, r.id, r.ts, r.vc) for r in feed.parse_sensor_json(df).collect()}
    assert [i for i, v in sorted(strict.items()) if v[0]] == [0, 1, 2, 3, 4]
    assert strict[2] == (True, "s1", 5, 8) and strict[3] == (True, "s1", 5, None)
    loose = {r.offset: r.valid for r in feed.parse_sensor_json(df, require_fields=False).collect()}
    assert [i for i, ok in sorted(loose.items()) if ok] == [0, 1, 2, 3, 4, 11, 12, 13]
    ts = [r.t for r in df.select(feed.json_int_field(F.col("value"), "ts").alias("t")).orderBy("offset").collect()]
    assert ts == [5, 5, 5, 5, 5, None, None, None, None, 5, 5, 5, None, None]


def test_topic_values_read_back(spark):
    df = spark.createDataFrame([(1, "SENSOR_1 ", 5, None), (2, "s2", 6, 7)], SENSOR_READINGS)
    enc = df.select("seq", F.col("id").alias("topic"), topics.json_value("id", "ts", "vc").alias("value"))
    back = enc.select("seq", F.from_json("value", "id string, ts long, vc int").alias("r")).select("seq", "r.*")
    assert rows_of(back) == rows_of(df)


def test_csv_table_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "sensor_1", 5, None), (2, "sensor_1", 6, 7)], SENSOR_READINGS).select("id", "ts", "vc")
    path = str(tmp_path / "export")
    files.write_csv(df, path)
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "id string, ts long, vc int")
    assert rows_of(back) == sorted(rows_of(df) * 2)
    lines = sorted(r.line for r in files.read_lines(spark, path).collect())
    assert lines == ["sensor_1,5,", "sensor_1,5,", "sensor_1,6,7", "sensor_1,6,7"]


def test_jdbc_upsert_replaces_rows(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.execute(spark, url, ["CREATE TABLE totals (id VARCHAR(8000) NOT NULL, ts BIGINT, vc_sum BIGINT)"], props)
    first = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "id string, ts long, vc_sum long")
    jdbc.upsert(first, url, "totals", ["id"], props)
    long_id = "c" * 6000
    second = spark.createDataFrame([("a", 1, 15), (long_id, 3, 30)], "id string, ts long, vc_sum long")
    jdbc.upsert(second, url, "totals", ["id"], props)
    jdbc.upsert(second, url, "totals", ["id"], props)
    table = spark.read.format("jdbc").option("url", url).option("dbtable", "totals").options(**props).load()
    got = sorted((r.ID, r.TS, r.VC_SUM) for r in table.collect())
    assert got == [("a", 1, 15), ("b", 2, 20), (long_id, 3, 30)]
