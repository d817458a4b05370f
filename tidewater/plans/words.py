"""Word counts and word lengths over free text lines (seq, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import word_lengths, words
from tidewater.session import new_folder
from tidewater.sources.tables import follow_table, load_table
from tidewater.streaming import jobs


def lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "text_lines")


def count_words(text: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct word; partial counts per task before the shuffle."""
    return (text.select(F.explode(words(F.col(line_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count of every word over all lines."""
    return count_words(lines(spark, base))


_WORDS_SQL = """
(SELECT seq, line, CASE WHEN line = '' THEN [''] ELSE
   CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END END AS ws
 FROM text_lines)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS word_count FROM (SELECT unnest(ws) AS word FROM {_WORDS_SQL}) GROUP BY word
"""


def recoverable_word_count(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """One ``word_count`` message per word occurrence, each exactly once.

    The lines are read as a stream to their present end.  ``folder`` holds the
    messages and the running counts; name that of a stopped run to resume it.
    """
    folder = folder or new_folder(spark, "word-messages")
    messages = jobs.word_messages_stream(follow_table(spark, base, "text_lines"))
    jobs.to_parquet(messages, f"{folder}/messages", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(messages.schema).parquet(f"{folder}/messages")


RECOVERABLE_WORD_COUNT_SQL = f"""
SELECT word, k AS running_count, word || '_' || CAST(k AS VARCHAR) AS message
FROM ({WORD_COUNT_SQL}) c, LATERAL (SELECT unnest(range(1, word_count + 1)) AS k)
"""


def word_lengths_left(spark: SparkSession, base: str) -> DataFrame:
    """Each line joined to its words and lengths; a line yielding nothing is a row of nulls."""
    t = lines(spark, base)
    return t.select("seq", F.explode_outer(word_lengths(F.col("line"))).alias("w")).select(
        "seq", F.col("w.pos").alias("pos"), F.col("w.word").alias("word"), F.col("w.len").alias("len"))


def word_lengths_inner(spark: SparkSession, base: str) -> DataFrame:
    """Words and lengths per line; lines yielding nothing give no row."""
    t = lines(spark, base)
    return t.select("seq", F.inline(word_lengths(F.col("line"))))


WORD_LENGTHS_INNER_SQL = f"""
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, ws[i] AS word, CAST(length(ws[i]) AS INTEGER) AS len
FROM {_WORDS_SQL} t, LATERAL (SELECT unnest(range(1, len(ws) + 1)) AS i)
WHERE NOT contains(line, 'zs')
"""

WORD_LENGTHS_LEFT_SQL = f"""
{WORD_LENGTHS_INNER_SQL}
UNION ALL
SELECT seq, NULL::INTEGER AS pos, NULL::VARCHAR AS word, NULL::INTEGER AS len
FROM {_WORDS_SQL} t WHERE contains(line, 'zs') OR len(ws) = 0
"""


def _counts_by_clock(spark: SparkSession, base: str, kind: str, **sizes: str) -> DataFrame:
    """Stream the lines to their present end, and return the words of every window of the wall clock."""
    folder = new_folder(spark, "word-windows")
    counts = jobs.proctime_word_counts_stream(follow_table(spark, base, "text_lines"), kind, **sizes)
    jobs.snapshot_to_parquet(counts, f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return jobs.read_snapshot(spark, f"{folder}/counts")


def proctime_tumbling_word_count(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per five-second window of the wall clock at which lines are processed."""
    return _counts_by_clock(spark, base, "tumbling", size=size)


def proctime_sliding_word_count(spark: SparkSession, base: str, size: str = "5 seconds",
                                slide: str = "2 seconds") -> DataFrame:
    """Word counts per five-second processing-time window starting every two seconds."""
    return _counts_by_clock(spark, base, "sliding", size=size, slide=slide)


def proctime_session_word_count(spark: SparkSession, base: str, gap: str = "3 seconds") -> DataFrame:
    """Word counts per processing-time session closed after three seconds without a line."""
    return _counts_by_clock(spark, base, "session", gap=gap)
