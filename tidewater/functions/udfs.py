"""User-defined functions: scalar, table, aggregate and table-aggregate.

Each is offered in two forms: a native form built from Spark expressions
(what the library's jobs use, since it stays in the JVM and aggregates
partially before shuffling), and a Python form registered for SQL for users
who need custom logic.  Tests check that the two agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import words


# Scalar: upper case ---------------------------------------------------------

@F.pandas_udf(T.StringType())
def upper_udf(s: pd.Series) -> pd.Series:
    """Upper case of a string column, in Arrow batches; null stays null."""
    return s.str.upper()


# Aggregate: mean from a (sum, count) accumulator -----------------------------

def mean_of(col: Column) -> Column:
    """Mean as a two-phase aggregate: the accumulator is (64-bit sum, count).

    Spark merges per-task accumulators after the shuffle, as a user-defined
    aggregate's merge would, so a hot key is reduced inside every task first.
    """
    return (F.sum(col.cast("long")) / F.count(col)).cast("double")


@F.pandas_udf(T.DoubleType())
def mean_udaf(v: pd.Series) -> float:
    """Grouped-aggregate pandas UDF: 64-bit sum of non-null values over their count."""
    v = v.dropna()
    if v.empty:
        return None
    return float(v.astype("int64").sum()) / float(len(v))


def register_udfs(spark: SparkSession) -> None:
    """Register the Python forms for SQL: ``upper_udf``, ``mean_udaf`` and ``word_lengths``."""
    spark.udf.register("upper_udf", upper_udf)
    spark.udf.register("mean_udaf", mean_udaf)
    spark.udtf.register("word_lengths", WordLengths)


# Table function: words and lengths of a line ---------------------------------

@F.udtf(returnType="pos: int, word: string, len: int")
class WordLengths:
    """Yields (pos, word, len) for each word of a line, nothing if it contains ``zs``.

    Words follow :func:`tidewater.functions.text.words`; len counts code points.
    """

    def eval(self, line: str):
        if line is None or "zs" in line:
            return
        pieces = [""] if line == "" else line.rstrip(" ").split(" ")
        if line != "" and line.rstrip(" ") == "":
            pieces = []
        for i, w in enumerate(pieces):
            yield i, w, len(w)


def word_lengths_native(df: DataFrame, line_col: str = "line") -> DataFrame:
    """The table function as built-in expressions (no Python worker)."""
    from tidewater.functions.text import word_lengths
    return df.select("*", F.inline(word_lengths(F.col(line_col))))


# Table aggregate: top two values per key -------------------------------------

TOP_TWO_SCHEMA = "id string, rk int, vc int"


def top_two_pandas(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per-group table aggregate: the two largest non-null values as ranked rows."""
    vals = pdf["vc"].dropna().astype("int64").sort_values(ascending=False).head(2).tolist()
    key = pdf["id"].iloc[0] if len(pdf) else None
    return pd.DataFrame({"id": pd.Series([key] * len(vals), dtype=object),
                         "rk": pd.Series(range(1, len(vals) + 1), dtype="int32"),
                         "vc": pd.Series(vals, dtype="int32")})


def top_two_native(df: DataFrame, key: str = "id", value: str = "vc") -> DataFrame:
    """Top two values per key with duplicates kept, as (key, rk, value) rows.

    Planned as a window group limit: each task keeps only its own top two
    per key before the shuffle, so a hot key moves two rows per task.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
            .withColumn("rk", F.row_number().over(w).cast("int"))
            .where(F.col("rk") <= 2).select(key, "rk", value))


# Rich map: setup and teardown per task ---------------------------------------

def map_with_resource(df: DataFrame, open_fn: Callable[[], object],
                      map_fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_fn: Callable[[object], None], schema: str) -> DataFrame:
    """Apply ``map_fn`` to every Arrow batch, with a resource opened once per task.

    The resource is closed when the task's iterator is exhausted or fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for batch in batches:
                yield map_fn(resource, batch)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)


__all__ = ["upper_udf", "mean_of", "mean_udaf", "register_udfs", "WordLengths",
           "word_lengths_native", "top_two_pandas", "top_two_native", "map_with_resource", "words"]
