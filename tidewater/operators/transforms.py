"""Row-level plumbing: map, filter, flat map, key, route, union and SQL views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def flat_map(df: DataFrame, exprs: list[Column], keep: list[str], pos: str = "pos",
             value: str = "value") -> DataFrame:
    """One row per expression for every input row, numbered from 0."""
    return df.select(*keep, F.posexplode(F.array(*exprs)).alias(pos, value))


def tag_route(df: DataFrame, cases: list[tuple[Column, str]], default: str,
              name: str = "route") -> DataFrame:
    """Add ``name``: the label of the first true case, else ``default``."""
    expr = F.lit(default)
    for cond, label in reversed(cases):
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return df.withColumn(name, expr)


def co_map(left: DataFrame, right: DataFrame, f: list[Column], g: list[Column]) -> DataFrame:
    """Merge two differently typed inputs, each through its own projection, into one."""
    return left.select(*f).unionByName(right.select(*g))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union of inputs of one type, by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sql_over(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
