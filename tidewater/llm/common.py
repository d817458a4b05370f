"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Everything but digits, lower-case letters and non-ASCII bytes becomes a space; A-Z are lower-cased.
ASCII_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256))


#: Rows of a few numbers each that may be sent to every executor.
MOST_BROADCAST_ROWS = 300_000


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(ASCII_WORDS).split() if text else []


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def match(rows: DataFrame, few: DataFrame, on: list[str]) -> DataFrame:
    """Inner join with a table that is usually small: broadcast below a checked number of rows, shuffled beyond it."""
    return rows.join(F.broadcast(few) if few.count() <= MOST_BROADCAST_ROWS else few, on)


def others(rows: DataFrame, *results: str) -> list[str]:
    """The columns that stay beside results of these names: a result takes the place of a column of its name."""
    return [c for c in rows.columns if c.lower() not in results]


def id_text(column: str) -> Column:
    """A row id as text; a missing id counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def look_up(rows: DataFrame, facts: DataFrame, key: str, weight: str) -> DataFrame:
    """Add to every row the columns that ``facts`` has for its key, or nulls.

    ``facts`` holds one row per key, and in ``weight`` the number of rows with
    that key. A few keys may hold most rows, so keys with over a thousandth of
    them (fewer than a thousand keys, whatever the data) are broadcast, and only
    the rows of all other keys are shuffled by key.
    """
    names = [c for c in facts.columns if c != key]
    total = facts.agg(F.sum(weight)).first()[0] or 0
    packed = facts.select(F.col(key), F.struct(*names).alias("_fact"))
    is_hot = F.col(f"_fact.{weight}") * 1000 > total
    hot = packed.filter(is_hot).withColumnRenamed("_fact", "_hot")
    # Always 0, but not a constant: Spark would take that out of the join's keys, and hot rows would meet again.
    cold = packed.filter(~is_hot).withColumn("_spread", F.col(f"_fact.{weight}") % 1)
    found = F.coalesce("_hot", "_fact")
    return (rows.join(F.broadcast(hot), key, "left")
            .withColumn("_spread", F.when(F.col("_hot").isNull(), 0).otherwise(F.xxhash64(*rows.columns)))
            .join(cold, [key, "_spread"], "left")
            .select(*rows.columns, *(found[c].alias(c) for c in names)))
