"""Exact deduplication against a saved index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import look_up


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as lowercase hex; null counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


class DigestIndex:
    """All texts seen so far: one row per digest, bucketed and sorted by digest.

    The index is a Parquet table below ``path``, which every later session can
    open again. New documents are joined with it bucket by bucket, so the index
    itself is never shuffled. An entry holds the digest, the largest id among the
    equal texts of the batch that brought it, and their number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT, copies BIGINT, "
                  f"batch STRING) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str, text: str = "text", id: str = "doc_id") -> DataFrame:
        """Append the texts of ``docs`` that the index lacks, and return their entries.

        Of equal texts in ``docs`` the largest id is kept; a text that an earlier
        batch brought stays with that batch. ``batch`` names the new entries.
        """
        found = docs.groupBy(digest(F.col(text)).alias("digest")).agg(
            F.max(id).cast("long").alias("keep_id"), F.count("*").alias("copies"))
        new = (found.repartition(self.buckets, "digest")
               .join(self.entries().hint("merge"), "digest", "left_anti")
               .withColumn("batch", F.lit(batch)))
        new.write.insertInto(self.table)
        return self.entries().filter(F.col("batch") == batch)


def mark_copies(docs: DataFrame, index: DigestIndex, batch: str, text: str = "text",
                id: str = "doc_id") -> DataFrame:
    """Add ``docs`` to the index and say of every document whether it stays.

    Returns one row per document: the id, ``text_sha256``, ``keep_id`` (the id
    that stays for this text), ``group_size`` (its copies in this batch) and
    ``kept``. Texts of earlier batches are dropped whole, with a null ``keep_id``
    and ``group_size``. Null texts count as empty ones. Rows that repeat both
    text and id can't be told apart and share one answer; with only null ids in a
    group, all its rows stay.
    """
    return _marked(docs, index.add(docs, batch, text, id), text, id)


def mark_copies_by_halves(docs: DataFrame, index: DigestIndex, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Like :func:`mark_copies` for a new index, which gets the larger half of the ids first.

    The second half only adds texts that the first lacks, so the largest id of all
    equal texts stays. ``group_size`` counts the copies in both halves.
    """
    middle = docs.agg(F.percentile_approx(id, 0.5)).first()[0]
    is_high = F.coalesce(F.col(id) >= F.lit(middle), F.lit(False))
    index.add(docs.filter(is_high), "high", text, id)
    index.add(docs.filter(~is_high), "low", text, id)
    copies = docs.groupBy(digest(F.col(text)).alias("digest")).agg(F.count("*").alias("copies"))
    return _marked(docs, index.entries().drop("copies").join(copies, "digest"), text, id)


def _marked(docs: DataFrame, entries: DataFrame, text: str, id: str) -> DataFrame:
    entries = entries.select(F.col("digest").alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
    rows = docs.select(F.col(id), digest(F.col(text)).alias("text_sha256"))
    return look_up(rows, entries, "text_sha256", "group_size").withColumn(
        "kept", F.col("group_size").isNotNull() & F.col("keep_id").eqNullSafe(F.col(id)))
