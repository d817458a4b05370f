"""Ready-made jobs over the corpus tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes a Spark session and the folder of the Parquet tables, and applies one
operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.byte_pairs import round_trip
from tidewater.llm.common import id_text, read_table
from tidewater.llm.contamination import is_contaminated, repeated_passages
from tidewater.llm.exact import DigestIndex, mark_copies_by_halves
from tidewater.llm.language import identify, learn_languages
from tidewater.llm.licences import scan_licences
from tidewater.llm.lines import repeated_lines
from tidewater.llm.mixing import mix, repetition_rates
from tidewater.llm.packing import pack
from tidewater.llm.quality import learn_quality, quality_score
from tidewater.llm.simhash import near_groups
from tidewater.llm.whitening import steps, whiten
from tidewater.session import new_folder


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items they come from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return repeated_passages(docs, read_table(spark, base, "benchmark")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"), "found.spans")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which of the documents with equal texts stays, by way of a new digest index."""
    index = DigestIndex(spark, new_folder(spark, "digests"))
    return mark_copies_by_halves(read_table(spark, base, "documents"), index).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from a classifier that never saw a fifth of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.crc32(id_text("doc_id")) % 5 == 0
    weights = learn_quality(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The corpus remixed in random order: small sources repeated, large ones thinned."""
    docs = read_table(spark, base, "documents")
    return mix(docs, repetition_rates(docs))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document: how many, where, and which licences."""
    return scan_licences(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """A shard from 0 to 39 for every document, nearly equal in bytes, equal texts together."""
    docs = read_table(spark, base, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return pack(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def fuzzy_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document that nearly repeat a line which stays elsewhere."""
    return repeated_lines(read_table(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_groups(read_table(spark, base, "documents"), width=3, budget=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from a model that never saw a third of them."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(id_text("doc_id")) % 3 == 1
    model = learn_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", steps(F.col("embedding")).alias("vector"))
    return whiten(vectors, id="vec_id", components=32).select(
        F.col("id").alias("vec_id"), "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"),
        "identity_error")


def token_ids(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of their ids and of the text that these decode to.

    ``vocabulary`` is a byte-level tokenizer file; without one, ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(read_table(spark, base, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
