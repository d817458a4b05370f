"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table
from tidewater.llm.contamination import is_contaminated, repeated_passages
from tidewater.llm.mixing import mix, repetition_rates
from tidewater.llm.packing import pack
from tidewater.llm.quality import learn_quality, quality_score
from tidewater.llm.simhash import near_groups
from tidewater.session import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = learn_quality(docs, read_table(spark, base, "labels"))
    return docs.filter(quality_score(F.col("text"), weights) >= 0.3)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group of near copies: that with the smallest id, or any if none has an id.

    Id and text tell documents apart, so ids may repeat; of rows that share both, one stays.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("of")))
    groups = near_groups(keyed, id="_key", width=3, budget=3)
    copies = groups.filter(F.col("_key") != F.col("component_id")).select("_key").distinct()
    return keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    found = repeated_passages(docs, read_table(spark, base, "benchmark"), name="_found")
    return found.filter(~is_contaminated(F.col("_found"))).drop("_found")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Small sources repeated and large ones thinned, in random order."""
    return mix(docs, repetition_rates(docs)).drop("copy")


def make_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents with their shard, from 0 to 39, and their place in it."""
    return pack(docs, shards=40)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix_sources),
    ("sharding", make_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents; what each returns is kept below the shared checkpoint folder."""
    docs, folder = read_table(spark, base, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
