"""Mixing sources to target weights by repeating documents a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import others
from tidewater.session import new_folder


def repetition_rates(docs: DataFrame, by: str = "source", weights: dict[str, float] | None = None,
                     exponent: float = 0.7, size: float = 1.0) -> DataFrame:
    """How often a document of each source should occur on average: columns ``by`` and ``rate``.

    The mix has ``size`` times as many documents as ``docs``. ``weights`` gives
    the share of each source; one that it doesn't name gets none. Without weights
    a source weighs its number of documents to the power of ``exponent``, which
    repeats small sources and thins large ones. Null is a source of its own.
    """
    counts = docs.groupBy(by).agg(F.count("*").alias("n"))
    weight = F.pow(F.col("n"), F.lit(exponent))
    if weights is not None:
        weight = F.coalesce(*(F.when(F.col(by) == k, F.lit(float(v))) for k, v in weights.items()), F.lit(0.0))
    counts = counts.withColumn("weight", weight)
    total = counts.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    return counts.join(F.broadcast(total)).select(
        by, F.coalesce(F.try_divide(F.lit(size) * F.col("all_n") * F.col("weight"),
                                    F.col("all_weight") * F.col("n")), F.lit(0.0)).alias("rate"))


def poisson_steps(rate: str) -> str:
    """SQL for the cumulative Poisson distribution of a mean, as an array from count 0 on.

    It ends where the rest is too small for a double. Logarithms keep large means exact.
    """
    return f"""aggregate(
        sequence(1, cast(ceil({rate} + 12 * sqrt({rate}) + 30) AS int)),
        named_struct('log', -{rate}, 'steps', array(exp(-{rate}))),
        (a, k) -> named_struct('log', a.log + ln({rate}) - ln(k), 'steps',
            array_append(a.steps, element_at(a.steps, -1) + exp(a.log + ln({rate}) - ln(k)))),
        a -> a.steps)"""


def mix(docs: DataFrame, rates: DataFrame, by: str = "source", id: str = "doc_id", seed: int = 7) -> DataFrame:
    """Repeat every document as often as a Poisson draw with its source's rate says, in random order.

    The draw inverts the distribution at a number hashed from the id and the seed,
    so a rerun gives the same mix; rows that share an id share their number of
    copies. ``copy`` counts the copies of a document from 0
    and replaces a column of that name. A source without a
    rate, or with rate 0, is left out. Rates are saved first, so that Spark knows
    their size and broadcasts them if they are small.
    """
    folder = new_folder(docs.sparkSession, "rates")
    (rates.filter("rate > 0").select(F.col(by).alias("_by"), F.expr(poisson_steps("rate")).alias("_steps"))
     .coalesce(1).write.parquet(folder))
    steps = docs.sparkSession.read.parquet(folder)
    draw = F.shiftrightunsigned(F.xxhash64(id, F.lit(seed)), 11) * F.lit(2.0 ** -53)
    return (docs.join(steps, F.col(by).eqNullSafe(F.col("_by")))
            .withColumn("_n", F.size(F.filter("_steps", lambda s: s <= F.lit(draw))))
            .filter("_n > 0")
            .select(*others(docs, "copy"), F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("copy"))
            .withColumn("_order", F.xxhash64(id, "copy", F.lit(seed + 1)))
            .repartition("_order").sortWithinPartitions("_order").drop("_order"))
