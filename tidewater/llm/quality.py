"""Quality classifier: hashed word n-grams and logistic regression trained with FTRL."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word, or a run of punctuation.
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Weights are kept for this many hashed features, as a power of two.
HASH_BITS = 18
#: Odd 64-bit multipliers that mix the hashes of neighbouring tokens.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single tokens and token pairs of a text, and their values.

    A token that repeats the one before it makes the same pair whatever it is.
    Values are square roots of counts, scaled to length one, with a constant
    feature 0 of value one in front.
    """
    tokens = TOKEN.findall(text or "")
    one = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    pairs = np.where(one[:-1] == one[1:], MIX[1], one[:-1] * MIX[0] ^ one[1:] * MIX[1])
    both = np.r_[one * MIX[0], pairs] >> np.uint64(64 - HASH_BITS)
    ids, counts = np.unique(both.astype(np.int64), return_counts=True)
    return np.r_[0, ids], np.r_[1.0, np.sqrt(counts / max(1, counts.sum()))]


def train(texts: list[str | None], labels: list[int], epochs: int = 5, alpha: float = 5.0, beta: float = 1.0,
          l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression after follow-the-regularised-leader updates, one example at a time."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    examples = [(*features(text), label) for text, label in zip(texts, labels)]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for ids, values, label in examples:
            w, seen = weights(z[ids], n[ids]), n[ids]
            slope = (1 / (1 + np.exp(-(w @ values))) - label) * values
            n[ids] = seen + slope ** 2
            z[ids] += slope - (np.sqrt(n[ids]) - np.sqrt(seen)) / alpha * w
    return weights(z, n).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 10_000, text: str = "text", id: str = "doc_id",
                  label: str = "quality") -> np.ndarray:
    """Fit the classifier on at most ``rows`` labelled documents, picked by a hash of their ids.

    ``labels`` holds ids with a 0/1 label; null ids and labels are left out, and
    an id with several labels or texts takes the largest. Without any example
    all weights are 0, so every score is one half.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(id).isNotNull())
              .groupBy(id).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id), id).limit(rows))
    sample = (docs.select(id, F.col(text).alias("_text")).join(F.broadcast(chosen), id)
              .groupBy(id, "_label").agg(F.max("_text").alias("_text")))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_order")
        return pd.DataFrame({"weights": [train(list(part["_text"]), list(part["_label"])).tobytes()]})

    fitted = (sample.select("_text", "_label", F.xxhash64(id, F.lit(1)).alias("_order"))
              .groupBy().applyInPandas(fit, "weights binary").first())
    return np.frombuffer(fitted[0], np.float32) if fitted else np.zeros(1 << HASH_BITS, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is of good quality. Null and empty texts get the score of no features."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            margins = [weights[ids] @ values for ids, values in map(features, batch)]
            yield pd.Series(1 / (1 + np.exp(-np.array(margins, float))))

    return score(text)
