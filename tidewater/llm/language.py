"""Language identification with a string kernel.

Two texts are compared by the n-grams of one to three bytes that both contain.
The kernel is approximated from a few landmark texts per language (Nyström), and
a ridge regression per language, one against the rest, is fitted on top.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import match

#: Texts whose n-grams are laid out in one matrix.
BLOCK = 256


def _grams(text: str) -> np.ndarray:
    """All n-grams of one, two and three bytes of the lower-cased text, as numbers, with repeats."""
    b = np.frombuffer(b" " + text.lower().encode() + b" ", np.uint8).astype(np.int32)
    two = b[:-1] << 8 | b[1:]
    return np.concatenate([b, two + (1 << 8), (two[:-1] << 8 | b[2:]) + (1 << 8) + (1 << 16)])


class LanguageModel:
    """Weights of every known n-gram for every language."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, languages: list[str]):
        self.grams, self.weights, self.languages = grams, weights, languages

    @staticmethod
    def presence(texts: list[str], grams: np.ndarray) -> np.ndarray:
        """Which known n-grams each text contains, as rows of length one."""
        column = np.full((1 << 24) + (1 << 16) + (1 << 8), len(grams), np.int32)
        column[grams] = np.arange(len(grams))
        return LanguageModel._rows(texts, column, len(grams))

    @staticmethod
    def _rows(texts: list[str], column: np.ndarray, width: int) -> np.ndarray:
        found = np.zeros((len(texts), width + 1), np.float32)
        for row, text in zip(found, texts):
            row[column[_grams(text)]] = 1
        found = found[:, :-1]
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], landmarks: int = 48, ridge: float = 0.1) -> LanguageModel:
        """Fit on labelled texts; the first ``landmarks`` of every language are its landmarks."""
        languages = sorted(set(labels))
        marks = [i for x in languages for i in [i for i, y in enumerate(labels) if y == x][:landmarks]]
        grams = np.unique(np.concatenate([_grams(texts[i]) for i in marks]))
        present = cls.presence(texts, grams)
        values, vectors = np.linalg.eigh((present[marks] @ present[marks].T).astype(float))
        large = values > 1e-6 * values.max()
        root = vectors[:, large] / np.sqrt(values[large])
        mapped = present @ present[marks].T @ root
        wanted = np.array([[x == y for x in languages] for y in labels], float)
        each = 1 / np.sqrt(wanted.sum(0))[wanted.argmax(1)][:, None]  # rare languages weigh as much as common ones
        scaled = mapped * each
        solved = np.linalg.solve(scaled.T @ scaled + ridge * np.eye(scaled.shape[1]), scaled.T @ (wanted * each))
        return cls(grams, (present[marks].T @ (root @ solved)).astype(np.float32), languages)

    def scorer(self):
        """A function from texts to the best language of each and its score."""
        column = np.full((1 << 24) + (1 << 16) + (1 << 8), len(self.grams), np.int32)
        column[self.grams] = np.arange(len(self.grams))

        def score(texts: list[str]) -> tuple[list[str], np.ndarray]:
            scores = self._rows(texts, column, len(self.grams)) @ self.weights
            return [self.languages[i] for i in scores.argmax(1)], np.clip(scores.max(1), 0, 1)

        return score


def learn_languages(docs: DataFrame, per_language: int = 600, text: str = "text", lang: str = "lang",
                    id: str = "doc_id") -> LanguageModel:
    """Fit a model on at most ``per_language`` documents of each language, picked by a hash of their ids.

    Rows with a null text, language or id and texts without a letter are left out.
    The languages are counted first, so that only about twice the wanted ids of each,
    those with the smallest hashes, have to be put in order.
    """
    rows = docs.filter(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull() & F.col(id).isNotNull())
    share = rows.groupBy(F.col(lang).alias("_lang")).agg((2.0 * per_language / F.count("*")).alias("_share"))
    ids = rows.select(F.col(id).alias("_id"), F.col(lang).alias("_lang"), F.xxhash64(id).alias("_order"))
    picked = (match(ids, share, ["_lang"]).filter(F.col("_order") / 2.0 ** 64 + 0.5 <= F.col("_share")).drop("_share")
              .selectExpr("*", "row_number() OVER (PARTITION BY _lang ORDER BY _order, _id) AS _place")
              .filter(F.col("_place") <= per_language).drop("_place").distinct())
    sample = (rows.join(F.broadcast(picked), (F.col(id) == F.col("_id")) & (F.col(lang) == F.col("_lang")))
              .groupBy("_id", "_lang", "_order").agg(F.max(text).alias("_text")))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_order", "_lang"])
        model = LanguageModel.fit(list(part["_text"]), list(part["_lang"]))
        return pd.DataFrame({"grams": [model.grams.astype(np.int32).tobytes()], "weights": [model.weights.tobytes()],
                             "languages": [model.languages]})

    fitted = sample.groupBy().applyInPandas(
        fit, "grams binary, weights binary, languages array<string>").first()
    if not fitted:
        return LanguageModel(np.zeros(0, np.int32), np.zeros((0, 0), np.float32), [])
    return LanguageModel(np.frombuffer(fitted[0], np.int32),
                         np.frombuffer(fitted[1], np.float32).reshape(-1, len(fitted[2])), fitted[2])


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of a text and a score from 0 to 1, as a struct.

    The language is ``und``, with score 0, when the text is null, has no letter,
    or the model knows no language.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for batch in batches:
            out = pd.DataFrame({"lang_pred": "und", "score": np.zeros(len(batch))})
            known = [i for i, x in enumerate(batch) if x and model.languages and any(map(str.isalpha, x))]
            for at in range(0, len(known), BLOCK):
                rows = known[at:at + BLOCK]
                out.loc[rows, "lang_pred"], out.loc[rows, "score"] = score([batch.iloc[i] for i in rows])
            yield out

    return predict(text)
