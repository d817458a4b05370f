"""Byte-pair encoding of texts into token ids, and back, with the vocabulary of a published tokenizer."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import repeat, tee

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: How a text is cut into the words that are encoded one by one.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of text whose new words are encoded together, and encoded words that a task remembers.
MOST_CHARACTERS, MOST_WORDS = 1_000_000, 200_000
#: Documents whose results leave a task together.
PIECE = 500


def _byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: itself if visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary with its merges, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary, added = settings["model"]["vocab"], settings["added_tokens"]
        letters = _byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in added}
        self.first = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda pair: pair[1])], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"]]
        self.merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64)
        keys = self._key(self.merges[:, 0], self.merges[:, 1])
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        made = dict(zip(self.merges[:, 2].tolist(), range(len(pairs))))
        if any(made.get(part, -1) >= rank for rank, parts in enumerate(self.merges[:, :2].tolist()) for part in parts):
            raise ValueError(f"{path} merges a token before the merge that makes it")

    @staticmethod
    def _key(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return (one.astype(np.int64) << 32) | two.astype(np.int64) & 0xFFFFFFFF

    def _index(self, one: np.ndarray, two: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The places ``at`` by the rank of the pair that stands there; pairs that never merge are left out."""
        keys = self._key(one, two)
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        can = self.keys[found] == keys
        ranks, at = self.rank_of[found[can]], at[can]
        by_rank = np.argsort(ranks, kind="stable")
        ranks, at = ranks[by_rank], at[by_rank]
        starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(ranks) else []
        return zip(ranks[starts].tolist(), np.split(at, starts[1:])) if len(ranks) else iter(())

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as the bytes of an int32 array.

        All words lie one after another in one array. An index holds for every pair
        that can be merged the places where it stands. The pairs are merged by
        ascending rank, each at all its places at once, and the pairs that this makes
        with the neighbours enter the index.
        """
        letters = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        ids = self.first[letters].astype(np.int32)
        edges = np.cumsum([0, *(len(w) + 1 for w in words)])
        ids[edges] = -1
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        places: dict[int, list[np.ndarray]] = {rank: [at] for rank, at in self._index(ids[:-1], ids[1:], before[1:])}
        active = sorted(places)
        while active:
            rank = heappop(active)
            one, two, whole = self.merges[rank].tolist()
            at = np.concatenate(places.pop(rank))
            at = np.unique(at[(ids[at] == one) & (ids[after[at]] == two)])
            if one == two:  # of pairs that overlap, as in "aaa", every second one is merged
                order = np.arange(len(at))
                follows = np.r_[False, at[1:] == after[at[:-1]]]
                at = at[(order - np.maximum.accumulate(np.where(follows, 0, order))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = whole, -2
            after[at] = after[gone]
            before[after[at]] = at
            starts = np.concatenate([before[at], at])
            for new, where in self._index(ids[starts], ids[after[starts]], starts):
                if new in places:
                    places[new].append(where)
                else:
                    places[new] = [where]
                    heappush(active, new)
        left = ids != -2
        ends = 4 * np.cumsum(left)[edges]
        flat = ids[left].tobytes()
        return [flat[a:b - 4] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; unknown ids are skipped, and bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.get, ids.tolist(), repeat(b""))).decode("utf-8", "replace")


def _splitter(special: dict[str, int]) -> Callable[[str], list[str]]:
    """A function that cuts a text into words and special tokens.

    Libraries know the letters of different Unicode versions. A text with characters that are too new for
    Python's own tables is therefore cut by the library whose ids are wanted.
    """
    newest = pre_tokenizers.ByteLevel(add_prefix_space=False)
    marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def words(text: str) -> list[str]:
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            return [text[a:b] for _, (a, b) in newest.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def split(text: str) -> list[str]:
        if marks is None or not marks.search(text):
            return words(text)
        return [w for i, part in enumerate(marks.split(text)) for w in ([part] if i % 2 else words(part))]

    return split


def _encoded(texts: pd.Series, pairs: BytePairs, split: Callable[[str], list[str]], known: dict[str, bytes]) -> Iterator[np.ndarray]:
    """Ids of each text. The new words of many texts are encoded together, then remembered in ``known``."""
    waiting: list[list[str]] = []
    new: set[str] = set()
    size = 0

    def finish() -> Iterator[np.ndarray]:
        known.update(zip(new, pairs.encode_words([w.encode() for w in new])))
        for words in waiting:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    for text in texts:
        words = split(text) if text else []
        waiting.append(words)
        new |= set(words).difference(known)
        size += len(text or "")
        if size > MOST_CHARACTERS:
            yield from finish()
            waiting, new, size = [], set(), 0
    yield from finish()


def _encoded_batches(batches: Iterator[pd.Series], pairs: BytePairs) -> Iterator[list[np.ndarray]]:
    """Ids of the texts of each batch; words stay known from batch to batch while they are not too many."""
    split, special = _splitter(pairs.special), {t: np.int32(i).tobytes() for t, i in pairs.special.items()}
    known = dict(special)
    for texts in batches:
        if len(known) > MOST_WORDS:
            known = dict(special)
        yield list(_encoded(texts, pairs, split, known))


def encoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function from a text column to its token ids, by the vocabulary in ``path``.

    The ids are those of the ``tokenizers`` library without special tokens around the text; the names of special
    tokens within a text become those tokens. A null or empty text has no ids. Only the path's content goes to the tasks.
    """
    shared = spark.sparkContext.broadcast(BytePairs(path))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in _encoded_batches(batches, shared.value):
            yield pd.Series(ids, dtype=object)

    return encode


def decoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function from a column of token ids to their text; null has no ids and gives the empty text."""
    shared = spark.sparkContext.broadcast(BytePairs(path))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(i) if i is not None else "" for i in ids], dtype=object)

    return decode


def round_trip(docs: DataFrame, path: str, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Every document's id, token ``ids`` and the text that these decode to, ``decoded``.

    Both come from one pass through Python and leave it in pieces of a few documents, so a task needs
    far less memory than with an encoder and a decoder side by side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs(path))

    def there_and_back(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, names = tee(frame.iloc[at:at + PIECE] for frame in frames for at in range(0, len(frame), PIECE))
        for rows, ids in zip(names, _encoded_batches((rows["text"] for rows in pieces), shared.value)):
            yield pd.DataFrame({"id": rows["id"].to_numpy(), "ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series(map(shared.value.decode, ids), dtype=object)})

    kept = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return kept.mapInPandas(there_and_back, f"id {kept.schema['id'].dataType.simpleString()}, ids array<int>, decoded string").withColumnRenamed("id", id)
