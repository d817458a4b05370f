"""Benchmark decontamination: where documents repeat passages of evaluation items."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import words_of
from tidewater.llm.fm_index import FmIndex
from tidewater.session import checkpoint_root

#: The words of :func:`tidewater.llm.common.words_of`, in text that isn't encoded.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Bytes of benchmark text that are sent to every task at once.
BLOCK_BYTES = 1 << 24

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


class Phrases:
    """Word windows of a set of items, numbered for search.

    Every run of ``window`` words of an item is a phrase; an item with fewer
    words is one phrase, and one without words has none.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.names = sorted({name for name, _ in items if name is not None})
        named = {name: i for i, name in enumerate(self.names)}
        self.numbers: dict[bytes, int] = {}
        of_items: dict[tuple[int, ...], set[int]] = {}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                of_items.setdefault(tuple(words[i:i + window]), set()).add(named.get(name, -1))
        phrases = sorted(of_items, key=len)
        lengths = np.array([len(x) for x in phrases], int)
        self.by_length = [(int(n), np.array([x for x in phrases if len(x) == n]), np.flatnonzero(lengths == n))
                          for n in np.unique(lengths)]
        self.shortest = int(lengths.min(initial=1 << 40))
        self.owners = [np.array(sorted(of_items[x])) for x in phrases]

    def places(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first word positions, phrase numbers) of all phrases in ``words``, where 0 is no item's word."""
        breaks = np.r_[-1, np.flatnonzero(words == 0), len(words)]
        long = np.diff(breaks) > self.shortest
        begin, end = breaks[:-1][long] + 1, breaks[1:][long]
        if not len(begin):
            return
        # only runs that can hold a phrase are indexed, each with one 0 behind it
        sizes = end - begin + 1
        origin = np.arange(sizes.sum()) + np.repeat(begin - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        index = FmIndex(np.where(np.isin(np.arange(len(origin)), np.cumsum(sizes) - 1), 0,
                                 np.r_[words, 0][origin]))
        for length, phrases, numbers in self.by_length:
            low, high = index.find(phrases)
            count = high - low
            rows = np.arange(count.sum()) + np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count)
            yield length, origin[index.locate(rows)], np.repeat(numbers, count)


def _search(texts: list[bytes | None], phrases: Phrases, earlier: pd.DataFrame | None = None) -> pd.DataFrame:
    """Index the texts of one shard together and say of each what it repeats, ``earlier`` findings included."""
    shard = [np.fromiter(map(phrases.numbers.get, words, [0] * len(words)), np.int64, len(words))
             for words in map(words_of, texts)]
    n_words = np.array([len(x) for x in shard], np.int64)
    starts = np.r_[0, np.cumsum(n_words + 1)]
    joined = np.concatenate([y for x in shard for y in (x, [0])]).astype(np.int64) if shard else np.zeros(0, np.int64)
    edges = np.zeros(len(joined) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for length, at, numbers in phrases.places(joined):
        np.add.at(edges, at, 1)
        np.add.at(edges, at + length, -1)
        both = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, numbers], axis=1), axis=0)
        owners = [phrases.owners[x] for x in both[:, 1]]
        pairs.append(np.stack([np.repeat(both[:, 0], [len(x) for x in owners]),
                               np.concatenate([*owners, np.zeros(0, np.int64)])], axis=1).astype(np.int64))
    hit = np.cumsum(edges)[:-1] > 0
    items: dict[int, list[str]] = {}
    for doc, item in np.unique(np.concatenate(pairs), axis=0):
        items.setdefault(int(doc), []).extend([phrases.names[item]] if item >= 0 else [])
    if earlier is not None:
        for doc in np.flatnonzero(earlier["n_hit"]):
            items[doc] = sorted({*items.get(doc, []), *earlier["items"].iloc[doc]})
            begins = [m.start() for m in WORD.finditer(texts[doc].decode())]
            for span in earlier["spans"].iloc[doc]:
                first, end = np.searchsorted(begins, [span["start"], span["end"]])
                hit[starts[doc] + first:starts[doc] + end] = True
    total = np.r_[0, np.cumsum(hit)]
    n_hit = total[starts[1:] - 1] - total[starts[:-1]]
    spans = [_spans(text, hit[a:b - 1]) if n else [] for text, a, b, n in zip(texts, starts, starts[1:], n_hit)]
    return pd.DataFrame({"n_words": n_words, "n_hit": n_hit, "items": [items.get(i, []) for i in range(len(texts))],
                         "spans": spans})


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the runs of hit words."""
    turns = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    words = [m.span() for m in WORD.finditer(text.decode())]
    return [{"start": words[a][0], "end": words[b - 1][1]} for a, b in turns.reshape(-1, 2)]


def repeated_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, item: str = "item_id",
                      passage: str = "text", text: str = "text", name: str = "found") -> DataFrame:
    """Add what each text repeats of the benchmark, as a struct called ``name``, which replaces a column of that name.

    ``n_words`` counts the text's words, ``n_hit`` those inside any occurrence of
    a run of ``window`` item words (or of a whole shorter item), ``items`` names
    the items with such a run, sorted as strings, and ``spans`` gives the merged
    character ranges, end excluded. Each Arrow batch of documents is indexed as
    one shard. A null text has no words. Items without words are never found;
    those without an id count as hits but aren't named.

    The benchmark is sent to every task in blocks of about ``BLOCK_BYTES``, one
    after the other. Usually one block holds it all; otherwise the documents are
    kept in the shared checkpoint folder between blocks, and findings are merged.
    """
    items = benchmark.select(F.col(item).cast("string"), F.col(passage).cast("binary").alias("_passage"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("_passage"))).first()[0] or 0) // BLOCK_BYTES
    checkpoint_root(docs.sparkSession)
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("_passage"), F.lit(blocks)) == number).distinct()
        search = _searcher(Phrases([tuple(r) for r in block.toLocalIterator()], window))
        if number:
            docs = docs.checkpoint()
        docs = docs.withColumn(name, search(F.col(text).cast("binary"), *([F.col(name)] if number else [])))
    return docs


def _searcher(phrases: Phrases):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, *earlier: pd.DataFrame) -> pd.DataFrame:
        return _search(list(texts), phrases, *earlier)

    return search


def is_contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a text repeats a benchmark passage."""
    return (found["n_hit"] > 0) & (found["n_hit"] * share >= found["n_words"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the given character ranges, sorted and apart, cut out."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text).cast("long")))
    return F.array_join(F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")),
                                    lambda p: F.substring(text, (p["a"] + 1).cast("int"),
                                                          (p["b"] - p["a"]).cast("int"))), "")
