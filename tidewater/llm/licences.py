"""Licence notices in texts, found through their rarest words."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import others


class Notice(NamedTuple):
    """A licence's usual notice, and the words in it that must stand verbatim."""

    label: str
    text: str
    key: str


#: Notices that every scan reports.
BASE = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
)
#: Further notices: common sentences of public licences.
MORE = (
    Notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute this software"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
)


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters of the lower-cased text; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([0-9a-z\x{80}-\x{10FFFF}]+)"), 1)


def rarity(docs: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[str, int]:
    """In how many texts each notice word occurs. Only notice words are counted, so the result is small."""
    known = sorted({w for n in notices for w in n.key.split()})
    counts = (docs.select(F.explode(F.array_distinct(F.filter(words(F.col(text)), lambda w: w.isin(known)))).alias("word"))
              .groupBy("word").count().collect())
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in counts}


def _rarest(notices: tuple[Notice, ...], seen: dict[str, int], at: int) -> tuple[list[str], Column]:
    """Postings of every notice's rarest key word (``at=0``) or second rarest: the words, and for each its notices and places there."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        key = notice.key.split()
        place = sorted(range(len(key)), key=lambda i: (seen[key[i]], i))[:2][min(at, len(key) - 1)]
        postings.setdefault(key[place], []).append((number, place))
    return list(postings), F.create_map(*(column for word, entries in postings.items() for column in (
        F.lit(word), F.array(*(F.struct(F.lit(n).cast("long").alias("notice"), F.lit(p).alias("place")) for n, p in entries)))))


def _starts(known: list[str], postings: Column) -> Column:
    """Where notices could begin, by the places of their posted words: notice number times ``SPAN``, plus the first word's position."""
    places = F.array_compact(F.transform("_words", lambda w, i: F.when(w.isin(known), i)))
    return F.array_compact(F.flatten(F.transform(places, lambda p: F.transform(
        postings[F.get("_words", p)], lambda entry: F.when(p >= entry["place"], entry["notice"] * SPAN + p - entry["place"])))))


def _lists(texts: list[list[str]]) -> Column:
    return F.array(*(F.array(*map(F.lit, words)) for words in texts))


#: More words than a text can have.
SPAN = 1 << 32

RESULTS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def scan_licences(docs: DataFrame, text: str = "text", base: tuple[Notice, ...] = BASE,
                  more: tuple[Notice, ...] = MORE) -> DataFrame:
    """Add what each text says about licences, in new columns, which replace those of the same names.

    ``n_words``; ``n_base``, the number of places where a key phrase of ``base``
    stands; ``first_word`` and ``last_word``, the smallest and largest word
    position (from 0) where one begins, or null; ``base_labels`` and ``labels``,
    the distinct labels of ``base`` and of all notices, sorted and joined by
    commas; ``score``, the largest share of a notice found word by word. Null and
    empty texts have no words and no labels.

    A first pass over all texts counts in how many of them each notice word
    occurs.  The index then posts every notice under its two rarest words, with
    their places in it.  A text looks up those of its words that are posted, the
    rarest first; only if it has any, the second ones.  Where both say that a
    notice begins at the same word, its whole key phrase is verified.  The plan is
    the same for any number of notices.
    """
    notices = (*base, *more)
    seen = rarity(docs, notices, text)
    keys, texts = [n.key.split() for n in notices], [n.text.split() for n in notices]
    ahead = [next(i for i in range(len(t)) if t[i:i + len(k)] == k) for k, t in zip(keys, texts)]
    key_of, text_of, ahead_of = _lists(keys), _lists(texts), F.array(*map(F.lit, ahead))
    label_of = F.array(*(F.lit(n.label) for n in notices))

    def notice(found: Column) -> Column:
        return F.floor(found / SPAN).cast("int")

    def start(found: Column) -> Column:
        return (found % SPAN).cast("int")

    def is_whole(found: Column) -> Column:
        key = F.get(key_of, notice(found))
        return F.slice("_words", start(found) + 1, F.size(key)) == key

    def likeness(found: Column) -> Column:
        """The share of the notice's words that stand in their place around the key phrase."""
        words_, first = F.get(text_of, notice(found)), start(found) - F.get(ahead_of, notice(found))
        return F.size(F.filter(words_, lambda w, i: F.get("_words", first + i) == w)) / F.size(words_)

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: F.get(label_of, notice(x))))), ",")

    none = F.array().cast("array<bigint>")
    scanned = (docs.withColumn("_words", words(F.col(text)))
               .withColumn("_first", _starts(*_rarest(notices, seen, 0)))
               .withColumn("_found", F.when(F.size("_first") == 0, none).otherwise(
                   F.filter(F.array_intersect("_first", _starts(*_rarest(notices, seen, 1))), is_whole)))
               .withColumn("_base", F.filter("_found", lambda x: x < len(base) * SPAN)))
    places = F.transform("_base", start)
    return scanned.select(
        *others(docs, *RESULTS), F.size("_words").cast("long").alias("n_words"), F.size("_base").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(F.col("_base")).alias("base_labels"), labels(F.col("_found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("_found", likeness)), F.lit(0.0)).alias("score"))
