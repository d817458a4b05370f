"""Cutting text lines into words.

A line is cut at every single space (U+0020).  Empty pieces at the end of
a line are dropped and the other empty pieces are words (the empty string);
an empty line is one empty word, a line of only spaces has none.  Tabs and
other white space stay inside words, and nothing is case-folded or
normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(line: Column) -> Column:
    """The words of ``line`` as an array, by the rule above.

    ``rtrim`` removes only trailing U+0020, which is exactly the set of
    trailing empty pieces; ``split`` with limit -1 keeps the inner ones.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def word_lengths(line: Column, stop: str = "zs") -> Column:
    """The table function of a line: (pos, word, len) structs, none if it contains ``stop``.

    ``len`` counts Unicode code points.  Null (not an empty array) for a
    stopped line, so an outer explode keeps the line as a row of nulls.
    """
    ws = words(line)
    items = F.transform(ws, lambda w, i: F.struct(i.cast("int").alias("pos"), w.alias("word"),
                                                  F.length(w).cast("int").alias("len")))
    return F.when(~line.contains(stop), items)
