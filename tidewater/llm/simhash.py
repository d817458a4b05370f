"""Near-duplicate documents by SimHash: fingerprints, a trie self-join, and groups.

Two texts are near copies when the 64-bit fingerprints of their word shingles
differ in at most a few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import look_up
from tidewater.operators.components import components
from tidewater.session import cut

#: Node pairs that a trie search holds at once.
MOST_PAIRS = 1 << 20
#: Shingles whose bits are counted at once.
MOST_SHINGLES = 1 << 16


def _fingerprint(text: bytes | None, width: int) -> int:
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(words) - width + 1)
    counts = sum(np.unpackbits(hashes[i:i + MOST_SHINGLES].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(0, np.int64)
                 for i in range(0, len(hashes), MOST_SHINGLES))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased, words end at ASCII white space, and every shingle of
    ``width`` words counts as often as it occurs; a shorter text is one shingle.
    A bit is set when over half the shingles' XXH64 hashes (seed 42) have it.
    A null text or one without words gets 0.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([_fingerprint(x, width) for x in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


def trie_links(keys: np.ndarray, fixed: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``keys`` (sorted, distinct uint64) that differ in at most ``budget`` bits.

    Only pairs that agree in the ``fixed`` highest bits are returned. The sorted
    keys are a binary trie: a node is a range of keys with a common beginning.
    Pairs of nodes are followed together from the top, their differing bits add
    up, and a pair beyond the budget is dropped with everything below it.
    """
    tops = np.flatnonzero(np.r_[True, np.diff(keys >> np.uint64(64 - fixed)) != 0]) if fixed else np.zeros(1, int)
    ends = np.r_[tops[1:], len(keys)]
    many = ends - tops > 1
    start = np.stack([tops[many], ends[many], tops[many], ends[many], np.zeros(many.sum(), int)])
    stack = [(fixed, start)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > MOST_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        lo1, hi1, lo2, hi2, bits = pairs
        single = (hi1 - lo1 == 1) & (hi2 - lo2 == 1)
        one, two = lo1[single], lo2[single]
        near = (one != two) & (np.bitwise_count(keys[one] ^ keys[two]) <= budget)
        if near.any():
            yield one[near], two[near]
        lo1, hi1, lo2, hi2, bits = pairs[:, ~single]
        if not len(bits):
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        below = ~(bit | (bit - np.uint64(1)))
        mid1 = np.searchsorted(keys, (keys[lo1] & below) | bit)
        mid2 = np.searchsorted(keys, (keys[lo2] & below) | bit)
        same = lo1 == lo2
        children = np.concatenate([
            np.stack([lo1, mid1, lo2, mid2, bits]),
            np.stack([mid1, hi1, mid2, hi2, bits]),
            np.stack([lo1, mid1, mid2, hi2, bits + 1]),
            np.stack([mid1, hi1, lo2, mid2, bits + 1])[:, ~same],
        ], axis=1)
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        stack.append((depth + 1, children[:, kept]))


def _forest(keys: np.ndarray, fixed: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key that has a near one, with the first key of its group: at most one link a key."""
    root = np.arange(len(keys))
    for one, two in trie_links(keys, fixed, budget):
        while True:
            low = np.minimum(root[one], root[two])
            if (root[one] == low).all() and (root[two] == low).all():
                break
            for side in (root[one], root[two], one, two):
                np.minimum.at(root, side, low)
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return linked, root[linked]


def near_links(fingerprints: DataFrame, budget: int = 3) -> DataFrame:
    """Links that join all distinct fingerprints within ``budget`` bits of each other.

    ``fingerprints`` has one column of distinct longs. They are cut into
    ``budget + 1`` blocks, of which two near fingerprints share at least one, so
    one trie per block value finds all of them. Of the pairs in a trie only a
    spanning forest is returned, so a large group doesn't yield all its pairs.
    """
    name, blocks = fingerprints.columns[0], budget + 1
    width = 64 // blocks
    turned = F.array(*(F.struct(F.lit(i).alias("turn"), _rotated(F.col(name), width * i).alias("key"))
                       for i in range(blocks)))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turn, keys in _whole_blocks(frames, width):
            one, two = _forest(keys, width, budget)
            back = [np.uint64(width * turn), np.uint64((64 - width * turn) % 64)]
            a, b = ((keys[x] >> back[0]) | (keys[x] << back[1]) if turn else keys[x] for x in (one, two))
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (fingerprints.select(F.inline(turned))
            .repartition("turn", F.shiftrightunsigned("key", 64 - width))
            .sortWithinPartitions("turn", F.shiftrightunsigned("key", 64 - width))
            .mapInPandas(search, "a long, b long"))


def _rotated(value: Column, by: int) -> Column:
    """``value`` with its bits turned left."""
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by)) if by else value


def _whole_blocks(frames: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted keys of one turn at a time, never splitting the keys of a block value."""
    turn, held = None, np.array([], np.uint64)
    for frame in frames:
        for now, part in frame.groupby("turn", sort=True)["key"]:
            keys = part.to_numpy(np.int64).view(np.uint64)
            if now != turn and len(held):
                yield turn, np.sort(held)
                held = held[:0]
            turn, held = now, np.r_[held, keys]
            last = np.flatnonzero(held >> np.uint64(64 - width) != held[-1] >> np.uint64(64 - width))
            if len(last):
                yield turn, np.sort(held[:last[-1] + 1])
                held = held[last[-1] + 1:]
    if len(held):
        yield turn, np.sort(held)


def near_groups(docs: DataFrame, text: str = "text", id: str = "doc_id", width: int = 3,
                budget: int = 3) -> DataFrame:
    """The near-duplicate group of every document, one row each.

    Returns the id, ``fingerprint`` (signed long) and ``component_id``: the
    smallest id reachable through fingerprints that differ in at most ``budget``
    bits. Null ids never name a group unless all its ids are null. Texts that are
    null, empty or without words share fingerprint 0 and link like any other.
    """
    marked = cut(docs.select(F.col(id), fingerprint(F.col(text), width).alias("fingerprint")))
    distinct = cut(marked.groupBy("fingerprint").agg(F.min(id).alias("first_id"), F.count("*").alias("rows")))
    roots = components(near_links(distinct.select("fingerprint"), budget))
    placed = cut(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
                 .select("fingerprint", "first_id", "rows", F.coalesce("root", "fingerprint").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    facts = cut(placed.join(smallest, "root").select("fingerprint", "component_id", "rows"))
    return look_up(marked, facts, "fingerprint", "rows").drop("rows")
