"""Exact, near and fuzzy-line deduplication against brute force. All texts are made up for the tests."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import lines, queries, simhash
from tidewater.operators.components import components
from tidewater.llm.exact import DigestIndex, mark_copies

DOCS = "doc_id long, text string, fingerprint string, n int"


def frame(spark, texts):
    """Documents with two extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)


def test_components_match_union_find(spark):
    rnd = random.Random(1)
    links = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)]
    root = {x: x for pair in links for x in pair}
    for _ in links:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components(spark.createDataFrame([*links, (None, 1)], "x long, y long")).collect()
    assert {r.node: r.root for r in got} == {x: root[x] for pair in links if pair[0] != pair[1] for x in pair}
    assert components(spark.createDataFrame([], "x long, y long")).collect() == []


def test_exact_copies_and_a_second_batch(spark, tmp_path):
    texts = ["a", "b", "a", None, "", "a", "long " * 50_000]
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    got = {r.doc_id: r for r in mark_copies(frame(spark, texts), index, "one").collect()}
    assert [i for i, r in sorted(got.items()) if r.kept] == [1, 4, 5, 6]
    assert (got[0].keep_id, got[0].group_size, got[3].keep_id) == (5, 3, 4)
    assert got[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    again = {r.doc_id: r.kept for r in mark_copies(frame(spark, ["new", "b", "new"]), index, "two").collect()}
    assert again == {0: False, 1: False, 2: True}
    assert index.entries().count() == 5
    assert mark_copies(frame(spark, []), index, "three").count() == 0


def test_exact_copies_meet_a_filled_index(spark, tmp_path, monkeypatch):
    known, add = [], DigestIndex.add
    monkeypatch.setattr(DigestIndex, "add", lambda self, *args: known.append(self.entries().count()) or add(self, *args))
    rows = [(1, "a"), (2, "b"), (3, "c"), (4, "a"), (5, "d"), (6, "a"), (None, "d"), (None, "e")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in queries.exact_copies(spark, str(tmp_path)).collect()}
    assert got == {(1, 6, 3, False), (2, 2, 1, True), (3, 3, 1, True), (4, 6, 3, False), (5, 5, 2, True), (6, 6, 3, True),
                   (None, 5, 2, False), (None, None, 1, True)}
    assert len(known) == 2 and known[1] > 0


def test_one_near_copy_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(400)) for x in "abc")
    rows = [(1, one), (1, one), (2, one + " more"), (2, two), (None, one), (None, three), (None, three + " more")]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "c"), (1, "a"), (2, "b")]


def test_fingerprints_match_a_bitwise_count(spark):
    texts = ["The quick\tbrown  fox", "one two", "", None, "É É é x y z", "w " * 70_000 + "end"]

    def slow(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(parts))

    rows = frame(spark, texts).select("doc_id", simhash.fingerprint(F.col("text")).alias("f")).collect()
    assert {r.doc_id: r.f % (1 << 64) for r in rows} == {i: slow(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("most", [1 << 20, 8])
def test_near_links_connect_all_pairs_within_the_budget(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_PAIRS", most)
    rnd = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = rnd.getrandbits(64)
        for _ in range(rnd.randrange(1, 6)):
            values.add(value)
            for _ in range(rnd.randrange(1, 5)):
                value ^= 1 << rnd.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    near = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "f long"))
    found = {(min(r), max(r)) for r in map(tuple, links.collect())}
    want = components(spark.createDataFrame(sorted(near), "a long, b long")).collect()
    assert sorted(components(links).collect()) == sorted(want)
    assert found and len(found) <= 4 * len(signed)


def test_near_groups_take_the_smallest_id(spark):
    base = " ".join(f"word{i}" for i in range(400))
    docs = frame(spark, ["other text here", base, base + " more", base, None, "  "])
    got = {r.doc_id: r.component_id for r in simhash.near_groups(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert simhash.near_groups(frame(spark, [])).collect() == []


def test_fuzzy_lines_keep_one_occurrence(spark):
    long = " ".join(f"token{i}" for i in range(300))
    texts = [f"Hello, world!\n{long}\nonly here", f"hello world\n\n---\n{long.replace('token7 ', 'token8 ')}", None, "",
             f"HELLO world\nHello world?\n{long.upper()}", "seen once"]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in lines.repeated_lines(docs).collect()}
    assert {i: r.repeated for i, r in got.items()} == {0: [], 1: [0, 3], 2: [], 3: [], 4: [0, 1, 2], 5: []}
    assert [got[i].n_lines for i in range(6)] == [3, 4, 0, 1, 3, 1]
    cleaned = docs.join(lines.repeated_lines(docs), "doc_id").select(
        "doc_id", lines.without_lines(F.col("text"), F.col("repeated")).alias("t")).collect()
    assert {r.doc_id: r.t for r in cleaned}[1] == "\n---"
    assert lines.repeated_lines(frame(spark, [])).collect() == []


def edited(a, b):
    """How many words are edited between two lines."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most, kinds, recall", [(1, "radl", 1), (10, "r", 1), (10, "radl", 0.9)])
def test_lines_with_few_edited_words_are_found(spark, most, kinds, recall):
    """Up to ``most`` words are replaced (r), added (a, l) or dropped (d)."""
    rnd = random.Random(3)
    common, texts = [f"c{i}" for i in range(12)], []
    for n in [5, 9, 10, 11, 14, 15, 19, 20, 24, 27, 30, 39, 50, 65, 80, 100] * 5:
        line = [rnd.choice(common) if rnd.random() < 0.4 else f"w{rnd.randrange(5000)}" for _ in range(n)]
        texts.append(line)
        for edits in {1, min(most, n // 10), min(most, n // 10 + 1)}:
            other = list(line)
            for at in sorted(rnd.sample(range(n), edits), reverse=True):
                other[at:at + 1] = {"r": ["new"], "d": [], "a": [other[at], "new"], "l": ["new", other[at]]}[rnd.choice(kinds)]
            texts.append(other)
    texts += [["a"] * 10, ["a"] * 11, ["a", "b"] * 5, ["a", "b"] * 4 + ["c", "b"]]

    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        longer = max(len(texts[i]), len(texts[j]))
        if abs(i - j) < 4 and abs(len(texts[i]) - len(texts[j])) * 10 <= longer and edited(texts[i], texts[j]) * 10 <= longer:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id for r in lines.repeated_lines(frame(spark, map(" ".join, texts))).collect() if r.n_repeated}
    want = {i for i, r in enumerate(root) if r != i}
    assert got <= want and len(got) >= recall * len(want)


def test_fuzzy_lines_with_a_common_opening_and_ending(spark):
    """Two edited words are found also where all that two lines still share is shared by many others."""
    opening, ending = "this notice is sent to", "all members of the club"
    texts = []
    for i in range(40):
        middle = [f"w{i}n{j}" for j in range(10)]
        texts.append(f"{opening} {' '.join(middle)} {ending}")
        middle[2], middle[7] = f"new{i}", f"other{i}"
        texts.append(f"{opening} {' '.join(middle)} {ending}")
    got = {r.doc_id for r in lines.repeated_lines(frame(spark, texts)).collect() if r.n_repeated}
    assert got == set(range(1, 80, 2))


def test_a_frequent_word_does_not_make_a_block(spark):
    """Fives in which one word stands three times differ if their other words or its places do."""
    fives = ["the the the of in", "the the the and a", "the of the in the", "of the in the the"]
    found = spark.createDataFrame([(x,) for x in fives], "line string").select(
        F.explode(lines.blocks(lines.word_hashes(F.concat_ws(" ", "line", "line")))).alias("block"))
    assert found.distinct().count() == len(fives)


def test_a_long_common_passage_brings_lines_together_once(spark):
    passage = " ".join(f"p{i}" for i in range(100))
    found = spark.createDataFrame([(x, " ".join(f"{x}{i}" for i in range(100)) + " " + passage) for x in "ab"], "key string, line string")
    rows = lines._placed_blocks(found.select("key", lines.blocks(lines.word_hashes(F.col("line"))).alias("blocks")))
    both = rows.filter("key = 'a'").join(rows.filter("key = 'b'").selectExpr("block", "outer AS beyond"), "block")
    assert both.count() == 20 and both.filter(lines.MEET_FIRST).count() == 1
