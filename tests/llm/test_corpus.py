"""Decontamination, classifiers, licences, mixing, packing and preference pairs. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import contamination, language, licences, mixing, packing, preferences, quality
from tidewater.llm.fm_index import FmIndex


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_index_finds_every_place():
    rnd = np.random.default_rng(3)
    text = np.r_[rnd.integers(0, 5, 400), np.tile([1, 2, 3], 40), 0]
    index = FmIndex(text, step=8)
    for length in (1, 2, 5):
        phrases = rnd.integers(1, 7, (60, length))
        for phrase, low, high in zip(phrases, *index.find(phrases)):
            want = [i for i in range(len(text) - length + 1) if (text[i:i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == want


@pytest.mark.parametrize("block_bytes", [1 << 24, 40])
def test_contamination_matches_a_window_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    rnd = random.Random(4)
    word = lambda: rnd.choice(["aa", "Bb", "é", "c1", "dd", "e"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([20, 13, 4, 15, 0])] + [(9, None), (None, "zz yy")]
    texts = [" ".join(word() for _ in range(200)) for _ in range(5)]
    texts += [f"start. {items[0][1]}! end", f"{items[2][1]}, {items[2][1]}", "ZZ-yy", None, "", "..."]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.repeated_passages(frame(spark, texts), benchmark, name="f").withColumn(
        "rest", contamination.without_spans(F.col("text"), F.col("f.spans"))).collect()
    low = lambda t: [m.lower() for m in contamination.WORD.findall(t or "")]
    for r in rows:
        words, hit, names = low(r.text), set(), set()
        for name, text in items:
            item = low(text)
            for k in range(max(len(item) - 13, 0) + 1 if item else 0):
                part = item[k:k + 13]
                for i in range(len(words) - len(part) + 1):
                    if words[i:i + len(part)] == part:
                        hit |= set(range(i, i + len(part)))
                        names |= {str(name)} - {"None"}
        assert (r.f.n_words, r.f.n_hit, r.f["items"]) == (len(words), len(hit), sorted(names))
        assert low(r.rest) == [w for i, w in enumerate(words) if i not in hit]
    assert rows[5].rest == "start. ! end"


def test_quality_on_held_out_documents(spark):
    rnd = random.Random(5)
    good = lambda: " ".join(rnd.choice(["the", "sea", "is", "calm", "today", "and", "blue"]) for _ in range(40))
    bad = lambda: " ".join(rnd.choice(["buy", "now!!", "###", "$$$", "click"]) for _ in range(40))
    texts = [(good if i % 2 else bad)() for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (5, None)], "doc_id long, quality int")
    weights = quality.learn_quality(frame(spark, texts), labels)
    rows = frame(spark, texts).select("doc_id", quality.quality_score(F.col("text"), weights).alias("s")).collect()
    assert all((r.s > 0.5) == (r.doc_id % 2 == 1) for r in rows if 120 <= r.doc_id < 200)
    assert all(0 <= r.s <= 1 for r in rows)
    assert not quality.learn_quality(frame(spark, []), labels).any()


def test_language_on_held_out_documents(spark):
    rnd = random.Random(6)
    words = {"xa": ["lor", "mira", "tolo", "sana"], "xb": ["grük", "strß", "wenk", "dorf"]}
    rows = [(i, " ".join(rnd.choice(words[x]) for _ in range(12)), x) for i in range(80) for x in [("xa", "xb")[i % 2]]]
    odd = [(90, None, "xa"), (91, "12 %", "xa"), (92, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 40 OR doc_id >= 90"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.identify(F.col("text"), model).alias("p")).collect()}
    assert all(got[i].lang_pred == x and 0 < got[i].score <= 1 for i, _, x in rows)
    assert all(tuple(got[i]) == ("und", 0.0) for i in (90, 91, 92))
    empty = language.learn_languages(docs.limit(0))
    assert docs.select(language.identify(F.col("text"), empty).lang_pred).distinct().collect() == [("und",)]


def test_licences_are_found_at_every_place(spark):
    texts = ["Released under the MIT License.", "Under the MIT\nlicense; under the mit license", "the mit under license",
             "Licensed under the GNU General Public License, version 3", "CC BY-NC 4.0", None, "", "plain text"]
    got = licences.scan_licences(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (5, 1, 1, 1, "mit", "mit"), (8, 2, 0, 4, "mit", "mit"), (4, 0, None, None, "", ""),
        (9, 0, None, None, "", "gpl"), (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""), (2, 0, None, None, "", "")]
    assert got[0].score == 1.0 and 0 < got[4].score < 1 and got[7].score == 0


def test_mix_reaches_the_target_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id < 4000 THEN 'big' WHEN id < 5990 THEN 'mid' END AS source",
                                        "'t' AS text", "'x' AS rate")
    rates = mixing.repetition_rates(docs, weights={"big": 0.25, "mid": 0.75})
    got = Counter(r.source for r in mixing.mix(docs, rates).collect())
    assert set(got) == {"big", "mid"} and abs(got["big"] - 1500) < 160 and abs(got["mid"] - 4500) < 270
    assert {r.source for r in mixing.repetition_rates(docs).collect()} == {"big", "mid", None}
    assert mixing.mix(docs.limit(0), mixing.repetition_rates(docs.limit(0))).collect() == []


@pytest.mark.parametrize("rate", [0.3, 4.0, 900.0])
def test_poisson_steps(spark, rate):
    steps = spark.range(1).select(F.expr(mixing.poisson_steps(f"{rate}D"))).first()[0]
    share = np.diff([0.0, *steps])
    assert steps[-1] == pytest.approx(1) and (share * np.arange(len(share))).sum() == pytest.approx(rate)


def test_best_fit_takes_the_tightest_bin():
    each = lambda placed: [bin for _, bin, count in placed for _ in range(count)]
    assert each(packing.best_fit([(x, 1) for x in (6, 5, 4, 3, 2)], 10)) == [0, 1, 0, 1, 1]
    rnd = random.Random(7)
    sizes = sorted((rnd.randrange(1, 50) for _ in range(300)), reverse=True)
    left, want = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(left) if room >= size]
        bin = min(fits)[1] if fits else len(left)
        left += [100] if not fits else []
        left[bin] -= size
        want.append(bin)
    counted = sorted(Counter(sizes).items(), reverse=True)
    assert each(packing.best_fit(counted, 100)) == want
    assert packing.best_fit(counted, 100, most=len(left) - 1) is None


def test_spread_needs_the_least_capacity():
    groups = [(90, 1), (9, 3), (4, 5), (1, 2)]
    placed = packing.spread(groups, 4)
    loads, counts = Counter(), Counter()
    for size, shard, count in placed:
        loads[shard] += size * count
        counts[size] += count
    assert counts == dict(groups) and loads[0] == 90 and sorted(loads) == [0, 1, 2, 3]
    most = max(loads[i] for i in (1, 2, 3))
    assert all(packing.best_fit(groups[1:], x, 3) is None for x in range(17, most))


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rnd = random.Random(8)
    texts = ["y" * rnd.randrange(1, 900) + str(i) for i in range(900)] + ["same"] * 50 + [None, ""]
    rows = packing.pack(frame(spark, texts), shards=5).collect()
    assert len(rows) == len(texts)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
        assert r.size == len(r.text or "") + 16
    assert set(sizes) == set(range(5)) and max(sizes.values()) < 1.01 * min(sizes.values())
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.text == "same"}) == len({r.shard for r in rows if not r.text}) == 1
    huge = packing.pack(frame(spark, ["z" * 100_000, *texts[:200]]), shards=4).groupBy("shard").agg(F.sum("size")).collect()
    assert len(huge) == 4
    assert packing.pack(frame(spark, [])).collect() == []


def test_preference_pairs_share_one_prompt(spark):
    turns = "array<struct<role: string, text: string>>"
    a = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "yes"), ("user", "ok")]
    b = a[:3] + [("assistant", "no")]
    df = spark.createDataFrame([(1, a, b), (2, a, a), (3, a, None), (4, [], a)], f"id long, chosen {turns}, rejected {turns}")
    got = {r.id: r for r in preferences.format_pairs(df).collect()}
    assert [got[i].prompt_turns for i in (1, 2, 3, 4)] == [3, 5, 0, 0]
    assert got[1].prompt.endswith("<|im_start|>user\n<|im_end|>\n") and got[2].chosen == got[2].rejected == ""
    learn = lambda r, side: [r[side][s.start:s.end] for s in r[f"{side}_spans"]]
    assert learn(got[1], "chosen") == ["yes<|im_end|>"] and learn(got[1], "rejected") == ["no<|im_end|>"]
    assert got[4].rejected == got[3].chosen and learn(got[4], "rejected") == ["hello<|im_end|>", "yes<|im_end|>"]


def test_results_replace_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "under the mit license", "s", "x", "x", "x", "x")],
                                 "doc_id long, text string, source string, size string, Shard string, copy string, found string")
    packed = packing.pack(docs, shards=2).first()
    assert (packed["size"], packed["shard"] in (0, 1), packed["slot"], packed["copy"]) == (37, True, 0, "x")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, weights={"s": 1.0}, size=20)).collect()
    assert [r["copy"] for r in sorted(mixed, key=lambda r: r["copy"])] == list(range(len(mixed))) and mixed[0]["size"] == "x"
    found = contamination.repeated_passages(docs, docs.select(F.lit(1).alias("item_id"), "text")).first()["found"]
    assert found.n_hit == 4


def test_numbers_and_signs_have_no_language(spark):
    rows = [(i, x, f"{x} word tail number {i}") for i in range(20) for x in ("en", "de")]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    texts = spark.createDataFrame([("½",), ("①②",), ("Ⅷ 12 _",), ("é",)], "text string")
    assert [r[0] != "und" for r in texts.select(language.identify(F.col("text"), model).lang_pred).collect()] == [False] * 3 + [True]


def test_hundreds_of_notices_match_a_plain_search(spark):
    rnd = random.Random(11)
    word = lambda: rnd.choice("abcdefgh")
    phrases = sorted({" ".join(word() for _ in range(rnd.randrange(1, 6))) for _ in range(500)})
    notices = tuple(licences.Notice(f"n{i % 90}", f"{word()} {x} {word()}", x) for i, x in enumerate(phrases))
    texts = [" ".join(word() for _ in range(rnd.randrange(60))) for _ in range(60)] + [None, "zz"]
    got = licences.scan_licences(frame(spark, texts), base=notices[:200], more=notices[200:]).orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        words = (text or "").split()
        found = [(i, n, notice) for n, notice in enumerate(notices) for i in range(len(words))
                 if words[i:i + len(notice.key.split())] == notice.key.split()]
        base = [i for i, n, _ in found if n < 200]
        score = 0.0
        for i, _, notice in found:
            whole, key = notice.text.split(), notice.key.split()
            first = i - next(k for k in range(len(whole)) if whole[k:k + len(key)] == key)
            score = max(score, sum(first + k >= 0 and words[first + k:first + k + 1] == [w] for k, w in enumerate(whole)) / len(whole))
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(base), min(base, default=None), max(base, default=None))
        assert r.labels == ",".join(sorted({x.label for _, _, x in found}))
        assert r.base_labels == ",".join(sorted({x.label for _, n, x in found if n < 200}))
        assert r.score == pytest.approx(score)
