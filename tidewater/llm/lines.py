"""Fuzzy line deduplication: of lines that are nearly equal, one occurrence stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import look_up, match
from tidewater.operators.components import components
from tidewater.session import cut

#: Words that may be edited: one in so many of the longer line's.
EDITED = 10
#: Words that vote on one block of a fingerprint.
BLOCK = 5
#: Rows of 64 bits in the table of blocks that several lines have.
MARKS = 1 << 18
#: Bits of a line's key that tell lines with one block apart; the other bits of a long are the block's.
KEY_BITS = 24
#: Lines that also share the next block outwards meet there, so a long common passage brings them together once.
MEET_FIRST = "outer IS NULL OR outer != beyond"


def line_words(line: Column) -> Column:
    """Lower-cased words and numbers of a line."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{M}\p{N}]+"), "")


def word_hashes(line: Column) -> Column:
    return F.transform(line_words(line), lambda w: F.xxhash64(w))


def word_signs(hashes: Column) -> Column:
    """A text with one character for each word, so that edits between such texts are edited words.

    One in 32,768 pairs of different words shares its character.
    """
    codes = F.transform(hashes, lambda h: F.hex(h.bitwiseAND(F.lit(0x7FFF)) + 0x1000))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _majorities(fives: Column) -> Column:
    """The bits that two of the three shingles of each five words have in common.

    A shingle is hashed with its place: otherwise a word that stands four times in a row,
    such as "the", would make two equal ones that outvote the third, and all lines with it would share a block.
    """
    votes = F.transform(fives, lambda h: F.struct(*(
        F.xxhash64(F.lit(at), h[at], h[at + 1], h[at + 2]).alias(name) for at, name in enumerate("xyz"))))
    return F.transform(votes, lambda v: v.x.bitwiseAND(v.y).bitwiseOR(v.z.bitwiseAND(v.x.bitwiseOR(v.y))))


def blocks(hashes: Column) -> Column:
    """Blocks of a line's SimHash by which similar lines find each other; ``hashes`` are those of its words.

    The shingles of every five words in a row vote on 64 bits of their own, so an edited word leaves
    all other blocks as they are. In a fingerprint on which all words vote together it turns
    over some bits everywhere, and hardly a block stays whole. The first half of a line is
    cut into fives from its beginning and the second from its end, so that an added word
    shifts one half at most. The blocks of the first half come first, each half's outermost first. Null for lines that are too short for an edit.
    """
    n = F.size(hashes)
    steps = F.sequence(F.lit(0), F.ceil(n / (2 * BLOCK)).cast("int") - 1)
    starts = F.concat(F.transform(steps, lambda i: i * BLOCK), F.transform(steps, lambda i: n - BLOCK - i * BLOCK))
    fives = F.transform(starts, lambda at: F.slice(hashes, at + 1, F.lit(BLOCK)))
    return F.when(n >= EDITED - 1, _majorities(fives))


def _documents(docs: DataFrame, text: str, id: str) -> DataFrame:
    """Ids and texts of all documents; ``of`` tells texts with one id apart."""
    return docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("of"), F.col(text).alias("text"))


def sketch(hashes: Column) -> Column:
    """Number of words, and 64 bits of which each word turns one over: an edited word changes at most two."""
    one = F.lit(1).cast("long")
    bits = F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
        F.call_function("shiftleft", one, h.bitwiseAND(F.lit(63)).cast("int"))))
    return F.struct(F.size(hashes).alias("n"), bits.alias("bits"))


def _may_be_similar(one: str, two: str) -> str:
    """SQL that is true for the sketches of all similar lines and of few others."""
    most = f"greatest({one}.n, {two}.n) div {EDITED}"
    return f"abs({one}.n - {two}.n) <= {most} AND bit_count({one}.bits ^ {two}.bits) <= 2 * ({most})"


def _similar(one: str, two: str) -> str:
    """SQL that is true for texts with few edits between them. Most near lines have very few, so a narrow search goes first."""
    most = f"cast(greatest(length({one}), length({two})) div {EDITED} AS int)"
    tries = " OR ".join(f"levenshtein({one}, {two}, {n}) >= 0" for n in (f"least(8, {most})", most))
    return f"abs(length({one}) - length({two})) <= {most} AND ({tries})"


def _links(pairs: DataFrame, unique: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose lines are similar. Comparing is slow, so few pairs go to many tasks too."""
    pairs = cut(pairs)
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = cut(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    places = cut(match(unique, keys, ["key"]).select("key", F.struct("first.*").alias("place")))
    every = texts.select("id", "of", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = cut(match(every.select(F.struct("id", "of", "at").alias("place"), "line"), places, ["place"])
                .select("key", word_signs(word_hashes(F.col("line"))).alias("line")))
    return (pairs.repartition(tasks, "a", "b").join(lines.selectExpr("key AS a", "line AS line_a"), "a")
            .join(lines.selectExpr("key AS b", "line AS line_b"), "b")
            .filter(_similar("line_a", "line_b")).select("a", "b"))


def _marked(rows: DataFrame, value: Column, wanted: DataFrame, same: Column) -> DataFrame:
    """Rows whose ``value`` is among those of ``same`` in the kept table ``wanted``, and few others.

    One bit stands for each wanted value, in a table that every task gets: most other rows go before a shuffle.
    """
    size = MARKS << max(0, min(3, (wanted.count() // (8 * MARKS)).bit_length()))

    def mark(column: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(column)
        return (hashed.bitwiseAND(F.lit(size - 1)).alias("mark"),
                F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int")))

    row, bit = mark(same)
    marks = wanted.groupBy(row).agg(F.bit_or(bit).alias("bits"))
    row, bit = mark(value)
    return (rows.withColumn("mark", row).join(F.broadcast(marks), "mark")
            .filter(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns))


def _of_several(rows: DataFrame, by: str, name: str) -> DataFrame:
    """Rows whose value in ``by`` occurs with several values of ``name``; adds the smallest of these as ``low``, and how many ``rows``."""
    facts = cut(rows.groupBy(by).agg(F.min(name).alias("low"), F.max(name).alias("high"), F.count("*").alias("rows"))
                .filter("low < high").drop("high"))
    return look_up(_marked(rows, F.col(by), facts, F.col(by)), facts, by, "rows").filter("low IS NOT NULL")


def _placed_blocks(lines: DataFrame) -> DataFrame:
    """One row per line and block: ``block`` also stands for its place in the line, and ``outer`` is the next block towards the line's end or beginning."""
    half = F.size("blocks") / 2
    place = F.when(F.col("i") < half, F.col("i")).otherwise(half - 1 - F.col("i")).cast("int")
    outer = F.when(~place.isin(0, -1), F.get("blocks", F.col("i") - 1))
    return (lines.select("key", "blocks", F.posexplode("blocks").alias("i", "bits"))
            .select("key", F.xxhash64("bits", place).alias("block"), outer.alias("outer")))


def _likely_shared(rows: DataFrame) -> DataFrame:
    """Rows whose block several lines have, and few others.

    Most blocks occur once. So that these cost little, only one long a row is shuffled: most bits of the block and some of the line's key.
    """
    low = (1 << KEY_BITS) - 1
    code = F.col("block").bitwiseAND(F.lit(~low)).bitwiseOR(F.col("key").bitwiseAND(F.lit(low))).alias("code")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.shiftrightunsigned("code", KEY_BITS)
    several = cut(rows.select(code).repartition(tasks, block).groupBy(block.alias("short")).agg(F.min("code").alias("one"), F.max("code").alias("two"))
                  .filter("one < two").select("short"))
    return _marked(rows, F.shiftrightunsigned("block", KEY_BITS), several, F.col("short"))


def repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Which lines of each document repeat a line that stays elsewhere, one row per document.

    Returns the id, ``n_lines``, ``n_repeated`` and ``repeated`` (line numbers from
    0, sorted); :func:`without_lines` cuts them out. Lines are compared in lower
    case without punctuation. Lines are similar if at most a tenth of the longer
    one's words is edited, and are found by equal :func:`blocks` of their SimHash: all with
    one edited word or with replaced words only, and most of those with several words
    added or left out. Of all lines that links connect, the first
    occurrence stays, by document id and line number. Lines without a word are never
    repeated; null and empty texts have none. Rows that share id and text count as
    one document and get the same answer.

    Lines with a block in common first meet the smallest of them. Only those that this
    leaves unconnected are compared with all others, so a large group of near copies costs few
    comparisons a line. Copies of a line are compared once. No block is too crowded for this: if many
    different lines share one, such as a common opening, all their pairs are looked at. A line is
    known by a 64-bit hash: of ten billion different ones, about three pairs coincide.
    """
    texts = _documents(docs, text, id)
    place = ["id", "of", "at"]
    found = cut(texts.select("id", "of", F.posexplode(F.transform(F.split("text", "\n"), word_hashes)).alias("at", "hashes"))
                .filter(F.size("hashes") > 0)
                .select(*place, F.xxhash64("hashes").alias("key"), blocks(F.col("hashes")).alias("blocks"),
                        sketch(F.col("hashes")).alias("sketch")))
    unique = cut(found.groupBy("key").agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("n")))

    common = unique.filter(F.col("n") * 1000 > found.count()).select("key", F.col("first").alias("_first"))
    once = (found.filter("blocks IS NOT NULL").join(F.broadcast(common), "key", "left")
            .filter(F.col("_first").isNull() | F.struct(*place).eqNullSafe(F.col("_first"))))
    likely = cut(_likely_shared(_placed_blocks(once)).distinct())
    shared = cut(_of_several(likely, "block", "key").select("key", "block", "outer", "low"))
    sketches = cut(match(once.select("key", "sketch"), cut(shared.select("key").distinct()), ["key"]).dropDuplicates(["key"]))
    lead = (shared.filter("key > low").select(F.col("key").alias("a"), F.col("low").alias("b")).distinct()
            .join(sketches.selectExpr("key AS a", "sketch AS one"), "a").join(sketches.selectExpr("key AS b", "sketch AS two"), "b")
            .filter(_may_be_similar("one", "two")).select("a", "b"))
    first = cut(_links(lead, unique, texts))
    placed = cut(shared.join(components(first), F.col("key") == F.col("node"), "left")
                 .select("key", "block", "outer", F.coalesce("root", "key").alias("root")))
    met = cut(_of_several(placed, "block", "root").select("key", "block", "outer", "root").join(sketches, "key"))
    rest = (met.selectExpr("key AS a", "block", "outer", "root", "sketch AS one")
            .join(met.selectExpr("key AS b", "block", "outer AS beyond", "root AS other", "sketch AS two"), "block")
            .filter(f"root < other AND ({MEET_FIRST})").filter(_may_be_similar("one", "two")).select("a", "b").distinct())
    groups = components(first.union(_links(rest, unique, texts)))

    placed = (unique.join(groups, F.col("key") == F.col("node"), "left").filter("n > 1 OR root IS NOT NULL")
              .select("key", "first", "n", F.coalesce("root", "key").alias("root")))
    stays = placed.groupBy("root").agg(F.min("first").alias("stays"))
    facts = cut(placed.join(stays, "root").select("key", "stays", "n").dropDuplicates(["key"]))
    marked = (look_up(found.select(*place, "key"), facts, "key", "n")
              .filter(F.col("stays").isNotNull() & ~F.struct(*place).eqNullSafe(F.col("stays")))
              .groupBy(F.struct("id", "of").alias("doc")).agg(F.array_sort(F.collect_set("at")).alias("repeated")))
    return (texts.select("id", F.struct("id", "of").alias("doc"), F.size(F.split("text", "\n")).alias("n_lines"))
            .join(marked, "doc", "left")
            .select(F.col("id").alias(id), F.greatest("n_lines", F.lit(0)).alias("n_lines"),
                    F.greatest(F.size("repeated"), F.lit(0)).alias("n_repeated"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(numbers, i)), "\n")
