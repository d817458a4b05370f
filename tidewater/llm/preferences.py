"""Preference pairs for training: one shared prompt, two completions, and what of them to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written before and after its text.
OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """The number of turns, from the first on, that two conversations have in common."""
    same = F.zip_with(F.transform(chosen, lambda t: F.struct(t["role"], t["text"])),
                      F.transform(rejected, lambda t: F.struct(t["role"], t["text"])),
                      lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    return (F.array_position(F.array_append(same, F.lit(False)), False) - 1).cast("int")


def _opening(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def render(turns: Column) -> Column:
    """All turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        _opening(t), F.coalesce(t["text"], F.lit("")), F.lit(CLOSE))), "")


def learned(turns: Column, role: str = "assistant") -> Column:
    """Character ranges of :func:`render`, end excluded, that hold what ``role`` says and the mark that ends it."""
    kind = "struct<at: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    start = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind)

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(_opening(turn))
        says = F.char_length(F.coalesce(turn["text"], F.lit("")))
        span = F.array(F.struct(begin.alias("start"), (begin + says + len(CLOSE) - 1).alias("end")))
        return F.struct((begin + says + len(CLOSE)).alias("at"),
                        F.when(turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"])
                        .alias("spans")).cast(kind)

    return F.aggregate(turns, start, step, lambda s: s["spans"])


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two conversations per row by a prompt and two masked completions.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``.
    Turns that both begin with are written once, as ``prompt``; the rest of each
    becomes its completion under the old column name, with the character ranges
    to learn from in ``<name>_spans``: the assistant's words, not the user's.
    ``prompt_turns`` counts the shared turns. A null conversation counts as one
    without turns, a null role or text as empty. Equal conversations leave two
    empty completions, and such pairs teach nothing.
    """
    none = F.array().cast("array<struct<role: string, text: string>>")
    kept = [c for c in pairs.columns if c not in (chosen, rejected)]
    sides = {name: F.coalesce(F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                              none) for name in (chosen, rejected)}
    split = pairs.select(*kept, *(c.alias(name) for name, c in sides.items())).withColumn(
        "prompt_turns", shared_turns(F.col(chosen), F.col(rejected)))
    rest = {name: F.slice(name, F.col("prompt_turns") + 1, F.size(name)) for name in sides}
    return split.select(
        *kept, "prompt_turns", render(F.slice(chosen, 1, F.col("prompt_turns"))).alias("prompt"),
        *(x for name, turns in rest.items()
          for x in (render(turns).alias(name), learned(turns).alias(f"{name}_spans"))))
