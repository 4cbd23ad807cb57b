"""Format pairs of conversations for preference training, with built-in Spark functions only.

The turns that a chosen and a rejected conversation begin with in common are rendered once, as
the prompt. What follows in each is its completion. Spans of characters in the completion name
what the model is trained on: the assistant's texts with their end marks. All else is masked.

Defined results: repeated turns count once; turns with one number are ordered by role and text; a
null text is empty and a null role is "user"; equal conversations leave both completions empty; if
one side is missing, or ends where the other goes on, its completion is empty; marks inside a text
are broken up, so that no text can begin or end a turn; an empty table gives no rows; further
columns are ignored. A conversation has to fit in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"


def heading(role: Column) -> Column:
    """The mark that begins a turn."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """A conversation as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(heading(t["role"]), t["text"], F.lit(TURN_END))), "")


def trained_spans(turns: Column, role: str) -> Column:
    """(start, end) in characters of what role says in a rendered conversation, end marks included."""
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(heading(turn["role"]))
        end = start + F.length(turn["text"]) + len(TURN_END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(done["spans"], own))
                        .otherwise(done["spans"]).alias("spans")).cast(kind)

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind), add)["spans"]


def format_preferences(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per pair, from turns (pair_id, side, turn, role, text); side is chosen or rejected."""
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    speaker = F.replace(F.coalesce("role", F.lit("user")), F.lit("|"), F.lit(" "))
    turn = F.struct("turn", speaker.alias("role"), plain.alias("text"))
    side = lambda name: F.transform(F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))),
                                    lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)
    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    return pairs.withColumn("prompt_turns", shared).select(
        "pair_id", "prompt_turns", F.slice("chosen", 1, F.col("prompt_turns")).alias("prompt"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected")).select(
        "pair_id", "prompt_turns", rendered(F.col("prompt")).alias("prompt"),
        *(c for n in ("chosen", "rejected") for c in (
            rendered(F.col(n)).alias(n), trained_spans(F.col(n), role).alias(f"{n}_spans"))))
