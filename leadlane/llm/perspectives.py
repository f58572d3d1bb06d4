"""Rendering dialogues for chat training, once from every participant's side.

A dialogue between several people is as many training examples as it has
people: in each, one speaker is the assistant, whose words are learned, and
the others are users with their names in the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns that one row renders; a longer dialogue continues in further parts.
PART_TURNS = 64
OPEN = "<|im_start|>"
CLOSE = "<|im_end|>\n"
CONTEXT_ROLE = "system"
NO_NAME = "unknown"


def _segments(turn: Column, speaker: Column) -> Column:
    """Header, learned text and rest of one turn, as seen by the speaker."""
    mine = turn["role"] == speaker
    header = (
        F.when(mine, F.lit("assistant"))
        .when(turn["role"] == CONTEXT_ROLE, F.lit(CONTEXT_ROLE))
        .otherwise(F.concat(F.lit("user name="), turn["role"]))
    )
    return F.struct(
        F.concat(F.lit(OPEN), header, F.lit("\n")).alias("header"),
        F.concat(turn["text"], F.lit(CLOSE)).alias("body"),
        mine.alias("mine"),
    )


def _spans(segments: Column) -> Column:
    """Character ranges [start, end) of the learned bodies in the joined text."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, segment: Column) -> Column:
        begin = done["at"] + F.length(segment["header"])
        end = begin + F.length(segment["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(segment["mine"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(segments, start, step, lambda done: done["spans"])


def rotate_perspectives(turns: DataFrame, part_turns: int | None = PART_TURNS) -> DataFrame:
    """Render every dialogue of ``turns (conv_id, turn, role, text)`` for each participant.

    Returns conv_id, speaker, part, text, mask (character ranges of ``text``
    that the loss counts: the speaker's words with their end marker) and
    n_turns. Participants are all roles but the system's. A dialogue of more
    than ``part_turns`` turn numbers continues in the next part, so no row grows
    without bound; the parts of a speaker, joined in order, are the dialogue.
    With None, each speaker and dialogue has one row, part 0, which one task
    must be able to hold.

    Exact copies of a turn count once. Turns with the same number are ordered
    by role and text; turns without a number come first, as part -1 if there are parts. A null
    role is a participant named "unknown", a null text is empty. A dialogue
    with only system turns has no participant and gives no row.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)) if part_turns else F.lit(0)
    clean = turns.select(
        "conv_id",
        part.cast("int").alias("part"),
        F.struct(
            "turn", F.coalesce("role", F.lit(NO_NAME)).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("line"),
    )
    parts = clean.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    speakers = (
        clean.select("conv_id", F.col("line.role").alias("speaker")).where(F.col("speaker") != CONTEXT_ROLE).distinct()
    )
    named = speakers.withColumnRenamed("conv_id", "_conv")
    rendered = parts.join(named, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn(
        "segments", F.transform("lines", lambda turn: _segments(turn, F.col("speaker")))
    )
    return rendered.select(
        "conv_id",
        "speaker",
        "part",
        F.array_join(F.transform("segments", lambda s: F.concat(s["header"], s["body"])), "").alias("text"),
        _spans(F.col("segments")).alias("mask"),
        F.size("lines").alias("n_turns"),
    )
