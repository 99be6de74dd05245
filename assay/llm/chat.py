"""Dialogues rendered once from every participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.relational import global_row_number
from .tables import with_row_id

#: Frame of a turn: opening, name, break, text, closing.
TURN_OPEN, NAME_END, TURN_CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
#: Tasks that the parts of one long dialogue are dealt over.
SPREAD = 64


def _or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _cut_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``: each dialogue's rows in order, ``turns_per_part`` at a time.

    Rows are numbered over the whole table.  Where a dialogue starts is looked up by dialogue and block of numbers, so
    that the rows of a long dialogue do not meet in one task.  Texts are ordered by their first characters, which keeps
    the sampled sort keys small.
    """
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, 64), F.col("__row")]
    numbered = global_row_number(rows, order, "__n").withColumn("__block", F.floor(F.col("__n") / turns_per_part))
    starts = numbered.groupBy(F.col("conv_id").alias("__conv"), F.col("__block").alias("__of")).agg(F.min("__n").alias("__start"))
    starts = starts.withColumn("__start", F.min("__start").over(Window.partitionBy("__conv")))
    placed = numbered.join(starts, F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("__block") == F.col("__of")))
    part = F.floor((F.col("__n") - F.col("__start")) / turns_per_part).cast("long")
    return placed.select("conv_id", part.alias("part"), "turn", "role", "text")


def rotate_perspectives(
    turns: DataFrame,
    narrators: tuple[str, ...] = ("system",),
    assistant: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each dialogue for each of its speakers, with that speaker as the assistant.

    Input rows are (conv_id, turn, role, text); other columns are ignored.  For
    speaker S, turns of S are headed ``assistant`` and the others carry their
    speaker's name as ``user name=<speaker>``; narrators keep their own heading and get no perspective
    of their own.  One row per (conv_id, part, speaker):

    * ``text``: the rendered turns, in order of ``turn`` (then role, text);
    * ``spans``: array of (n_chars, train) that covers ``text`` from start to end;
      only S's words and their closing mark are trained on;
    * ``n_turns`` and ``n_trained``.

    A dialogue of up to ``turns_per_part`` turns is part 0.  A longer one continues in further
    parts of as many rows, whatever their turn numbers, so no task holds an endless dialogue; the
    parts in order give the whole.  A null text renders as an empty turn, a null role as speaker ``unknown``, a null turn
    comes first; rows without conv_id form one dialogue.  Repeated turns are all rendered.  ``turns`` is a stored table.  A dialogue
    with narrators only has no perspective and no row; an empty table gives no rows.
    """
    rows = with_row_id(turns).select(
        "__row",
        "conv_id",
        "turn",
        F.coalesce(F.col("role"), F.lit("unknown")).alias("role"),
        _or_empty(F.col("text")).alias("text"),
    )
    roles = rows.groupBy(F.col("conv_id").alias("__conv"), F.col("role").alias("speaker")).count()
    n_parts = F.ceil(F.sum("count").over(Window.partitionBy("__conv")) / turns_per_part)
    salts = F.sequence(F.lit(0), F.least(n_parts, F.lit(SPREAD)).cast("int") - 1)
    speakers = roles.select("__conv", "speaker", salts.alias("salts")).where(~F.col("speaker").isin(*narrators))
    speakers = speakers.select("__conv", "speaker", F.explode("salts").alias("__salt"))
    parts = _cut_parts(rows, turns_per_part).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    same = F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.pmod("part", F.lit(SPREAD)) == F.col("__salt"))
    views = parts.join(speakers, same).drop("__conv", "__salt")

    def pieces(t: Column) -> Column:
        own = t["role"] == F.col("speaker")
        name = (
            F.when(own, F.lit(assistant))
            .when(t["role"].isin(*narrators), t["role"])
            .otherwise(F.concat(F.lit("user name="), t["role"]))
        )
        head = F.concat(F.lit(TURN_OPEN), name, F.lit(NAME_END))
        return F.array(
            F.struct(head.alias("piece"), F.lit(False).alias("train")),
            F.struct(F.concat(t["text"], F.lit(TURN_CLOSE)).alias("piece"), own.alias("train")),
        )

    rendered = views.withColumn("pieces", F.flatten(F.transform("turns", pieces)))
    return rendered.select(
        "conv_id",
        "part",
        "speaker",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"),
        F.transform(
            "pieces", lambda p: F.struct(F.length(p["piece"]).alias("n_chars"), p["train"].alias("train"))
        ).alias("spans"),
        F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda t: t["role"] == F.col("speaker"))).alias("n_trained"),
    )
