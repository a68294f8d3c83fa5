"""Conversations as training text, in Spark expressions only.

The formatted text marks who speaks with control strings. Turns of the same
speaker in a row share one mark and keep a seam between them, and control
strings inside texts are escaped, so the conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each speaker's part is SPEAKER role SAYS text (NEXT text)* END.
SPEAKER, SAYS, NEXT, END = "<|speaker|>", "<|says|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` becomes ``<\\|``, a backslash is doubled."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def split_at(text: Column, mark: str) -> Column:
    return F.split(text, "\\Q" + mark + "\\E", -1)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows (conv_id, turn, role, text): its ``formatted`` text and ``loss_spans``.

    Turns are in order of ``turn``; rows without one come first, ties follow role
    and text, repeated rows count each. A null role or text is empty; rows
    without a conversation form one together. ``loss_spans`` lists the code points
    (``start``, ``length``) of each text that ``learn_from`` says, as they stand in
    the formatted text; everything else is masked from the training loss.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escaped(F.col("text")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Where the speaker changes, a merged part begins; it ends where the next one begins.
    changes = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda k: (k == 0) | (F.get("turns", k)["role"] != F.get("turns", k - 1)["role"]),
    )
    whole = whole.withColumn("changes", changes)
    merged = F.transform(
        "changes",
        lambda at, k: F.struct(
            F.get("turns", at)["role"].alias("role"),
            F.slice("turns", at + 1, F.coalesce(F.get("changes", k + 1), F.size("turns")) - at)["text"].alias("texts"),
        ),
    )
    whole = whole.select("conv_id", merged.alias("parts"))
    # Pieces are stretches of the output that are learnt or masked as a whole.
    pieces = F.flatten(
        F.transform(
            "parts",
            lambda part: F.concat(
                F.array(piece(F.concat(F.lit(SPEAKER), escaped(part["role"]), F.lit(SAYS)))),
                F.flatten(
                    F.transform(
                        part["texts"],
                        lambda text, k: F.array(
                            piece(F.when(k > 0, F.lit(NEXT)).otherwise("")), piece(text, part["role"] == learn_from)
                        ),
                    )
                ),
                F.array(piece(F.lit(END))),
            ),
        )
    )
    whole = whole.select("conv_id", pieces.alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "pieces",
        start,
        lambda done, one: F.struct(
            (done["at"] + F.length(one["text"])).alias("at"),
            F.when(
                one["learnt"],
                F.concat(
                    done["spans"],
                    F.array(F.struct(done["at"].alias("start"), F.length(one["text"]).alias("length"))),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return whole.select("conv_id", F.array_join(F.col("pieces")["text"], "").alias("formatted"), spans.alias("loss_spans"))


def piece(text: Column, learnt: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if learnt is None else learnt).alias("learnt"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made from."""
    parts = F.filter(split_at(formatted, END), lambda part: part != "")

    def turns(part: Column) -> Column:
        role = F.substring_index(F.substring_index(part, SAYS, 1), SPEAKER, -1)
        texts = split_at(F.element_at(split_at(part, SAYS), 2), NEXT)
        return F.transform(texts, lambda text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(parts, turns))


def read_learnt(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between two spans."""
    texts = F.transform(spans, lambda span: unescaped(F.substr(formatted, span["start"] + 1, span["length"])))
    return F.array_join(texts, "")
