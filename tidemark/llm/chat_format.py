"""Conversations as training text with marked turns, and back again, in Spark expressions only.

A conversation becomes

    <turn>user
    <text>Hello
    </turn>
    <turn>assistant
    <text>Hi.
    <text>What can I do for you?
    </turn>

Neighbouring turns of one role share a block. A control string inside a role or text gets a
backslash in front, and so does one that has backslashes there already, so every conversation
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_CONTROL = "<(?:turn|text|/turn)>"


def escape(text: Column) -> Column:
    """``text`` without control strings of its own."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{_CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{_CONTROL})", "$1")


def _joined(texts: Column) -> Column:
    return F.array_join(texts, "")


def _merged(turns: Column) -> Column:
    """Sorted turns -> blocks of a role and its texts; neighbours of one role are merged."""
    size = F.size(turns)
    first = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (turns[i].role != turns[F.greatest(i - 1, F.lit(0))].role))
    until = F.concat(F.slice(first, 2, size), F.array(size))
    return F.zip_with(first, until, lambda i, end: F.struct(
        turns[i].role.alias("role"), F.transform(F.slice(turns, i + 1, end - i), lambda turn: turn.text).alias("texts")))


def _pieces(block: Column, learned: str) -> Column:
    """A block as pieces of text; those that the model learns to write have ``loss``."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    template = lambda text: piece(text, F.lit(False))
    texts = F.transform(block.texts, lambda text: F.array(
        template(F.lit(f"\n{TEXT}")), piece(escape(text), block.role == learned)))
    return F.concat(F.array(template(F.concat(F.lit(TURN), escape(block.role)))), F.flatten(texts),
                    F.array(template(F.lit(f"\n{END}\n"))))


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id`` and ``pieces`` of every conversation, from rows of conv_id, turn, role and text.

    The pieces' texts, put together, are the formatted conversation; ``loss`` marks those that count in
    training, which are exactly the texts of the role ``learned``. Turns are in the order of ``turn``, null first,
    ties by role and text; repeated rows are turns of their own. A null role or text is empty, a
    null ``conv_id`` is a conversation, and other columns are left out. A conversation must fit in one row.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each step works on a variable of its own, so no expression is evaluated once per element.
    blocks = F.flatten(F.transform(F.array("turns"), _merged))
    return sorted_turns.select("conv_id", F.flatten(F.transform(blocks, lambda block: _pieces(block, learned))).alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    return _joined(F.transform(pieces, lambda piece: piece.text))


def learned_text(pieces: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return _joined(F.transform(F.filter(pieces, lambda piece: piece.loss), lambda piece: unescape(piece.text)))


def read_turns(formatted: Column) -> Column:
    """Formatted text -> array of the role and text of every turn."""
    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(TURN) + 1)), f"\n{TEXT}")
        return F.flatten(F.transform(F.array(parts), lambda p: F.transform(F.slice(p, 2, F.size(p)), lambda text: F.struct(
            unescape(p[0]).alias("role"), unescape(text).alias("text")))))

    blocks = F.filter(F.split(formatted, f"\n{END}\n"), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: turns, text under the loss mask and length."""
    made = format_conversations(turns).select("conv_id", formatted_text(F.col("pieces")).alias("formatted"),
                                              learned_text(F.col("pieces")).alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return made.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(_joined(lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
