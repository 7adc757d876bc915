"""Formats chats as training text that reads back exactly as they were.

A chat becomes a row of text segments, each marked as counted in the loss or not.
Joined, they follow this grammar, where the text of a turn ends at the first mark
that can end it:

    chat  = { turn }
    turn  = "[INST] " text " [/INST]"                  said by the user
          | text "</s>"                                said by the assistant
          | "[ROLE]" role "[/ROLE]" text "</s>"        said by anyone else

A turn whose text holds such marks could be read back wrongly. Every formatted
chat is therefore parsed again, and if the turns found are not those put in, a
backslash goes into each mark within its texts (``[/INST]`` becomes
``[\\/INST]``; marks that have backslashes already get one more). The parser takes
one backslash away, so nothing is lost.

All work is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER, ASSISTANT = "user", "assistant"
#: What follows the first character of a mark, and that character with the backslashes after it.
_MARK = r"(?=/?INST\]|/?ROLE\]|/s>)"
_ESCAPE = r"([\[<])(\\*)" + _MARK
_UNESCAPE = r"([\[<])\\(\\*)" + _MARK
_TURN = r"(?s)\G(?:\[INST\] .*? \[/INST\]|(?:\[ROLE\].*?\[/ROLE\])?.*?</s>)"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _segments_of_turn(turn: Column) -> Column:
    role, text = turn["role"], turn["text"]
    asked = F.concat(F.lit("[INST] "), text, F.lit(" [/INST]"))
    other = F.concat(F.lit("[ROLE]"), role, F.lit("[/ROLE]"), text, F.lit("</s>"))
    return (
        F.when(role == USER, F.array(_segment(asked)))
        .when(role == ASSISTANT, F.array(_segment(text, loss=True), _segment(F.lit("</s>"))))
        .otherwise(F.array(_segment(other)))
    )


def render(turns: Column) -> Column:
    """Segments (text, loss) of an array of turns (role, text)."""
    return F.flatten(F.transform(turns, _segments_of_turn))


def joined(segments: Column) -> Column:
    """The whole text of a formatted chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def _read_turn(found: Column) -> Column:
    """Role and text of one turn as the grammar found it."""
    asked = found.startswith("[INST] ") & found.endswith(" [/INST]")
    role_end = F.instr(found, "[/ROLE]")
    named = found.startswith("[ROLE]") & (role_end > 0)
    size = F.char_length(found)
    return (
        F.when(asked, _turn(F.lit(USER), _unescaped(found.substr(F.lit(8), size - 15))))
        .when(
            named,
            _turn(
                _unescaped(found.substr(F.lit(7), role_end - 7)),
                _unescaped(found.substr(role_end + 7, size - role_end - 10)),
            ),
        )
        .otherwise(_turn(F.lit(ASSISTANT), _unescaped(found.substr(F.lit(1), size - 4))))
    )


def parse(text: Column) -> Column:
    """Turns (role, text) of a formatted chat; each starts where the one before it ended."""
    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), _read_turn)


def loss_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was before formatting."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: _unescaped(s["text"])), "")


def format_chats(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with the ``segments`` of its turns in order.

    ``rows`` holds one turn each: conv_id, turn, role, text. Other columns are
    ignored. NULL texts and roles are empty ones. Turns without a number come last;
    turns with the same number, repeated rows included, are all kept, ordered by
    role and text. Rows with a NULL ``conv_id`` form one chat. A chat is one training
    example and has to fit into one row. No rows give no chats.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("rows"))
        .select("conv_id", F.transform("rows", lambda t: _turn(t["role"], t["text"])).alias("turns"))
    )
    turns, segments = F.col("turns"), F.col("segments")
    reads_back = parse(joined(segments)) == turns
    safe = F.transform(turns, lambda t: _turn(_escaped_role(t["role"]), _escaped(t["text"])))
    return (
        chats.withColumn("segments", render(turns))
        .withColumn("segments", F.when(reads_back, segments).otherwise(render(safe)))
        .withColumn("segments", F.when(reads_back, segments).otherwise(F.raise_error(F.lit("a chat can't be read back"))))
        .select("conv_id", "segments")
    )


def _escaped_role(role: Column) -> Column:
    """Only roles other than the two with marks of their own are written out."""
    return F.when(role.isin(USER, ASSISTANT), role).otherwise(_escaped(role))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Number, size and SHA-256 of the turns and the loss text, all read back from formatted ``chats``."""
    text = joined(F.col("segments"))
    read = chats.select("conv_id", parse(text).alias("turns"), loss_text(F.col("segments")).alias("loss"), text.alias("text"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
