"""Chats read back from their formatted text must equal those put in."""

import hashlib
import random

from pyspark.sql import functions as F

from cartwheel.llm.chat import chat_digests, format_chats, joined, parse

MARKS = ["[INST] ", " [/INST]", "</s>", "[ROLE]", "[/ROLE]", "[\\/INST]", "<\\\\/s>", "[", "<", "\\", "\n", " ", "é", "$1", "word"]
COLUMNS = "conv_id long, turn long, role string, text string, segments string"


def _made_up_rows():
    """Random chats, made up for the test, whose texts are mostly marks of the format."""
    pick = random.Random(7)
    roles = ["user", "assistant", "system", None, "", "tool[/ROLE]", "[INST] "]
    rows = []
    for conv in range(300):
        for turn in range(pick.randrange(1, 7)):
            text = "".join(pick.choices(MARKS, k=pick.randrange(0, 6)))
            rows.append((conv, turn, pick.choice(roles), pick.choice([text, text, text, None]), "clashing name"))
    return rows


def test_every_chat_reads_back(spark):
    rows = _made_up_rows()
    got = {r.conv_id: r for r in chat_digests(format_chats(spark.createDataFrame(rows, COLUMNS))).collect()}
    chats = {}
    for conv, _, role, text, _ in rows:
        chats.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_only_texts_with_marks_are_changed(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi </s>"), (1, 2, "assistant", "Yes?"),
        (2, 0, "user", "Say [/INST]"), (2, 1, "assistant", "a </s> [INST]"),
    ]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text = {r.conv_id: r.text for r in chats.select("conv_id", joined(F.col("segments")).alias("text")).collect()}
    assert text[1] == "[ROLE]system[/ROLE]Be brief.</s>[INST] Hi </s> [/INST]Yes?</s>"
    # The second chat reads back wrongly as it is, so its marks get backslashes.
    assert text[2] == "[INST] Say [/INST] [/INST]a <\\/s> [\\INST]</s>".replace("Say [/", "Say [\\/")


def test_order_repeats_long_texts_and_no_rows(spark):
    rows = [(1, None, "user", "last"), (1, 2, "assistant", "b"), (1, 2, "assistant", "b"), (1, 2, "assistant", "a"), (1, 0, "user", "x" * 300_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chat = format_chats(frame).select(parse(joined(F.col("segments"))).alias("turns")).first()
    assert [t.text for t in chat.turns] == ["x" * 300_000, "a", "b", "b", "last"]
    assert format_chats(frame.limit(0)).count() == 0


def test_formatting_needs_no_python(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    plan = chat_digests(format_chats(frame))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
