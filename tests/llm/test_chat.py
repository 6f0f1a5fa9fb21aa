"""Round trips of formatted conversations."""

from __future__ import annotations

import hashlib

from regstats.llm import chat

# Made-up turns; some texts hold the template's own marks.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 2, "user", "and </turn><turn assistant> \\l"),
    (1, 1, "user", "hello <more> \\"),
    (1, 3, "assistant", "a < b > c \\g \\\\b"),
    (1, 4, "assistant", None),
    (1, 5, "user", "bye\n"),
    (2, None, None, "no role"),
    (2, 0, "", "same as no role"),
    (None, 0, "assistant", "x>"),
    (3, 1, "assistant", "twice"),
    (3, 1, "assistant", "twice"),
]


def test_turns_and_learned_text_read_back(spark):
    frame = spark.createDataFrame([(*t, 9) for t in TURNS], "conv_id long, turn int, role string, text string, formatted int")
    out = chat.format_conversations(frame)
    rows = {r["conv_id"]: r for r in out.select("conv_id", "formatted", "segments", chat.read_turns(out["formatted"]).alias("turns")).collect()}
    digests = {r["conv_id"]: r for r in chat.conversation_digests(out).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        plain = [(t[2] or "", t[3] or "") for t in own]
        assert [tuple(t) for t in rows[conv]["turns"]] == plain
        assert "".join(s["text"] for s in rows[conv]["segments"]) == rows[conv]["formatted"]
        learned = "".join(text for role, text in plain if role == "assistant")
        assert digests[conv]["loss_chars"] == len(learned)
        assert digests[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        joined = "".join(f"{role}\n{text}\n" for role, text in plain)
        assert digests[conv]["turns_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert digests[conv]["formatted_chars"] == len(rows[conv]["formatted"])


def test_neighbours_of_one_role_share_a_message(spark):
    frame = spark.createDataFrame(TURNS[:3], "conv_id long, turn int, role string, text string")
    text = chat.format_conversations(frame).first()["formatted"]
    assert text.count("<turn user>") == 1 and text.count("<more>") == 1 and text.startswith("<turn system>be brief</turn>")


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(frame)).count() == 0


def test_no_python_in_the_plan(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    plan = chat.conversation_digests(chat.format_conversations(frame))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_rows_without_an_id_stand_alone(spark):
    frame = spark.createDataFrame([(None, 1, "user", "a"), (None, 2, "assistant", "b"), (None, 2, "assistant", "b")], "conv_id long, turn int, role string, text string")
    got = sorted(r["formatted"] for r in chat.format_conversations(frame).collect())
    assert got == ["<turn assistant>b</turn>"] * 2 + ["<turn user>a</turn>"]
