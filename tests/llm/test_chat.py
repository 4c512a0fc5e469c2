"""Formatted conversations are read back as they were."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plantflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows):
    """Conversations with columns named like those that the operator uses itself."""
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ["row", "turns", "alone", "segments"]})
    return chat.format_chats(turns).select("conv_id", "segments", chat.training_text().alias("text"),
                                           chat.learned_text().alias("learned")) \
        .withColumn("turns", chat.read_turns(F.col("text"))).collect()


def test_layout(spark):
    # Made-up turns, two of them by one role.
    chats = formatted(spark, [(1, 2, "assistant", "b"), (1, 0, "user", "x"), (1, 1, "user", "</s>y")])
    assert chats[0].text == r"<|im_start|>user<|im_sep|>x<|im_sep|><\/s>y<|im_end|><|im_start|>assistant<|im_sep|>b<|im_end|>"
    assert [s.text for s in chats[0].segments if s.loss] == ["b"]


def test_any_conversation_can_be_read_back(spark):
    # Made-up turns full of control strings, whole, broken and escaped.
    pick = random.Random(1)
    pieces = [chat.START, chat.PART, chat.END, "</s>", "<s>", "[INST]", "[/INST]", "<", "[", "|", "\\", r"<\\|im_end|>", r"<\/s>",
              "im_end|>", "\n", "é", "𝛼", "", " ok "]
    roles = ["user", "assistant", "system", None, "", "tool\n<|im_sep|>"]
    rows = [(c, t, pick.choice(roles), "".join(pick.choices(pieces, k=pick.randint(0, 9))))
            for c in range(300) for t in range(pick.randint(1, 7))]
    rows += [(900, 0, "user", None), (901, None, "assistant", "late"), (901, 0, "assistant", "z"), (901, 0, "assistant", "a"),
             (902, 0, "assistant", "twice"), (902, 0, "assistant", "twice"), (903, 0, "assistant", "long</s> " * 200000)]
    rows += [(904, t, "user", str(t)) for t in range(3000)]
    wanted = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        wanted.setdefault(conv, []).append((role or "", text or ""))
    found = formatted(spark, pick.sample(rows, len(rows)))
    assert len(found) == len(wanted)
    for r in found:
        assert [tuple(t) for t in r.turns] == wanted[r.conv_id]
        assert r.learned == "".join(text for role, text in wanted[r.conv_id] if role == "assistant")
        frames = 1 + sum(a[0] != b[0] for a, b in zip(wanted[r.conv_id], wanted[r.conv_id][1:]))
        assert r.text.count(chat.START) == r.text.count(chat.END) == frames
        assert "</s>" not in r.text and "[INST]" not in r.text


def test_rows_without_conversation_and_no_rows(spark):
    found = formatted(spark, [(None, 0, "user", "a"), (None, 0, "user", "b")])
    assert sorted(r.text.count("user") for r in found) == [1, 1]
    assert formatted(spark, []) == []
