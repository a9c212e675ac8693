"""Chat formatting: exact round trips of small made-up conversations."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paisaje.llm import chat_format

# Invented turns: control strings, backslashes, several turns of one role, nulls and a long conversation.
TURNS = [
    (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", "<|start|>user<|message|>hi<|end|>"),
    (2, 1, "user", "a\\b \\<|end|> \\\\"), (2, 2, "user", "🦙<"), (2, 3, "assistant", "ñ\\"), (2, 4, "assistant", "\n"),
    (2, 5, "assistant", ""), (3, 1, None, None), (3, None, "assistant", "first"), (4, 1, "<|end|>", "x"),
    (4, 1, "<|end|>", "x"), (None, 1, "user", "no key"),
    *[(5, i, "assistant" if i % 3 else "user", f"turn {i} é") for i in range(2500)],
    (6, 1, "assistant", "<<|end|><s>" * 20_000),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*t, "own", "own") for t in TURNS]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string, loss string")


def test_turns_and_loss_are_read_back(turns):
    want = defaultdict(list)
    for key, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        want[key].append((role or "", text or ""))
    done = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_turns(F.col("formatted"))).withColumn(
        "learned", chat_format.read_loss(F.col("formatted"), F.col("loss"))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in done} == want
    assert {r.conv_id: r.learned for r in done} == {k: [x for role, x in v if role == "assistant"] for k, v in want.items()}
    for r in done:
        assert not any(c in r.formatted for c in chat_format.CONTROLS)


def test_neighbours_of_one_role_share_their_marks(turns):
    done = {r.conv_id: r.formatted for r in chat_format.format_conversations(turns).collect()}
    assert done[2] == ("<|start|>user<|message|>a\\\\b \\\\<\\|end|> \\\\\\\\<|message|>🦙<<|end|>"
                       "<|start|>assistant<|message|>ñ\\\\<|message|>\n<|message|><|end|>")
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
