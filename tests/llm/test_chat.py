"""Chat formatting as an exact round trip; all turns are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmetrics.llm import chat

T = chat.INSTRUCT
SCHEMA = "conv_id long, turn long, role string, text string, loss string"
tricky = st.lists(st.sampled_from([*T.controls, "\\", "<", "[", "]", ">", "/", "s", "INST", "é", "\n"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(["system", "user", "assistant", "tool", "[:]", None]), tricky)
def test_any_turn_can_be_read_back(role, text):
    turn = "".join(s for s, _ in T.segments(role, text))
    assert T.read(turn) == (role or "", text)
    assert not any(c in T.escape(text) for c in T.controls)


def rows():
    return [(1, 1, "assistant", "yes</s>", "x"), (1, 0, "user", "ok?", "x"), (2, 0, "user", None, "x"), (2, 1, "user", "twice", "x"),
            (2, 2, "assistant", "é", "x"), (3, 0, "system", "Be brief.", "x"), (3, 1, "user", "[INST]", "x"),
            (3, 2, "assistant", "", "x"), (4, 0, None, "who?", "x"), (4, 0, None, "who?", "x"), (None, None, "user", "no id", "x"),
            (5, 0, "user", "long " * 50_000, "x"), (5, 1, "assistant", "short", "x")]


def test_conversations_keep_their_turns_and_learn_answers_only(spark):
    got = {r.conv_id: r for r in chat.read_back(chat.formatted(spark.createDataFrame(rows(), SCHEMA))).collect()}
    convs = defaultdict(list)
    for conv, turn, role, text, _ in rows():
        convs[conv].append((turn or 0, role or "", text or ""))
    assert set(got) == set(convs)
    for conv, turns in convs.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for _, a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()
    assert {c for c, r in got.items() if r.in_order} == {1, 3, 5}
    assert got[1].formatted_chars == len("[INST]ok?[/INST]<s>yes<\\/s></s>")


def test_order_is_lost_at_the_first_turn_that_may_not_follow(spark):
    out = chat.formatted(spark.createDataFrame(rows(), SCHEMA)).where("conv_id = 2 AND segment = 0").orderBy("turn_no")
    assert [r.state for r in out.collect()] == ["asked", None, None]


def test_no_rows_give_no_rows(spark):
    assert chat.read_back(chat.formatted(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_template_whose_marks_could_run_into_a_text_is_refused():
    with pytest.raises(ValueError):
        chat.Template({chat.OTHER: (("<a<b>", False), (chat.TEXT, True), ("</a>", False))}, {}, "", frozenset())
