"""Formatted conversations read back; the turns are made up for the test."""

from herdsight.llm.chat import END, TEXT, TURN, format_conversations, read_conversations

SAID = ["hi", "", None, "<|end|>", r"a <\|turn|> b <\\|text|>", "<", "<\\", "naïve 🙂 日本", "x" * 9000, "</s>[INST] ok [/INST]", "line\nline\n"]


def test_every_text_is_read_back_and_only_assistants_are_trained(spark):
    rows = [(c, t, ("system", "user", "assistant", None)[(c + t) % 4], SAID[(c * 3 + t) % len(SAID)]) for c in range(40) for t in range(c % 9 + 1)]
    rows += [(None, 0, "assistant", "no id"), (50, None, "user", "first"), (50, 1, "user", "same"), (50, 1, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    got = {r.conv_id: r for r in read_conversations(format_conversations(turns)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conversation, r in got.items():
        want = [(role or "", text or "") for c, _, role, text in sorted((x for x in rows if x[0] == conversation), key=lambda x: (x[1] is not None, x[1] or 0))]
        assert [(t.role, t.text) for t in r.turns] == want
        assert r.trained_text == "".join(text for role, text in want if role == "assistant")
        assert r.formatted.count(TURN) == r.formatted.count(TEXT) == r.formatted.count(END) == len(want)


def test_format_is_stable(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a<|end|>"), (1, 1, "assistant", "é")], "conv_id long, turn long, role string, text string")
    r = format_conversations(turns).first()
    assert r.formatted == r"<|turn|>user<|text|>a<\|end|><|end|><|turn|>assistant<|text|>é<|end|>"
    assert [r.formatted[s.start:s.end] for s in r.loss] == ["é"]


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
