import hashlib

from hourwise.llm import chat_examples as ce
from hourwise.llm.queries import conversation_digests, table

#: Made-up turns: control strings, escaped ones, empty and null values, a repeated row.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> <\\\\/s> [\\INST] <<s>> <|im_end|><|im_sep|> 😀"),
    (2, 1, "assistant", "second"),
    (2, 0, "assistant", "first"),
    (2, 2, "user", "left over"),
    (3, 0, "user", None),
    (4, None, None, "no role"),
    (4, 1, "assistant", ""),
    (5, 1, "assistant", "same"),
    (5, 1, "assistant", "same"),
    (None, 0, "tool<|im_sep|>\nx", "y"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def literal(rows):
    convs = {}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for conv, turns in convs.items():
        turns.sort()
        loss = "".join(t for *_, role, t in turns if role == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for *_, r, t in turns)), len(loss), sha(loss))
    return out


def digests(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(df).collect()}


def test_turns_and_replies_survive_formatting(spark, sf001, odd):
    for df in (spark.createDataFrame(TURNS, SCHEMA), table(spark, sf001, "conversations"), table(spark, odd, "conversations")):
        rows = [tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()]
        assert digests(df) == literal(rows)


def test_texts_hold_no_control_string_once_escaped(spark):
    df = spark.createDataFrame(TURNS, SCHEMA)
    for r in df.select("text", ce.escape(df.text).alias("safe")).where("text is not null").collect():
        assert not any(c in r.safe for c in ce.CONTROL)


def test_each_assistant_turn_is_an_example_with_all_turns_before_it(spark):
    df = spark.createDataFrame(TURNS, SCHEMA)
    rows = {(r.conv_id, r.example): r for r in ce.example_texts(ce.format_conversations(df)).collect()}
    assert sorted(k for k in rows if k[0] == 2) == [(2, 0), (2, 1)]
    assert rows[2, 0].context == "<|im_start|>assistant<|im_sep|>" and rows[2, 0].reply == "first"
    assert rows[2, 1].context == "<|im_start|>assistant<|im_sep|>first<|im_end|><|im_start|>assistant<|im_sep|>"
    assert rows[2, 1].reply == "second" and rows[2, 1].closing == "<|im_end|>"
    assert not any(conv == 3 for conv, _ in rows)


def test_formatted_length_counts_the_context_of_every_example(spark):
    # Made-up turns: two replies, so the first two turns are written twice.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "bc"), (1, 2, "user", "d"), (1, 3, "assistant", "e"), (1, 4, "user", "f"), (2, 0, "user", "g")]
    turn = lambda role, text: f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>"
    first = turn("user", "a") + turn("assistant", "bc")
    second = first + turn("user", "d") + turn("assistant", "e")
    got = {r.conv_id: r.formatted_chars for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: len(first) + len(second), 2: 0}


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
