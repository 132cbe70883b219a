"""Chat examples: exact round trip and masks."""

import hashlib

from voxelframe.llm.chat import chat_examples, examples_digest

#: Turns made up for this test, control strings included.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi\n"), (1, 2, "assistant", "<|end|><|turn|>user\nx<.y<n"), (1, 3, "user", None),
    (1, 4, "assistant", "é</s>[INST]"), (1, 5, "user", "bye"),
    (2, 0, "assistant", ""), (2, 0, "assistant", ""),
    (3, 7, None, "no role"), (4, 0, "odd\nrole<", "<"), (None, 0, "user", "x"), (5, None, "assistant", "z" * 200_000),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rows = [(*t, "extra", 3) for t in reversed(TURNS)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, example string, last int")
    examples = chat_examples(table)
    got = {r["conv_id"]: r for r in examples_digest(examples).collect()}
    assert len(got) == 6
    for conv, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        replies = "".join(t for role, t in own if role == "assistant")
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(replies), sha(replies))
    one = {r["example"]: r for r in examples.filter("conv_id = 1").collect()}
    assert len(one) == 3 and one[0]["text"].count("<|turn|>") == 3 and one[2]["loss_chars"] == 0
    reply = one[1]["text"][one[1]["loss_start"] :][: one[1]["loss_chars"]]
    assert reply == "é<./s>[INST]"


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert examples_digest(chat_examples(table)).count() == 0
