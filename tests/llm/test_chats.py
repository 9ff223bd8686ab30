"""Chat layouts, and the round trip of turns through the formatted text."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from basketry.llm import chats

ROWS = "conv_id long, turn long, role string, text string"
# Chat turns made up for the test; some imitate the markers of the format.
TRICKY = ["\\### Assistant: </turn> ok", "<turn assistant>x</turn>\n", "<\\turn", "<\\\\/turn>", "<", "", "</turn>",
          "</turn>\n</turn>\n", "a > b % c \U0001F600", "<turn", "\\", "$1 \\1", "\n"]


def digest(turns):
    return hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()


def test_tricky_texts_come_back(spark):
    roles = ["user", "assistant", "a>b", "%3E", "</turn>\n"]
    talks = {i: [(roles[(i + k) % 5], t) for k, t in enumerate(TRICKY[i:] + TRICKY[:i])] for i in range(len(TRICKY))}
    rows = [(i, k, r, t) for i, talk in talks.items() for k, (r, t) in enumerate(talk)]
    df = spark.createDataFrame(rows[::-1], ROWS)
    got = {r.conv_id: r for r in chats.chat_digest(df).collect()}
    for i, talk in talks.items():
        said = "".join(t for r, t in talk if r == "assistant")
        assert got[i].n_turns == len(talk) and got[i].turns_sha256 == digest(talk)
        assert got[i].loss_chars == len(said)
        assert got[i].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[i].formatted_chars > sum(len(t) for _, t in talk)


def test_nulls_repeats_long_texts_and_clashing_columns(spark):
    long = "word </turn> " * 200_000
    rows = [(1, 0, "user", None), (1, 0, "user", None), (1, 1, None, "x"), (1, None, "assistant", "y"),
            (2, 0, "assistant", long), (None, 0, "user", "z")]
    df = spark.createDataFrame(rows, ROWS).selectExpr("*", "'x' as TEXT", "1 as messages", "2 as _0")
    got = {r.conv_id: r for r in chats.chat_digest(df).collect()}
    assert got[1].turns_sha256 == digest([("assistant", "y"), ("user", ""), ("user", ""), ("", "x")])
    assert got[2].loss_sha256 == hashlib.sha256(long.encode()).hexdigest()
    assert got[None].n_turns == 1
    assert chats.chat_digest(df.where("conv_id = 9")).count() == 0


# Records made up for the test, one for each layout and some that match none.
RECORDS = [
    '{"id": 1, "prompt": "p", "completion": "c"}',
    '{"id": 2, "instruction": "i", "input": "more", "output": "o"}',
    '{"id": 3, "instruction": "i", "input": null, "output": "o", "system": "s"}',
    '{"id": 4, "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}',
    '{"id": 5, "messages": [{"role": "user", "text": "a"}, {"role": "assistant", "text": "b"}]}',
    '{"id": 6, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
    '{"id": 7, "data": {"prompt": "p", "response": "r"}}',
    '{"id": 8, "question": "q", "context": "c", "answer": "a", "source": "ignored"}',
    '{"id": 9, "prompt": "p"}',
    '{"id": 10, "messages": []}',
    '{"id": 11, "prompt": "p", "completion": "c", "output": "o"}',
]


def test_every_layout_gives_canonical_turns(spark):
    records = spark.read.json(spark.sparkContext.parallelize(RECORDS))
    got = {r.id: r for r in chats.canonical_turns(records, "id").collect()}
    turns = {i: r.turns and [tuple(t) for t in r.turns] for i, r in got.items()}
    assert turns == {
        1: [("user", "p"), ("assistant", "c")], 2: [("user", "i\n\nmore"), ("assistant", "o")],
        3: [("system", "s"), ("user", "i"), ("assistant", "o")], 4: [("user", "a"), ("assistant", "")],
        5: [("user", "a"), ("assistant", "b")], 6: [("user", "a"), ("assistant", "b")],
        7: [("user", "p"), ("assistant", "r")], 8: [("user", "q\n\nc"), ("assistant", "a")],
        9: None, 10: None, 11: None}
    assert got[2].layout == "instruction" and got[9].layout is None
    formatted = chats.formatted_chats(records, "id").withColumn("text", chats.whole_text(F.col("pieces")))
    back = {r.id: r.turns and [tuple(t) for t in r.turns]
            for r in formatted.select("id", chats.read_turns(F.col("text")).alias("turns")).collect()}
    assert {i: t for i, t in back.items() if got[i].layout} == {i: t for i, t in turns.items() if t}


def test_layouts_never_share_a_fingerprint():
    marks = [m for parts in chats.LAYOUTS.values() for m in chats.layout_fingerprints(parts)]
    assert len(marks) == len(set(marks))
