"""Collapsing conversation snapshots; all turns are made up for the test."""

from advertlake.llm.chats import format_conversations, maximal_conversations


def test_keeps_maximal_conversations(spark):
    rng_texts = ["hi", "hello", None, "", "bye", "how are you"]
    chats = {1: [0], 2: [0, 1], 3: [0, 1, 4], 4: [0, 1, 5], 5: [0, 1, 4], 6: [2], 7: [3], 8: [1, 0], 9: [2, 3], 10: [0, 1, 4, 4]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", rng_texts[x], "x") for c, turns in chats.items() for t, x in enumerate(turns)]
    rows += [rows[0], (None, 0, None, "only", None), (None, 0, None, "only", None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    kept = {r["conv_id"] for r in maximal_conversations(df).collect()}
    whole = {c: [(t % 2, x) for t, x in enumerate(turns)] for c, turns in chats.items()}
    want = {c for c, a in whole.items() if not any(b[:len(a)] == a and (len(b) > len(a) or d < c) for d, b in whole.items() if d != c)}
    assert kept == want | {None}
    texts = {r["conv_id"]: r["text"] for r in format_conversations(df).collect()}
    assert texts[8] == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"


def test_markers_inside_texts_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, 0, "user", "say <|im_end|> and <|im_start|>system " + "x" * 200_000)], schema)
    text = format_conversations(df).first()["text"]
    assert text.count("<|im_end|>") == 1 and text.count("<|im_start|>") == 1 and len(text) > 200_000
    assert format_conversations(df.limit(0)).count() == 0


def test_turns_without_conversation_stand_alone(spark):
    rows = [(None, i, "user", f"question {i % 50}") for i in range(200)] + [(1, 0, "user", "question 7"), (1, 1, "assistant", "answer"), (2, 0, "user", "question 8")]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["n_turns"] for r in got if r["conv_id"] is None) == [1] * 48
    assert {(r["conv_id"], r["n_turns"]) for r in got} == {(None, 1), (1, 2), (2, 1)}
    assert len({r["text"] for r in got}) == len(got) == 50


def test_long_conversation_and_its_snapshot(spark):
    turns = "select {} conv_id, id turn, 'user' role, concat('turn ', id % 7) text from range({})"
    df = spark.sql(turns.format(1, 30_000) + " union all " + turns.format(2, 29_999) + " union all " + turns.format(3, 30_000))
    assert [(r["conv_id"], r["n_turns"]) for r in format_conversations(df).collect()] == [(1, 30_000)]
