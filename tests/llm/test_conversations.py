"""Collapsing logged snapshots of conversations. All conversations here are made up."""

from __future__ import annotations

from tillroll.llm.conversations import chat_texts

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def test_only_maximal_conversations_stay(spark):
    said = ["hi", "hello", "how?", "so"]
    logs = {7: said[:1], 3: said[:2], 9: said, 8: said, 4: ["hi", "bye"], 5: ["hello", "hi"], 6: [None], 10: ["<|im_end|>x"]}
    rows = [(c, 10 * i, "user" if i % 2 == 0 else "assistant", t, "x") for c, texts in logs.items() for i, t in enumerate(texts)]
    rows += [(11, None, None, "hi", None), (11, 1, "assistant", "hello", None), (None, 0, "user", "lost", None)]
    rows += [(12, 0, "<|im_end|>system", "be brief", None)]
    found = {r.conv_id: r for r in chat_texts(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    assert set(found) == {8, 4, 5, 6, 10, 12}
    assert (found[8].n_logged, found[8].n_turns) == (2, 4)
    assert found[4].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>"
    assert found[6].text == "<|im_start|>user\n<|im_end|>"
    assert found[10].text == "<|im_start|>user\n<im_end>x<|im_end|>"
    assert found[12].text == "<|im_start|><im_end>system\nbe brief<|im_end|>"


def test_snapshots_equal_a_plain_search(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet")
    logs: dict[int, tuple] = {}
    for row in table.orderBy("conv_id", "turn").collect():
        logs[row.conv_id] = (*logs.get(row.conv_id, ()), (row.role, row.text))
    first = {}
    for conv_id in sorted(logs):
        first.setdefault(logs[conv_id], conv_id)
    beginnings = {log[:i] for log in logs.values() for i in range(1, len(log))}
    assert {r.conv_id for r in chat_texts(table).collect()} == {c for log, c in first.items() if log not in beginnings}


def test_no_conversations(spark):
    assert chat_texts(spark.createDataFrame([], SCHEMA)).count() == 0
