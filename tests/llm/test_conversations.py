"""Chat turns in these tests are made up."""

from netreach.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def chat(conv_id, *texts):
    return [(conv_id, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(texts)]


def test_snapshots_collapse_into_the_longest(spark):
    rows = (chat(1, "hi") + chat(2, "hi", "hello") + chat(3, "hi", "hello", "bye") + chat(4, "hi", "other")
            + chat(6, "hi", "hello", "bye") + chat(5, "hi", "hello", "bye") + chat(7, "hello", "hi") + chat(8, None, "x")
            + chat(9, "", "x", "y") + chat(None, "lost", "turn"))
    rows += chat(3, "hi", "hello", "bye") + [(10, None, None, None)]
    found = conversations.chat_texts(spark.createDataFrame(rows, TURNS).repartition(4)).collect()
    assert {r.conv_id: (r.turns, r.copies) for r in found} == {3: (3, 3), 4: (2, 1), 7: (2, 1), 9: (3, 1), 10: (1, 1)}
    assert {r.conv_id: r.text for r in found}[3] == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n")


def test_kept_conversations_are_those_a_plain_search_keeps(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet")
    said = {}
    for r in turns.distinct().collect():
        said.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    whole = {conv: tuple(t[1:] for t in sorted(turns)) for conv, turns in said.items()}
    kept = {conv for conv, a in whole.items() if not any(
        b[:len(a)] == a and (len(b) > len(a) or other < conv) for other, b in whole.items() if other != conv)}
    assert {r.conv_id for r in conversations.maximal(turns).collect()} == kept


def test_empty_table(spark):
    assert conversations.chat_texts(spark.createDataFrame([], TURNS)).count() == 0
