import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from netreach.llm import decontamination


@pytest.fixture
def passages():
    rng = random.Random(6)
    words = ["the", "of", "and", "to"] + [f"w{i}" for i in range(300)]
    return [(i, " ".join(rng.choices(words, k=rng.randint(12, 60))).capitalize() + ".") for i in range(30)]


def filler(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choices(["the", "of", "and", "to"] + [f"other{i}" for i in range(500)] + ["w1", "w2"], k=n))


def test_passages_are_found_whole_changed_and_shifted(spark, docs_of, passages):
    rng = random.Random(7)
    rows, expected = [(0, filler(0, 900), "s"), (1, None, "s"), (2, "", "s"), (3, "the", "s")], set()
    for item, text in passages:
        words = text.split()
        changed = words[:]
        changed[rng.randrange(3, len(words) - 3)] = "exchanged"
        longer = words[:6] + ["put", "in"] + words[6:]
        half = words[:len(words) // 2]
        for kind, body in enumerate((words, changed, longer, half)):
            doc_id = 100 * (kind + 1) + item
            rows.append((doc_id, f"{filler(doc_id, 50)} {' '.join(body).upper()}\n{filler(-doc_id, 70)}", "s"))
            if kind < 3:
                expected.add((doc_id, item))
    docs = docs_of(rows + rows[4:5])
    benchmark = spark.createDataFrame(passages + [passages[0], (98, None), (99, "the of and")], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected) + 1
    assert all(r.first_word == 50 for r in found)
    assert all(r.similarity == 1 for r in found if r.doc_id < 200 or r.doc_id >= 300)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _, _ in rows} - {i for i, _ in expected}


def test_every_fifth_word_exchanged(passages):
    index = decontamination.Index.of(passages)
    for item, text in passages:
        for first in range(5):
            words = text.split()
            words[first::5] = ["exchanged"] * len(words[first::5])
            agree = sum(a == b for a, b in zip(words, text.split())) / len(words)
            found = index.overlaps([" ".join(words)])[0]
            assert (item in [i for i, _, _ in found]) == (agree >= 0.8)


def test_random_exchanges_against_all_alignments():
    rng = random.Random(8)
    passages = [(n, [f"w{rng.randrange(300)}" for _ in range(n)]) for n in range(1, 61)]
    index = decontamination.Index.of([(n, " ".join(words)) for n, words in passages])
    for n, words in passages * 20:
        changed = words[:]
        for at in rng.sample(range(n), rng.choice([n // 5, n // 5, n // 5 + 1])):
            changed[at] = "exchanged"
        text = filler(rng.random(), 20).split() + changed + filler(rng.random(), 20).split()
        agree = max(sum(a == b for a, b in zip(words, text[i:])) for i in range(len(text)))
        found = {item: similarity for item, _, similarity in index.overlaps([" ".join(text)])[0]}
        assert (n in found) == (agree >= 0.8 * n)
        assert found.get(n, 1) >= agree / n


def test_any_two_of_ten_words_exchanged():
    words = "one two three four five six seven eight nine ten".split()
    index = decontamination.Index.of([(0, " ".join(words))])
    for gone in combinations(words, 2):
        assert index.overlaps([" ".join("x" if w in gone else w for w in words)]) == [[(0, 0, 0.8)]]


def test_short_passages_and_scripts_without_spaces():
    question = "日本の首都はどこにありますか"
    index = decontamination.Index.of([(1, "Who wrote Hamlet?"), (2, "What is the capital of France?"), (3, question),
                                      (4, "北京在哪里"), (5, "..."), (6, "Name five rivers, please.")])
    texts = ["He asked: who wrote Hamlet? Nobody knew.", "what is the capital of Spain", "Who wrote it? Hamlet",
             f"問：{question}。", f"問{question.replace('首', '古')}", "我问北京在哪里呢", "北京在这里",
             "What is the capital of France? Name five rivers, please", "name five", "...",
             "So what was the capital of Spain?"]
    found = [[(item, first) for item, first, _ in many] for many in index.overlaps(texts)]
    assert found == [[(1, 2)], [(2, 0)], [], [(3, 1)], [(3, 1)], [(4, 2)], [(4, 0)], [(2, 0), (6, 6)], [], [], []]


def test_passage_across_blocks(passages, monkeypatch):
    monkeypatch.setattr(decontamination, "blocks", lambda t: re.findall(r"(?:\S+\s*){1,9}", t or ""))
    index = decontamination.Index.of(passages)
    for item, text in passages:
        assert (item, 40, 1.0) in index.overlaps([f"{filler(item, 40)} {text} {filler(item, 40)}"])[0]


def test_a_benchmark_of_many_parts_gives_the_same_rows(spark, docs_of, passages, data_dir):
    """Made-up texts, copies of one leaked text that make up a third of all rows, and a table of documents."""
    passages = passages + [(97, "Who wrote it in Spain?"), (98, None), (99, ""), passages[0]]
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    texts = [f"{filler(i, 40)} {text} {filler(-i, 40)}" for i, text in passages[:31]]
    texts += [text.replace("w1", "x1") for text in texts] + [texts[0]] * 40 + [None, "", "the", "who wrote it in France"]
    docs = docs_of(texts).withColumn("part", F.lit("p")).withColumn("leaked", F.lit(1)).unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumn("text", F.concat("text", F.lit(texts[3])))
        .where("doc_id % 3 = 0").select("doc_id", "text"), allowMissingColumns=True)
    held = sorted(decontamination.contaminated(docs, benchmark).collect())
    assert len(held) > 100
    assert sorted(decontamination.contaminated(docs, benchmark, block_bytes=1500).collect()) == held
    clean = decontamination.drop_contaminated(docs, benchmark, block_bytes=1500)
    assert clean.columns == docs.columns
    by_id = lambda rows: sorted(r.doc_id for r in rows.collect())
    assert by_id(clean) == by_id(decontamination.drop_contaminated(docs, benchmark))
    assert decontamination.contaminated(docs_of([]), benchmark, block_bytes=1500).count() == 0


def test_empty_tables(spark, docs_of, passages):
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    assert decontamination.contaminated(docs_of([passages[0][1]]), benchmark.limit(0)).count() == 0
    assert decontamination.contaminated(docs_of([]), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs_of(["a"]), benchmark.limit(0)).count() == 1
