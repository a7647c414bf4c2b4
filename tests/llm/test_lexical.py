import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from netreach.llm.lexical import FILE_BLOCKS, index, search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def by_scoring_all(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in items:
        found = []
        for doc, c in counts:
            size = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        yield from ((item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found)[:k], 1))


def test_finds_what_scoring_every_document_finds(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "日本", "x1", "Z"]
    text = lambda n: " ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(draw.choice((1, 5, 40, 300)))) for i in range(9000)]
    docs += [(i, "the same, W1 w2!") for i in range(20_000, 20_300)]  # more equal scores than are returned
    docs += [(20_000, "the same, W1 w2!"), (None, "x1 x1 w149"), (None, None), (30_000, None), (30_001, " .,"), (30_002, text(50_000))]
    items = [(i, text(draw.choice((3, 30)))) for i in range(20)]
    items += [(100, " ".join(vocabulary)), (101, "The SAME"), (102, None), (103, ""), (104, "unknown"), (None, "x1"), (105, "é É")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                   spark.createDataFrame(items, "item_id long, text string"), k=7)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(by_scoring_all(docs, items, 7), key=key)


def test_many_items_joined_to_all_blocks(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 11} c") for i in range(500)]
    items = [(i, f"a{i % 7} b{i % 5}") for i in range(600)] + [(1, "a1 b1")]
    monkeypatch.setattr("netreach.llm.lexical.MOST_BROADCAST_TERMS", 0)
    found = search(spark.createDataFrame(docs, "doc_id long, text string"),
                   spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(by_scoring_all(docs, items[:-1], 3))


def test_few_blocks_of_the_index_share_a_file(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b"), "id").alias("text")).coalesce(1)
    blocks = index(docs)
    files = [r["count"] for r in blocks.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) > FILE_BLOCKS >= max(files)
    assert blocks.agg(F.sum(F.size("ids"))).first()[0] == 30_000


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6)], "item long, `my text` string, score int, part int")
    items = spark.createDataFrame([("x", "a", 1)], "item string, text string, doc int")
    found = search(docs, items, id="item", text="my text", item_id="item")
    assert [tuple(r)[:3] for r in found.collect()] == [("x", 1, 1)]
    assert search(docs.limit(0), items, id="item", text="my text", item_id="item").count() == 0
    assert search(docs, items.limit(0), id="item", text="my text", item_id="item").count() == 0
