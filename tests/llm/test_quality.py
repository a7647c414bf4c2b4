import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from netreach.llm import quality


def test_held_out_documents_are_judged_right(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    model = quality.fit(docs, labels.where(fold == 0))
    held = quality.judge(docs, model).withColumnRenamed("id", "doc_id").join(labels.where(fold == 1), "doc_id")
    right = {r.quality: r.right for r in held.groupBy("quality").agg(
        F.avg((F.col("is_good") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.99 and right[0] > 0.95


def test_sparse_sections_are_drawn_to_their_site_and_sites_to_the_corpus(spark):
    rng = random.Random(8)
    rows = [(f"site{s}", f"part{p}", min(max(rng.gauss(0.1 + 0.8 * (s % 2), 0.05), 0.01), 0.99))
            for s in range(20) for p in range(3) for _ in range(30)] + [("new", "one", 0.02)]
    levels = {(r.site, r.section): r for r in quality.site_levels(
        spark.createDataFrame(rows, "site string, section string, p double")).collect()}
    row = levels["site1", "part0"]
    # Sites differ widely here, so few documents outweigh the corpus; sections of one site hardly differ.
    assert row.site_strength < 2 < 20 < row.section_strength
    assert row.prior == pytest.approx(np.mean([p for _, _, p in rows]))
    assert levels["new", "one"].n == 1


def test_odd_rows_and_columns(spark, docs_of):
    good, bad = "A fair text with some words in it. " * 5, "BAD!! $$$ | " * 30
    rows = [(i, good if i % 2 else bad, None if i % 3 else "s") for i in range(60)] + [(None, None, None), (61, "", "s"), (1, good, "s")]
    docs = docs_of(rows).withColumn("p", F.lit(1)).withColumn("site", F.lit(2)).withColumn("key", F.lit(3))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (70, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert quality.judge(docs, model).count() == len(rows)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count(good) == 31 and bad not in texts
    assert quality.judge(docs.limit(0), model).count() == 0
    none = quality.fit(docs, labels.limit(0))
    assert quality.judge(docs, none).count() == len(rows)


def test_pipeline_keeps_columns_and_encodes_what_is_left(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    done = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert done.columns == [*docs.columns, "piece_ids"]
    rows = done.collect()
    assert 100 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)
