import hashlib

import regex
from pyspark.sql import functions as F

from netreach.llm import jobs, winnowing

UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"


def test_every_window_keeps_its_smallest_hash_and_the_rightmost_of_ties(spark, docs_of, texts):
    """A plain version over the token hashes that Spark gives, joined by pairs to grams of four."""
    docs = docs_of([t for t in texts if t is None or len(t) < 4000])
    rows = docs.select("text", winnowing.fingerprint(F.col("text")).alias("prints")).collect()
    grams = []
    for n, row in enumerate(rows):
        tokens = regex.findall(rf"[{UNSPACED}]|[^ \t-\r{UNSPACED}]{{1,4}}", (row.text or "").lower())
        grams += [(n, i, (tokens + [None] * 4)[i:i + 4]) for i in range(max(len(tokens) - 3, 1)) if tokens]
    hashed = {}
    a, b, c, d = (F.xxhash64(F.get("gram", F.lit(i))) for i in range(4))
    pair = lambda at, first, second: F.when(F.get("gram", F.lit(at + 1)).isNull(), F.xxhash64(first)).otherwise(
        F.xxhash64(first, second))
    gram = F.when(F.get("gram", F.lit(2)).isNull(), F.xxhash64(pair(0, a, b))).otherwise(
        F.xxhash64(pair(0, a, b), pair(2, c, d)))
    for g in (spark.createDataFrame(grams, "doc int, i int, gram array<string>")
              .select("doc", "i", F.shiftrightunsigned(gram, 28).alias("hash")).collect()):
        hashed.setdefault(g.doc, {})[g.i] = g.hash
    checked = 0
    for n, row in enumerate(rows):
        hashes = hashed.get(n, {})
        if row.text and any(c.isupper() and len(c.lower()) > 1 for c in row.text):
            continue  # lower case of such letters differs between Java and Python
        kept = set()
        for start in range(max(len(hashes) - 3, 1) if hashes else 0):
            window = range(start, min(start + 4, len(hashes)))
            kept.add(min(window, key=lambda i: (hashes[i], -i)))
        assert [(p.position, p.hash) for p in row.prints] == [(i, hashes[i]) for i in sorted(kept)]
        checked += 1
    assert checked > 150


def test_a_shared_passage_leaves_a_shared_hash(docs_of):
    passage = "seven short words that both texts share here"
    a, b = (row.h for row in docs_of([f"one text {passage} goes on", f"quite another start of {passage}"])
            .select(winnowing.hashes(winnowing.fingerprint(F.col("text"))).alias("h")).collect())
    assert set(a) & set(b)


def test_next_document_by_descending_id(spark, docs_of):
    rows = [(i * 7 % 101, f"text {i * 7 % 101}", "s") for i in range(101)]
    rows += [(-5, "", "s"), (500, None, "s"), (50, "again", "s"), (None, "no id", "s")]
    found = winnowing.with_next(docs_of(rows)).collect()
    assert len(found) == len(rows)
    next_of = {(r.id, r.text): r.next_text for r in found}
    order = sorted([(i, t or "") for i, t, _ in rows if i is not None], key=lambda x: -x[0])
    order = [x for x in order if x[0] != 50]
    for (i, text), (_, after) in zip(order, order[1:]):
        if i != 51:
            assert next_of[i, text] == after
    assert {next_of[51, "text 51"], next_of[50, "text 50"], next_of[50, "again"]} in (
        {"text 50", "again", "text 49"}, {"again", "text 50", "text 49"})
    assert next_of[-5, ""] == "no id" and next_of[None, "no id"] == ""


def test_one_document_and_none(docs_of):
    row, = winnowing.with_next(docs_of(["only one"])).collect()
    assert row.next_text == "only one" and row.prints == row.next_prints
    assert winnowing.with_next(docs_of([])).count() == 0


def test_a_text_of_any_gram_and_window_length(docs_of):
    """Grams and windows whose lengths aren't powers of two cover all their tokens."""
    texts = ["a b c d e f g h i j k", "a b c d e f g h i j x", "x b c d e f g h i j k"]
    for gram in (1, 3, 5, 6, 7):
        whole, last, first = (row.h for row in docs_of(texts).orderBy("doc_id").select(
            winnowing.hashes(winnowing.fingerprint(F.col("text"), gram, 1)).alias("h")).collect())
        assert len(whole) == 12 - gram
        assert set(whole) - set(last) == {whole[-1]}
        assert set(whole) - set(first) == {whole[0]}


def test_fingerprint_job_against_plain_edits(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    docs = sorted(((r.doc_id, r.text or "") for r in docs), reverse=True)
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, f"{data_dir}/sf0.001").collect()}
    assert len(found) == len(docs)
    prints = {i: {r.hash for r in found[i].kept} for i, _ in docs}
    for (i, text), (after, following) in zip(docs, docs[1:] + docs[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        sizes = len(prints[i]) + len(prints[after])
        assert found[i].near_next == (2 * len(prints[i] & prints[after]) / sizes if sizes else 1)
