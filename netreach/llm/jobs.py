"""The corpus operators applied to whole tables.

Each job takes a session and the folder of the tables, and returns one row for each
document, page, conversation or pair as its docstring says. Token jobs read the
tokenizer files in the folder that the environment variable TOKENIZER_DIR names, on
each executor under the same path.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netreach.llm import (conversations, decontamination, lexical, main_text, negatives, quality, secrets, sentencepieces,
                          simhash, token_counts, token_files, warc, winnowing)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with how widely the corpus shares each.

    n_assign, n_access and n_hex count the spans found by pattern, and base_sha256
    is the hash of their list. spans lists these and the live secrets found by
    their use in the corpus; secrets has the details of each.
    """
    found = secrets.scan(_table(spark, folder, "documents"))
    listed = secrets.listed
    base = F.filter("secrets", lambda s: s["kind"] != "bare")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        "secrets")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell an edited document from another one.

    In the edited text the last third is replaced by the start of the next document,
    by descending id. near_edited and near_next compare the document's fingerprint
    to those of the edited text and of that next document. kept lists the position of each
    hash that was kept, by which a shared passage can be found in the text.
    """
    rows = winnowing.with_next(_table(spark, folder, "documents"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    # Each step is used several times by the next; without a generator between them
    # they would be merged into one and the fingerprint worked out again each time.
    step = rows.withColumn("n_chars", n.cast("long")).withColumn("edited", F.explode(F.array(edited)))
    step = step.withColumn("edited_prints", F.explode(F.array(winnowing.hashes(winnowing.fingerprint(F.col("edited"))))))
    own, following = winnowing.hashes(F.col("prints")), winnowing.hashes(F.col("next_prints"))
    return step.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.as_text(own).alias("fingerprint"),
        winnowing.as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        winnowing.likeness(own, F.col("edited_prints")).alias("near_edited"),
        winnowing.likeness(own, following).alias("near_next"), F.col("prints").alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the least id of its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and check them as they are read back.

    Each document's place in the whole sequence, its length with the end id, and a
    checksum of its ids as 32-bit numbers.
    """
    files = token_files.write_tokens(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID)
    return token_files.read_tokens(files, lambda ids: {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())},
                                   "ids_crc32 long")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that a document holds, with its place and similarity."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that no longer one starts with, formatted as training texts."""
    return conversations.chat_texts(_table(spark, folder, "conversations"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its exact text."""
    model = tokenizer_file(PIECE_MODEL)
    text = F.coalesce("text", F.lit(""))
    coded = _table(spark, folder, "documents").select("doc_id", text.alias("text"),
                                                      sentencepieces.encode(text, model).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                        (sentencepieces.decode(F.col("ids"), model) == F.col("text")).alias("is_exact"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context of a model."""
    return (_table(spark, folder, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_counts.token_count(F.col("text"), tokenizer_file(WORD_TOKENIZER)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, equal ones stored once, and list the records read back."""
    pages = _table(spark, folder, "pages")
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(warc.write_pages(pages)).select(
        F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is good, by its text and its site's other documents."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, _table(spark, folder, "labels"))
    return quality.judge(docs, model).drop("key").withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and the like."""
    return (_table(spark, folder, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the terms of each benchmark item."""
    found = lexical.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for the positives of every hundredth embedding.

    Components count in 256ths. Every seventh label is moved on by one, which gives
    the search wrongly labelled rows to cope with.
    """
    x_of = lambda x: x.cast("double")
    whole = F.transform("embedding", lambda x: F.when(F.abs(x_of(x)) < float("inf"), F.floor(256 * x_of(x))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select("vec_id", whole.alias("vector"), label.alias("label"))
    found = negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0, id="vec_id")
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("negative").alias("negative_id"), "positive_score", "negative_score")
