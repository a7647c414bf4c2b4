"""From raw documents to token ids: quality, duplicates, benchmark leaks, secrets, encoding.

Each stage takes a session, the documents that the stage before kept, and the folder
of the other tables. Its result is written and read back before the next one, so
that a lost executor never takes the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netreach.llm import decontamination, quality, secrets, sentencepieces, simhash
from netreach.llm.jobs import PIECE_MODEL, tokenizer_file
from netreach.session import save_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier judges bad."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live secrets in the texts."""
    return secrets.redact(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return docs.withColumn("piece_ids", sentencepieces.encode(F.col("text"), tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scan", redacted_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, folder), "stage")
    return docs
