"""Collapse logged snapshots of growing conversations, then format what remains.

Chat logs often hold a conversation once after each turn. All but the longest
snapshot are prefixes of another conversation and would teach the same text again.
Every prefix of a conversation gets a hash that extends the hash of the prefix
before; a conversation whose whole hash is a proper prefix elsewhere is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _turns(turns: DataFrame) -> DataFrame:
    """Named turns without nulls; those of no conversation are left out."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).where(F.col("conv_id").isNotNull())


def prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn: conv_id, length and hash of the conversation up to there, and is_whole.

    Turns are ordered by number, nulls first, then role and a hash of the text. A
    repeated turn counts once. The hash has 128 bits in two longs, high and low:
    the exclusive or over all turns so far of a hash of position, role and text.
    Only hashes are shuffled, not texts.
    """
    hashed = _turns(turns).select("conv_id", "turn", "role", F.xxhash64("text").alias("text_high"),
                                  F.xxhash64(F.lit(1), "text").alias("text_low"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_high", "text_low")
    content = F.struct(F.coalesce("turn", F.lit(-1)), "role", "text_high", "text_low")
    last = F.lag(content).over(order)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hashed.withColumn("again", F.coalesce(last == content, F.lit(False))).where(~F.col("again"))
            .withColumn("length", F.row_number().over(order))
            .select("conv_id", "length",
                    F.bit_xor(F.xxhash64("length", "role", "text_high")).over(so_far).alias("high"),
                    F.bit_xor(F.xxhash64("length", "role", "text_low")).over(so_far).alias("low"),
                    F.lead("length").over(order).isNull().alias("is_whole")))


def maximal(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, copies) of the conversations that no longer one starts with.

    Of equal conversations the one with the least id stays; copies counts them all.
    They are counted before the join, so that many copies meet as one row.
    """
    found = prefixes(turns)
    whole = found.where("is_whole").groupBy("high", "low", "length").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    begun = found.where(~F.col("is_whole")).select("high", "low", "length").distinct()
    return whole.join(begun, ["high", "low", "length"], "left_anti").select(
        "conv_id", F.col("length").alias("turns"), "copies")


def rendered(role: Column, text: Column, template: str = TEMPLATE) -> Column:
    """One turn by a template that names {role} before {text}."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    return F.concat(F.lit(before), role, F.lit(between), text, F.lit(after))


def chat_texts(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """The maximal conversations as training texts: conv_id, turns, copies and text.

    ``turns`` has conv_id, turn, role and text. Null roles and texts count as empty
    ones. Turns without a conversation belong to none and are left out. An empty
    table gives an empty result.
    """
    kept = maximal(turns)
    texts = _turns(turns).select(
        "conv_id", F.struct("turn", "role", F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low"),
                            "text").alias("said"))
    return (texts.join(kept, "conv_id").groupBy("conv_id", "turns", "copies")
            .agg(F.array_sort(F.collect_set("said")).alias("said"))
            .select("conv_id", "turns", "copies", F.array_join(
                F.transform("said", lambda s: rendered(s["role"], s["text"], template)), "").alias("text")))
