"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints of 64 bits that differ in three bits at most have a half in which
one bit differs at most. Each half is therefore indexed in 32 variants, with one
bit left out in each. Fingerprints that share a variant are compared, and every
pair within the distance shares one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netreach.llm.components import components
from netreach.llm.text import blocks, row_key
from netreach.session import save_table

SHINGLE = 3
MOST_BITS = 3
SEED = 42

# A variant with more fingerprints than this isn't compared pair by pair.
CROWD = 20_000
# Up to this many fingerprints of a variant are compared all at once.
FEW = 32


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as an unsigned number of 64 bits.

    Words are what stands between ASCII white space, A to Z lower-cased. A bit is
    set if more than half of the shingles' hashes have it, repeated shingles
    counted each time. A text of fewer words is one shingle, and one without words
    has fingerprint 0.
    """
    ones, n, words = np.zeros(64, np.int64), 0, []
    for block in blocks(text):
        words = words[max(len(words) - shingle + 1, 0):] + block.encode().lower().split()
        grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
        n += len(hashes)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))
    return of


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(variant, print) of each half with each of its bits left out.

    A variant's number holds the half it stands for, the bit left out and the other
    bits, so that different variants never share a number.
    """
    bits = np.arange(32, dtype=np.uint64)
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        for half in (0, 1):
            part = prints >> np.uint64(32) if half else prints & np.uint64(0xFFFFFFFF)
            left = part[:, None] & ~(np.uint64(1) << bits)
            variants = left | bits << np.uint64(32) | np.uint64(half << 37)
            yield pa.RecordBatch.from_arrays([pa.array(variants.ravel().view(np.int64)),
                                              pa.array(np.repeat(prints, 32).view(np.int64))], ["variant", "print"])


def _tied(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints as all pairs within ``bits`` would.

    Each fingerprint found is compared once with those not found yet, so a dense
    group of n gives n - 1 links and needs few comparisons.
    """
    rest = prints
    while len(rest):
        found, rest = [rest[0]], rest[1:]
        while found and len(rest):
            one = found.pop()
            near = np.bitwise_count(rest ^ one) <= bits
            if near.any():
                new, rest = rest[near], rest[~near]
                yield from zip(repeat(one), new)
                found.extend(new)


def _groups(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Variants and fingerprints of sorted batches, cut between variants.

    Only a variant with more than ``crowd`` fingerprints is cut; its parts are
    marked.
    """
    variants, prints, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), None
    for batch in batches:
        variants = np.concatenate([variants, batch["variant"].to_numpy()])
        prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
        if crowded is not None:
            end = np.searchsorted(variants, crowded, "right")
            yield variants[:end], prints[:end], True
            if end == len(variants):
                variants, prints = variants[end:], prints[end:]
                continue
            variants, prints, crowded = variants[end:], prints[end:], None
        last = np.searchsorted(variants, variants[-1])
        if last:
            yield variants[:last], prints[:last], False
            variants, prints = variants[last:], prints[last:]
        if len(variants) > crowd:
            crowded = variants[-1]
            yield variants, prints, True
            variants, prints = variants[:0], prints[:0]
    if len(variants):
        yield variants, prints, False


def _compare(bits: int, crowd: int):
    """Links (a, b) within sorted variants; a crowded variant's fingerprints come alone."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for variants, prints, crowded in _groups(batches, crowd):
            if crowded:
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.nulls(len(prints), pa.int64())],
                                                 ["a", "b"])
                continue
            starts = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]])
            sizes = np.diff(np.r_[starts, len(variants)])
            a, b = [], []
            for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
                pairs = np.array(list(_tied(prints[start:start + size], bits)), np.uint64).reshape(-1, 2)
                a.append(pairs[:, 0])
                b.append(pairs[:, 1])
            few = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
            variants, prints = variants[few], prints[few]
            for apart in range(1, FEW):
                near = ((variants[apart:] == variants[:-apart])
                        & (np.bitwise_count(prints[apart:] ^ prints[:-apart]) <= bits)) if apart < len(prints) else []
                if not np.any(variants[apart:] == variants[:-apart]):
                    break
                a.append(prints[apart:][near])
                b.append(prints[:-apart][near])
            links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1) if a else np.empty((2, 0), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(x.copy().view(np.int64)) for x in links], ["a", "b"])
    return of


def _cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys by which fingerprints of crowded variants are linked without comparing them.

    A key is a bit left out and a value of the other bits; a fingerprint has the
    keys of its own value and of those one higher bit away. Two that share a key
    differ in three bits at most, and two that differ in so many share one.
    """
    low, high = np.triu_indices(64)  # a pair of equal bits stands for no second change
    one = np.uint64(1)
    kept = ~(one << low.astype(np.uint64))
    changed = np.where(low == high, np.uint64(0), one << high.astype(np.uint64))
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        for start in range(0, len(prints), 100):
            part = prints[start:start + 100]
            rest = part[:, None] & kept ^ changed
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(low, len(part)).astype(np.int32)), pa.array(rest.ravel().view(np.int64)),
                 pa.array(np.repeat(part, len(low)).view(np.int64))], ["bit", "rest", "print"])


def near_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most three bits apart.

    ``prints`` has distinct longs in the column print. Fingerprints in one
    component of the links are exactly those that pairs within the distance connect.
    A variant that more than ``crowd`` fingerprints share is not compared in one
    task: its fingerprints are linked by keys (see ``_cliques``), at a cost that
    grows with their number only.
    """
    found = save_table(
        prints.mapInArrow(_variants, "variant long, print long").repartition("variant")
        .sortWithinPartitions("variant", "print").mapInArrow(_compare(MOST_BITS, crowd), "a long, b long"), "near-links")
    key = Window.partitionBy("bit", "rest").orderBy("print")
    crowded = (found.where(F.col("b").isNull()).select(F.col("a").alias("print")).distinct()
               .mapInArrow(_cliques, "bit int, rest long, print long")
               .select(F.col("print").alias("a"), F.lag("print").over(key).alias("b")))
    return found.unionByName(crowded).where(F.col("b").isNotNull())


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    crowd: int = CROWD) -> DataFrame:
    """Each row's id, fingerprint, and the least id and first row of its group.

    Groups are what links between fingerprints at most three bits apart connect.
    Returns id, print (the fingerprint as a signed long), component (the least id
    of the group; null if all its ids are null) and first (id and key, see
    ``row_key``, of the group's first row by id, nulls last). Null and
    empty texts have fingerprint 0 and are linked like others. Repeated rows each
    give a row. An empty table gives an empty result.
    """
    rows = save_table(docs.select(F.col(f"`{id}`").alias("id"),
                                  row_key(F.col(f"`{id}`"), F.col(f"`{text}`")).alias("key"),
                                  _fingerprints(shingle)(F.col(f"`{text}`")).alias("print")), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    prints = rows.groupBy("print").agg(first)
    roots = components(near_links(prints.select("print"), crowd))
    groups = prints.join(roots.select(F.col("node").alias("print"), "root"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    firsts = groups.groupBy("root").agg(F.min("first").alias("first"))
    of_print = groups.select("print", "root").join(firsts, "root").select("print", "first")
    return rows.join(of_print, "print").select("id", "print", F.col("first.id").alias("component"),
                                               F.struct("first.id", "first.key").alias("first"))


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the first by id.

    Columns stay as they are. Of repeated rows one is kept.
    """
    firsts = near_duplicates(docs, id, text, shingle).select("first").distinct().select(F.col("first.key").alias("key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       row_key(F.col(f"`{id}`"), F.col(f"`{text}`")).alias("key"))
    again = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(firsts, "key", "left_semi").withColumn("again", again).where(F.col("again") == 1).select("doc.*")
