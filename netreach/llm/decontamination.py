"""Find passages of benchmarks in training documents, changed words allowed.

A spaced seed is a fixed pattern of word positions; those between them are
ignored. Benchmark and documents are hashed under the same seeds, so that a
passage is still met where a word was exchanged. Around each hit the words are
then compared one by one.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netreach.llm.storage import create, new_file, new_folder, open_file
from netreach.llm.text import blocks
from netreach.session import save_table

# Five words each. Together they hit every passage of eight words or more of which four
# fifths are left, whichever words were exchanged.
SEEDS = ((0, 1, 2, 3, 5), (0, 2, 4, 5, 6), (0, 2, 3, 6, 7), (0, 1, 2, 3, 4))
SIMILARITY = 0.8
# Shorter passages may lack one word in five. They are hashed without each word that they may lack.
LEAST_WORDS = 8
SHORT_SEEDS = sorted({(0, *rest) for n in range(1, LEAST_WORDS) for rest in combinations(range(1, n), n - n // 5 - 1)})
ALL_SEEDS = tuple(dict.fromkeys((*SEEDS, *SHORT_SEEDS)))
BLOCK_BYTES = 32 << 20
FILTER_BITS = 28
BATCH_WORDS = 200_000

# Chinese, Japanese and Thai put no spaces between words; each character counts as one.
_UNSPACED = ("\u0e00-\u0e7f\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
             "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
WORD = re.compile(rf"[^\W{_UNSPACED}]+|\w")
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                         0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _hashes(ids: np.ndarray, at: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """The hashes of the seed's words when it is laid on the positions ``at``."""
    total = np.zeros(len(at), np.uint64)
    for offset, multiplier in zip(seed, _MULTIPLIERS):
        total += (ids[at + offset].astype(np.uint64) + np.uint64(1)) * multiplier
        total ^= total >> np.uint64(29)
    return total


def _laid(seed: tuple[int, ...], a: int, b: int) -> np.ndarray:
    """Where a seed is laid on the passage of the words from ``a`` to ``b``."""
    n = b - a
    fits = seed in SEEDS if n >= LEAST_WORDS else len(seed) == n - n // 5
    return np.arange(a, b - seed[-1]) if fits else np.empty(0, int)


@dataclass
class Index:
    """Part of the benchmark: words of its passages, and where each hash occurs."""

    vocabulary: dict[str, int]
    items: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    hashes: list[np.ndarray]
    places: list[np.ndarray]

    @classmethod
    def of(cls, passages: list[tuple[int, str]]) -> Index:
        vocabulary: dict[str, int] = {}
        kept = [(item, found) for item, text in passages if (found := WORD.findall(text.lower()))]
        words = np.array([vocabulary.setdefault(w, len(vocabulary)) for _, found in kept for w in found], np.int64)
        starts = np.cumsum([0, *[len(found) for _, found in kept]])
        hashes, places = [], []
        for seed in ALL_SEEDS:
            at = np.concatenate([np.empty(0, int), *[_laid(seed, a, b) for a, b in zip(starts, starts[1:])]])
            of_all = _hashes(words, at, seed)
            order = np.argsort(of_all, kind="stable")
            hashes.append(of_all[order])
            places.append(at[order])
        return cls(vocabulary, np.array([item for item, _ in kept], np.int64), words, starts, hashes, places)

    def hits(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, places in the benchmark's words) of each seed's hits; unknown words are below 0."""
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        for seed, hashes, places in zip(ALL_SEEDS, self.hashes, self.places):
            if not len(hashes):
                continue
            # Every position of the seed must hold a word of the benchmark.
            at = np.flatnonzero(known[seed[-1] + 1:] - known[:max(len(ids) - seed[-1], 0)] >= len(seed))
            for offset in seed:
                at = at[ids[at + offset] >= 0]
            values = _hashes(ids, at, seed)
            first = np.searchsorted(hashes, values)
            hit = np.flatnonzero(np.append(hashes, 0)[first] == values)
            hit = hit[first[hit] < len(hashes)]
            counts = np.searchsorted(hashes, values[hit], "right") - first[hit]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield np.repeat(at[hit], counts), places[np.repeat(first[hit], counts) + within]

    def overlaps(self, texts: list[str | None]) -> list[list[tuple[int, int, float]]]:
        """For each text (item, first word, similarity) of the passages that it contains.

        Similarity is the share of the passage's words that stand in the text in
        place. Where words were put in or left out, the parts around them are aligned
        on their own; a part is five words or more of which ``SIMILARITY`` agree.
        """
        best: dict[tuple[int, int], tuple[np.ndarray, int]] = {}
        longest = int(np.diff(self.starts).max()) if len(self.items) else 0
        held: list[tuple[int, int, np.ndarray]] = []  # text, number of its first word here, ids
        size = 0
        for i, text in enumerate(texts):
            seen, carried = 0, np.empty(0, np.int64)
            for block in blocks(text):
                new = np.fromiter(map(self.vocabulary.get, WORD.findall(block.lower()), repeat(-1)), np.int64)
                ids = np.concatenate([carried, new])
                held.append((i, seen - len(carried), ids))
                seen += len(new)
                # A passage may run over the end of a block.
                carried = ids[max(len(ids) - 2 * longest, 0):]
                size += len(ids)
                if size >= BATCH_WORDS:
                    self._compare(held, best)
                    held, size = [], 0
        self._compare(held, best)
        found: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        for (i, item), (covered, first) in sorted(best.items(), key=lambda x: x[0]):
            if covered.mean() >= SIMILARITY:
                found[i].append((int(self.items[item]), first, float(covered.mean())))
        return found

    def _compare(self, held: list[tuple[int, int, np.ndarray]], best: dict[tuple[int, int], tuple[np.ndarray, int]]) -> None:
        """Align the passages at all hits in ``held`` and add the words that agree to ``best``."""
        apart = np.full(max(seed[-1] for seed in SEEDS), -1)
        joined = np.concatenate([x for _, _, ids in held for x in (ids, apart)] or [apart])
        ends = np.cumsum([len(ids) + len(apart) for _, _, ids in held])
        found = [np.empty((0, 3), np.int64)]
        for at, place in self.hits(joined):
            part = np.searchsorted(ends, at, "right")
            item = np.searchsorted(self.starts, place, "right") - 1
            start = np.array([0, *ends])[part]
            found.append(np.stack([part, item, at - start - (place - self.starts[item])], axis=1))
        for part, item, shift in np.unique(np.concatenate(found), axis=0).tolist():
            i, number, ids = held[part]
            passage = self.words[self.starts[item]:self.starts[item + 1]]
            a, b = max(-shift, 0), min(len(ids) - shift, len(passage))
            agree = np.zeros(len(passage), bool)
            agree[a:b] = ids[a + shift:b + shift] == passage[a:b]
            if len(passage) >= LEAST_WORDS:
                agree = _in_parts(agree)
            elif agree.mean() < SIMILARITY:
                continue
            if not agree.any():
                continue
            first = number + max(shift, 0)
            covered, earlier = best.get((i, item), (agree, first))
            best[i, item] = covered | agree, min(earlier, first)


def _in_parts(agree: np.ndarray, least: int = 5) -> np.ndarray:
    """``agree`` where it lies in a part of ``least`` words or more, ``SIMILARITY`` of which agree."""
    # A part has enough words that agree if the balance at its end isn't below that at its start.
    balance = np.cumsum([0.0, *(agree - SIMILARITY)]).round(6)
    highest_after = np.maximum.accumulate(balance[::-1])[::-1]
    ends = np.searchsorted(-highest_after, -balance, "right") - 1
    starts = np.flatnonzero(ends - np.arange(len(ends)) >= least)
    opened = np.bincount(starts, minlength=len(ends)) - np.bincount(ends[starts], minlength=len(ends))
    return agree & (np.cumsum(opened)[:-1] > 0)


def _parts(benchmark: DataFrame, id: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """The distinct passages, dealt to parts of about ``block_bytes`` of text, and the number of parts."""
    passages = benchmark.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where(
        F.col("text").isNotNull() & F.col("id").isNotNull()).distinct()
    size = passages.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-size // block_bytes)
    return passages.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(max(parts, 1))).cast("int")), parts


@lru_cache(1 << 18)
def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def _word_hashes(text: str) -> np.ndarray:
    return np.fromiter(map(_word_hash, WORD.findall(text.lower())), np.uint64)


def _passage_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """part, seed and hash wherever a seed is laid on a passage."""
    for batch in batches:
        for part, text in zip(batch["part"].to_pylist(), batch["text"].to_pylist()):
            words = _word_hashes(text)
            for number, seed in enumerate(ALL_SEEDS):
                if len(at := _laid(seed, 0, len(words))):
                    found = np.unique(_hashes(words, at, seed)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), part, np.int32)), pa.array(np.full(len(found), number, np.int32)),
                         pa.array(found)], ["part", "seed", "hash"])


def _filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of all hashes of the benchmark: two bits each among 2 ** FILTER_BITS, whatever its size."""
    slots = seeds.select(F.explode(F.array("hash", F.shiftright("hash", 32))).alias("slot")).select(
        F.col("slot").bitwiseAND((1 << FILTER_BITS) - 1).alias("slot"))
    filled = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return bits.view(np.uint64)


def _document_hashes(seeds: list[tuple[int, ...]], bits: Broadcast) -> Callable:
    """key and hash for those of a text's hashes that pass the filter."""
    def may_be_known(hashes: np.ndarray) -> np.ndarray:
        known = np.ones(len(hashes), bool)
        for shift in (0, 32):
            slots = (hashes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
            known &= (bits.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
        return known

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                words = np.empty(0, np.uint64)
                for block in blocks(text):
                    # A passage may run over the end of a block.
                    words = np.concatenate([words[-LEAST_WORDS:], _word_hashes(block)])
                    hashes = np.unique(np.concatenate([
                        _hashes(words, np.arange(max(len(words) - seed[-1], 0)), seed) for seed in seeds]))
                    hashes = hashes[may_be_known(hashes)].view(np.int64)
                    if len(hashes):
                        yield pa.RecordBatch.from_arrays([pa.array([key] * len(hashes)), pa.array(hashes)], ["key", "hash"])
    return of


def _save_index(folder: str) -> Callable:
    def of(passages: pa.Table) -> pa.Table:
        name = new_file(folder, ".index")
        with create(name) as file:
            index = Index.of(list(zip(passages["id"].to_pylist(), passages["text"].to_pylist())))
            file.write(pickle.dumps(vars(index)))
        return pa.table({"part": passages["part"][:1].cast(pa.int32()), "name": [name]})
    return of


FOUND = "doc_id long, item_id long, first_word long, similarity double"


def _rows_of(ids: list, overlaps: list[list[tuple[int, int, float]]]) -> pa.RecordBatch:
    found = [(doc_id, *one) for doc_id, many in zip(ids, overlaps) for one in many]
    columns = zip(*found) if found else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()])],
                                      ["doc_id", "item_id", "first_word", "similarity"])


def _search_held(index: Broadcast) -> Callable:
    """Search rows of id and text for the passages of one index that every executor holds."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows_of(batch["id"].to_pylist(), index.value.overlaps(batch["text"].to_pylist()))
    return of


def _search_saved(names: dict[int, str]) -> Callable:
    """Search rows of id, text and part, sorted by part, each for the passages of its part."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = None, None
        for batch in batches:
            parts = batch["part"].to_numpy()
            for part in np.unique(parts):
                if part != held:
                    with open_file(names[int(part)]) as file:
                        held, index = part, Index(**pickle.loads(file.read()))
                rows = batch.filter(pa.array(parts == part))
                yield _rows_of(rows["id"].to_pylist(), index.overlaps(rows["text"].to_pylist()))
    return of


def _search_joined(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Search rows of id and text for a benchmark of many parts, too large for one executor.

    The hashes of benchmark and documents are joined, which tells for each text the
    parts that it may share a passage with. Only these texts are then compared, with
    these parts. A hash that many texts and passages hold gives one row for each text
    and part, not for each pair.
    """
    spark = rows.sparkSession
    seeds = save_table(passages.mapInArrow(_passage_hashes, "part int, seed int, hash long").distinct(), "seeds")
    used = [ALL_SEEDS[row.seed] for row in seeds.select("seed").distinct().collect()]
    if not used:
        return spark.createDataFrame([], FOUND)
    names = dict(passages.groupBy("part").applyInArrow(
        _save_index(new_folder(spark, "benchmark")), "part int, name string").collect())
    bits = spark.sparkContext.broadcast(_filter(seeds))
    keyed = rows.where(F.col("text").isNotNull()).withColumn("key", F.md5("text"))
    hashes = keyed.select("key", "text").mapInArrow(_document_hashes(used, bits), "key string, hash long")
    shared = hashes.join(seeds.select("part", "hash").distinct(), "hash").select("key", "part").distinct()
    return (keyed.join(save_table(shared, "shared"), "key").select("id", "text", "part")
            .repartitionByRange("part", F.xxhash64("id", "text")).sortWithinPartitions("part")
            .mapInArrow(_search_saved(names), FOUND))


def contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The benchmark passages in each document: doc_id, item_id, first_word and similarity.

    Case and punctuation are ignored; first_word counts words from 0. Every pair of
    a row and a passage at least ``SIMILARITY`` of which it holds gives a row.
    Null and empty texts, and empty tables, give none. Repeated rows give their
    pairs again; null and repeated passages are left out.

    Each executor holds a benchmark of up to ``block_bytes`` of text. A larger one
    is joined to the documents by the hashes of both.
    """
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    passages, parts = _parts(benchmark, "item_id", "text", block_bytes)
    if parts > 1:
        return _search_joined(rows, passages)
    return rows.mapInArrow(_search_held(_held(passages)), FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage. Columns stay as they are.

    Rows with a null or empty text are kept.
    """
    passages, parts = _parts(benchmark, "item_id", "text", block_bytes)
    if parts <= 1:
        return docs.where(_is_clean(_held(passages))(F.col(f"`{text}`")))
    # The id of a text is its hash here, and equal texts are searched once.
    texts = docs.select(F.col(f"`{text}`").alias("text")).where("text IS NOT NULL").distinct()
    found = _search_joined(texts.select(F.xxhash64("text").alias("id"), "text"), passages)
    leaked = save_table(found.select(F.col("doc_id").alias("leaked")).distinct(), "leaked")
    return docs.join(leaked, F.xxhash64(docs[f"`{text}`"]) == leaked["leaked"], "left_anti")


def _held(passages: DataFrame) -> Broadcast:
    """The index of a benchmark of one part, on every executor."""
    return passages.sparkSession.sparkContext.broadcast(
        Index.of([tuple(row) for row in passages.select("id", "text").collect()]))


def _is_clean(index: Broadcast) -> Callable:
    @F.pandas_udf("boolean")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([not found for found in index.value.overlaps(texts.tolist())], dtype=bool)
    return of
