"""Ranked search: the documents that best match the terms of each of many items.

The corpus becomes an index of blocks, each with the postings of a few thousand
documents. In a block, an item's terms are laid over each other as bitmaps, which
gives every document the mask of the terms it holds. A mask has a highest possible
score, so documents are scored by falling masks until none that is left can reach the
best ones found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netreach.llm.text import blocks
from netreach.session import save_table

BLOCK_DOCS = 2048
# A task decodes a whole file of the index at once, some 10 MB for a block.
FILE_BLOCKS = 4
PART_ITEMS = 256
# Up to this many terms, the items are sent to every task; more are spread over the blocks by a join.
MOST_BROADCAST_TERMS = 1_000_000
SPREAD = 64

# Letters of ASCII in lower case and digits; every other character of ASCII parts terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_BITS = np.arange(64, dtype=np.uint64)


def terms(text: str | None) -> Iterator[bytes]:
    """The terms of a text in UTF-8: longest runs of digits, letters and all that isn't ASCII, A to Z lower-cased."""
    for block in blocks(text):
        yield from block.encode().translate(_TERM_BYTES).split()


def _index_block(ids: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
    """One row of the index; documents stand in the order of their ids, so that equal scores keep it."""
    order = pc.sort_indices(ids, null_placement="at_end")
    counts = [Counter(terms(text)) for text in texts.take(order).to_pylist()]
    held = pa.array(chain.from_iterable(counts), pa.binary()).dictionary_encode()
    times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64)
    places = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    codes = held.indices.to_numpy(zero_copy_only=False)
    by_term = np.argsort(codes, kind="stable")
    lengths = np.array([c.total() for c in counts])
    whole = lambda values, kind: pa.array([values], pa.list_(kind))
    return {"ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(order)),
            "lengths": whole(lengths, pa.int64()), "terms": whole(held.dictionary.cast(pa.string()), pa.string()),
            "held_by": whole(np.bincount(codes, minlength=len(held.dictionary)), pa.int32()),
            "places": whole(places[by_term], pa.int16()), "times": whole(times[by_term], pa.int32())}


def index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The corpus as saved blocks of postings.

    A block has the ids and lengths in terms of its documents, and for each of its
    terms, one after another, the places of the documents that hold it and how often.
    held_by says how many these are.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                yield pa.RecordBatch.from_pydict(_index_block(part["id"], part["text"]))

    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return save_table(rows.mapInArrow(of, f"ids array<{kind}>, lengths array<long>, terms array<string>, held_by array<int>, "
                                          "places array<short>, times array<int>"), "lexical-index", FILE_BLOCKS)


class _Block:
    """A block of the index, with what each posting gives to a score before its term's weight."""

    def __init__(self, row: dict[str, pa.Scalar], n_docs: int, n_terms: int):
        self.ids, self.terms = row["ids"].values, row["terms"].values
        self.places = row["places"].values.to_numpy().astype(np.int32)
        self.ends = np.cumsum(row["held_by"].values.to_numpy(), dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]]
        times = row["times"].values.to_numpy().astype(np.int64)
        size = 100 - 90 + 90 * row["lengths"].values.to_numpy() * n_docs // n_terms
        self.gain = 1_000_000_000 * times // (1000 * times + 8 * size[self.places])
        self.most = np.maximum.reduceat(self.gain, self.starts) if len(self.gain) else self.gain

    def masks(self, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct masks of the terms ``held``, a row of words of 64 bits each, and each document's mask."""
        words = np.zeros((len(self.ids), -(-len(held) // 64)), np.uint64)
        for i, term in enumerate(held):
            words[self.places[self.starts[term]:self.ends[term]], i // 64] |= np.uint64(1 << i % 64)
        group = np.zeros(len(words), np.int64)
        for word in words.T:
            group = group * len(words) + np.unique(word, return_inverse=True)[1]
            _, first, group = np.unique(group, return_index=True, return_inverse=True)
        return words[first], group

    def scores(self, places: np.ndarray, held: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(places), np.int64)
        for term, weight in zip(held, weights):
            start, end = self.starts[term], self.ends[term]
            at = np.minimum(np.searchsorted(self.places[start:end], places), end - start - 1) + start
            total += np.where(self.places[at] == places, weight * self.gain[at], 0)
        return total

    def best(self, held: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, best first, that reach the score ``least``."""
        masks, group = self.masks(held)
        bits = (masks[:, :, None] >> _BITS & np.uint64(1)).reshape(len(masks), -1)[:, :len(held)]
        bounds = (bits.astype(np.int64) * (weights * self.most[held])).sum(1)[group]
        order = np.argsort(-bounds, kind="stable")
        places, scores, at, size = np.empty(0, np.int64), np.empty(0, np.int64), 0, 8 * k
        while at < len(order) and bounds[order[at]] >= least:
            some = order[at:at + size]
            places = np.r_[places, some]
            scores = np.r_[scores, self.scores(some, held, weights)]
            first = np.lexsort((places, -scores))[:k]
            places, scores = places[first], scores[first]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
            at, size = at + size, 4 * size
        return places[scores >= least], scores[scores >= least]


def _weights(items: DataFrame, postings: DataFrame, id: str, text: str, n_docs: int) -> DataFrame:
    """(item, terms, weights) of each item with terms that the corpus holds."""
    @F.pandas_udf("array<string>")
    def terms_of(texts):
        return texts.map(lambda t: [term.decode() for term in dict.fromkeys(terms(t))])

    wanted = items.select(F.col(f"`{id}`").alias("item"),
                          F.explode(terms_of(F.col(f"`{text}`").cast("string"))).alias("term")).distinct()
    holders = (postings.select(F.explode(F.arrays_zip("terms", "held_by")).alias("p")).groupBy(F.col("p.terms").alias("term"))
               .agg(F.sum("p.held_by").alias("df")))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    return wanted.join(holders, "term").groupBy("item").agg(
        F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))


def search(docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: item, rank, doc, score.

    A document's score adds up the gains of the item's terms that it holds, each
    counted once for the item: the term's weight, higher the fewer documents hold it,
    times a share that grows with its occurrences and shrinks with the document's
    length against the mean. All is in whole numbers, so scores don't depend on the
    order of adding. Only scores above 0 count; equal ones are ranked by id, nulls
    last. Null and empty texts have no terms. Repeated rows of the corpus are documents
    of their own, and rows of one item id, null too, are one item.
    """
    postings = index(docs, id, text)
    total = postings.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    n_docs, n_terms = total[0], total[1] or 1
    weights = save_table(_weights(items, postings, item_id, item_text, n_docs), "item-terms")
    n_items, n_wanted = weights.agg(F.count(F.lit(1)), F.sum(F.size("terms"))).first()
    parts = max(-(-n_items // PART_ITEMS), 1)
    packed = weights.groupBy(F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int").alias("part")).agg(
        F.collect_list(F.struct("item", "terms")).alias("items"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = postings.withColumn("part", each(parts))
    if (n_wanted or 0) <= MOST_BROADCAST_TERMS:
        pairs = left.join(F.broadcast(packed), "part")
    else:
        pairs = left.withColumn("spread", (F.rand() * SPREAD).cast("int")).join(
            packed.withColumn("spread", each(SPREAD)), ["part", "spread"])
    item_kind, doc_kind = weights.schema["item"].dataType, postings.schema["ids"].dataType.elementType
    found = pairs.mapInArrow(_search(k, n_docs, n_terms),
                             f"item {item_kind.simpleString()}, doc {doc_kind.simpleString()}, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "doc", "score")


def _search(k: int, n_docs: int, n_terms: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict = {}  # the k-th best score of each item so far in this task
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {name: batch[name][row] for name in batch.schema.names}
                block, queries = _Block(cells, n_docs, n_terms), cells["items"].values
                wanted = queries.field("terms")
                at = pc.index_in(wanted.flatten().field("term"), block.terms)
                at, known = at.fill_null(0).to_numpy(), at.is_valid().to_numpy(zero_copy_only=False)
                weight = wanted.flatten().field("weight").to_numpy()
                ends = np.cumsum(wanted.value_lengths().to_numpy())
                for item, start, end in zip(queries.field("item"), np.r_[0, ends[:-1]], ends):
                    some = known[start:end]
                    if not some.any():
                        continue
                    key = item.as_py()
                    places, scores = block.best(at[start:end][some], weight[start:end][some], k, least.get(key, 1))
                    if len(scores) == k:
                        least[key] = int(scores[-1])
                    if len(scores):
                        yield pa.RecordBatch.from_arrays([pa.array([key] * len(scores), item.type),
                                                          block.ids.take(pa.array(places)), pa.array(scores)],
                                                         ["item", "doc", "score"])
    return of
