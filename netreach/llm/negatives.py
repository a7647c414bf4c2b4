"""Hard negatives: vectors almost as near to an anchor as its positives, under another label.

Vectors lie in the leaves of a tree. Each node has some split points, and a vector
goes to the nearest one. Every split point knows the least and greatest distance to
the vectors under each of its siblings. What an anchor searches for lies in a ring
around it, so a sibling is passed over if its distances to any split point don't meet
that ring. The leaves that remain are compared in full, so that results are exact.
A few leaves are compared first: the worst of the best scores there is a lower edge for
the ring, so that the other leaves return few vectors.

Scores are inner products. With one more component, chosen so that all vectors become
equally long, a higher score is a smaller distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netreach.session import save_table

WAYS = 16
SAMPLE = 4096
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 2048
COMPARED_ANCHORS = 256
_SLACK = 1e-6


class Tree:
    """Two levels of split points, fitted on a bounded sample; its leaves take any number of vectors."""

    def __init__(self, sample: np.ndarray, longest: int):
        self.longest = longest  # square of the greatest length
        self.nodes = [self._far_apart(sample)]
        nearest = self.distances(0, sample).argmin(1)
        self.nodes += [self._far_apart(sample[nearest == way] if (nearest == way).any() else sample) for way in range(WAYS)]
        self.low = np.full((1 + WAYS, WAYS, WAYS), np.inf)  # node, split point, sibling
        self.high = np.full((1 + WAYS, WAYS, WAYS), -np.inf)
        self.blocks = np.zeros(WAYS * WAYS, np.int64)

    def _far_apart(self, sample: np.ndarray) -> np.ndarray:
        """Split points, each the vector farthest from those before it."""
        chosen, away = [0], np.full(len(sample), np.inf)
        for _ in range(WAYS - 1):
            away = np.minimum(away, self._between(sample, sample[chosen[-1:]])[:, 0])
            chosen.append(int(away.argmax()))
        return sample[chosen]

    def _between(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Distances of equally long vectors."""
        rest = lambda x: np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))
        return np.sqrt(np.maximum(2 * (self.longest - rows @ points.T - np.outer(rest(rows), rest(points))), 0))

    def distances(self, node: int, rows: np.ndarray) -> np.ndarray:
        return self._between(rows, self.nodes[node])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        first = self.distances(0, rows).argmin(1)
        second = np.empty_like(first)
        for way in np.unique(first):
            second[first == way] = self.distances(1 + way, rows[first == way]).argmin(1)
        return first * WAYS + second

    def add(self, leaf: int, low: list[float], high: list[float], blocks: int) -> None:
        """Widen the ranges of both split levels by those of a leaf."""
        first, second = divmod(leaf, WAYS)
        for node, child, part in ((0, first, slice(0, WAYS)), (1 + first, second, slice(WAYS, None))):
            self.low[node, :, child] = np.minimum(self.low[node, :, child], low[part])
            self.high[node, :, child] = np.maximum(self.high[node, :, child], high[part])
        self.blocks[leaf] = blocks

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the anchors that may have a vector in it with a score in one of their windows."""
        square = (anchors * anchors).sum(1) + self.longest
        far, near = (np.sqrt(np.maximum(square[:, None] - 2 * score, 0)) for score in (low, high))
        some = low <= high
        slack = _SLACK * (1 + np.sqrt(square.max(initial=0)))

        def met(node: int, who: np.ndarray) -> np.ndarray:
            to_points = np.sqrt(np.maximum(square[who, None] - 2 * anchors[who] @ self.nodes[node].T, 0))[:, None, :, None]
            outer, inner = far[who, :, None, None] + slack, near[who, :, None, None] - slack
            least = np.maximum(to_points - outer, inner - to_points)
            rings = (self.low[node] <= to_points + outer) & (self.high[node] >= least)
            return (rings.all(2) & some[who, :, None]).any(1)

        everyone = np.arange(len(anchors))
        for first, passed in enumerate(met(0, everyone).T):
            if len(who := everyone[passed]):
                for second, passed in enumerate(met(1 + first, who).T):
                    if passed.any() and self.blocks[first * WAYS + second]:
                        yield first * WAYS + second, who[passed]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _exact_type(longest: int) -> str:
    """The fastest type that holds every sum of products of two vectors exactly, as far as it has been added up."""
    return "<f4" if longest < 2 ** 24 else "<f8" if longest < 2 ** 53 else "<i8"


def _bytes(values: np.ndarray, kind: str = "<i8") -> pa.Array:
    return pa.array([values.astype(kind).tobytes()], pa.binary())


def _place(tree: Tree, width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves(_matrix(batch["vector"], width).astype(float))
            yield batch.append_column("leaf", pa.array(leaves.astype(np.int32)))
    return of


def _pack(tree: Tree, width: int):
    """Rows sorted by leaf as blocks of one leaf each, with their distances to the split points on its path."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            starts = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]]) if len(leaves) else []
            for start, end in zip(starts, np.r_[starts[1:], len(leaves)]):
                for at in range(start, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at))
                    vectors, leaf = _matrix(part["vector"], width), int(leaves[at])
                    away = np.hstack([tree.distances(node, vectors.astype(float)) for node in (0, 1 + leaf // WAYS)])
                    yield pa.RecordBatch.from_pydict({
                        "leaf": pa.array([leaf], pa.int32()), "ids": _bytes(part["id"].to_numpy()),
                        "labels": _bytes(part["label"].to_numpy()), "vectors": _bytes(vectors, _exact_type(tree.longest)),
                        "low": [away.min(0)], "high": [away.max(0)]})
    return of


def _send(tree: Tree, width: int, leaves: str):
    """Anchors packed for each leaf that they have to search, once for each of its slots.

    ``leaves`` is "own" for the anchor's own leaf only, "some" for one in ``WAYS``, or "all".
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ANCHORS):
                part = batch.slice(at, BLOCK_ANCHORS)
                ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                vectors, n = _matrix(part["vector"], width), part.num_rows
                low, high = (part[c].flatten().to_numpy().reshape(n, -1) for c in ("least", "most"))
                if leaves == "own":
                    own = tree.leaves(vectors.astype(float))
                    reached = ((leaf, np.flatnonzero(own == leaf)) for leaf in np.unique(own))
                else:
                    reached = tree.reached(vectors.astype(float), low, high)
                for leaf, who in reached:
                    if leaves == "some" and leaf % WAYS:
                        continue
                    row = [pa.array([leaf], pa.int32()), _bytes(ids[who]), _bytes(labels[who]),
                           _bytes(vectors[who], _exact_type(tree.longest)), _bytes(low[who]), _bytes(high[who])]
                    for slot in range(tree.blocks[leaf]):
                        yield pa.RecordBatch.from_arrays([*row, pa.array([slot], pa.int32())],
                                                         ["leaf", "anchors", "own", "points", "least", "most", "slot"])
    return of


def _compare(width: int, same: bool, k: int, kind: str):
    """The ``k`` best vectors of a block in each window of each anchor."""
    none = np.iinfo(np.int64)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = lambda name, kind="<i8": np.frombuffer(batch[name][row].as_buffer(), kind)
                ids, labels, anchors, own = cell("ids"), cell("labels"), cell("anchors"), cell("own")
                points, vectors = (cell(name, kind).reshape(-1, width) for name in ("points", "vectors"))
                least, most = (cell(name).reshape(len(anchors), -1) for name in ("least", "most"))
                for at in range(0, len(anchors), COMPARED_ANCHORS):
                    part = slice(at, at + COMPARED_ANCHORS)
                    low, high = least[part], most[part]
                    # Few scores lie in any window, so all else looks at these only.
                    lowest = np.where(low <= high, low, none.max).min(1).astype(kind)
                    highest = np.where(low <= high, high, none.min).max(1).astype(kind)
                    scores = points[part] @ vectors.T
                    inside = scores >= lowest[:, None]
                    inside &= scores <= highest[:, None]
                    who, which = np.divmod(np.flatnonzero(inside), len(ids))
                    fits = ((own[part][who] == labels[which]) == same) & (anchors[part][who] != ids[which])
                    who, which = who[fits], which[fits]
                    score = scores[who, which].astype(np.int64)
                    order = np.lexsort((ids[which], -score, who))
                    who, which, score = who[order], which[order], score[order]
                    for window in range(low.shape[1]):
                        some = np.flatnonzero((score >= low[who, window]) & (score <= high[who, window]))
                        some = some[np.arange(len(some)) - np.searchsorted(who[some], who[some]) < k]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchors[part][who[some]]), pa.array(np.full(len(some), window, np.int32)),
                             pa.array(ids[which[some]]), pa.array(score[some])], ["anchor", "window", "id", "score"])
    return of


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id: str = "id", vector: str = "vector", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score almost as high.

    ``vectors`` has whole numbers as ids, labels and components; scores must fit a
    long, or the job stops. The positives of an anchor are the ``positives`` other rows
    of its label with the highest scores. Their negatives score no higher than they do
    and at least ``least_percent`` of it. Equal scores go by id. Returns anchor,
    positive, rank, negative, positive_score and negative_score.

    Rows with a null id, label, vector or component take no part. A shorter vector
    counts as filled up with zeros. Repeated rows are found once each; of anchors with
    one id the least row is searched for. Without anchors or fitting rows there is no
    result.
    """
    rows = vectors.select(
        F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
        F.col(f"`{vector}`").cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(length)).first()
    width, longest = max(width or 1, 1), longest or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))
    sample = rows.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE).collect()
    tree = Tree(np.array([r.vector for r in sample] or [[0] * width], float), longest)

    placed = rows.mapInArrow(_place(tree, width), "id long, label long, vector array<long>, is_anchor boolean, leaf int")
    placed = save_table(placed, "vectors-in-leaves")
    blocks = save_table(placed.repartitionByRange("leaf", F.xxhash64("id")).sortWithinPartitions("leaf").mapInArrow(
        _pack(tree, width), "leaf int, ids binary, labels binary, vectors binary, low array<double>, high array<double>"),
        "vector-blocks")
    ends = [agg(F.col(side)[i]).alias(f"{side}{i}") for side, agg in (("low", F.min), ("high", F.max))
            for i in range(2 * WAYS)]
    for leaf, n, *ranges in blocks.groupBy("leaf").agg(F.count(F.lit(1)), *ends).collect():
        tree.add(leaf, ranges[:2 * WAYS], ranges[2 * WAYS:], n)
    slots = F.element_at(F.array(*[F.lit(max(int(n), 1)) for n in tree.blocks]), F.col("leaf") + 1)
    blocks = blocks.withColumn("slot", F.pmod(F.xxhash64("ids"), slots).cast("int"))

    def best_in(leaves: str, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        sent = anchors.select("id", "label", "vector", "least", "most").mapInArrow(
            _send(tree, width, leaves), "leaf int, anchors binary, own binary, points binary, least binary, most binary, slot int")
        found = blocks.select("leaf", "slot", "ids", "labels", "vectors").join(sent, ["leaf", "slot"]).mapInArrow(
            _compare(width, same, k, _exact_type(longest)), "anchor long, window int, id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def best(anchors: DataFrame, same: bool, k: int, first: tuple[str, ...]) -> DataFrame:
        """The ``k`` best vectors in each window of each anchor; ``first`` names the leaves that are compared before all."""
        for leaves in first:
            known = best_in(leaves, anchors, same, k).where(F.col("rank") == k).groupBy(F.col("anchor").alias("id")).agg(
                F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("known"))
            least = F.transform("least", lambda x, i: F.greatest(x, F.try_element_at("known", i)))
            anchors = save_table(anchors.join(known, "id", "left").withColumn("least", least).drop("known"), "anchors")
        return best_in("all", anchors, same, k)

    anchors = save_table(placed.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                         .select("id", "row.*"), "anchors")
    edge = lambda score: F.array(F.lit(score).cast("long"))
    near = save_table(best(anchors.withColumns({"least": edge(-longest), "most": edge(longest)}), True, positives,
                           ("own", "some")), "positives")
    # One window for each positive, in the order of their ranks; missing ones are empty windows.
    least = F.expr(f"({least_percent} * score + 99) div 100")
    windows = near.groupBy("anchor").pivot("rank", list(range(1, positives + 1))).agg(
        F.first(F.struct(least.alias("least"), F.col("score").alias("most"))))
    side = lambda name, empty: F.array(*[F.coalesce(F.col(f"`{i}`.{name}"), F.lit(empty).cast("long"))
                                         for i in range(1, positives + 1)]).alias(name)
    rings = anchors.join(windows.withColumnRenamed("anchor", "id"), "id").select("id", "label", "vector", side("least", 1),
                                                                               side("most", 0))
    hard = best(rings, False, negatives, ("some",))
    return hard.select("anchor", (F.col("window") + 1).alias("nth"), "rank", F.col("id").alias("negative"),
                       F.col("score").alias("negative_score")).join(
        near.select("anchor", F.col("rank").alias("nth"), F.col("id").alias("positive"),
                    F.col("score").alias("positive_score")), ["anchor", "nth"]).select(
        "anchor", "positive", "rank", "negative", "positive_score", "negative_score")
