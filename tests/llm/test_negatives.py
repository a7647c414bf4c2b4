import numpy as np
from pyspark.sql import functions as F

from netreach.llm.negatives import WAYS, Tree, _exact_type, hard_negatives

ROWS = "id long, vector array<long>, label long"


def by_scoring_all(rows, anchors, positives=5, negatives=5):
    rows = [r for r in rows if None not in r and None not in r[1]]
    width = max(len(r[1]) for r in rows)
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    vectors = np.array([r[1] + [0] * (width - len(r[1])) for r in rows])
    for anchor in anchors:
        at = int(np.flatnonzero(ids == anchor)[0])
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        near = [i for i in order if labels[i] == labels[at] and ids[i] != anchor][:positives]
        for p in near:
            fit = [i for i in order if labels[i] != labels[at] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            yield from ((anchor, int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i]))
                        for rank, i in enumerate(fit[:negatives], 1))


def check(spark, rows, every):
    found = hard_negatives(spark.createDataFrame(rows, ROWS).repartition(3), F.col("id") % every == 0).collect()
    anchors = [r[0] for r in rows if None not in r and None not in r[1] and r[0] % every == 0]
    expected = sorted(by_scoring_all(rows, anchors))
    assert sorted(map(tuple, found)) == expected
    return expected


def test_finds_what_comparing_all_rows_finds(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 12)) * 100
    rows = [(i, [int(x) for x in centres[i % 30] + draw.normal(size=12) * 20], int(draw.integers(4))) for i in range(3000)]
    # A third of all rows is one vector, so equal scores abound.
    rows += [(i, rows[7][1], i % 3) for i in range(3000, 4500)]
    rows += [(5000, None, 1), (5001, [1, None], 1), (5002, [1, 2], None), (None, [1, 2], 1), (5003, [], 2), (5050, [40, 3], 0),
             (5100, [0] * 12, 1)]
    assert len(check(spark, rows, 50)) > 1000


def test_large_components_are_compared_exactly(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [int(x) for x in draw.integers(-(1 << 27), 1 << 27, 4)], i % 2) for i in range(200)]
    rows += [(i + 200, [x + 1 for x in vector], 1 - label) for i, vector, label in rows]
    assert check(spark, rows, 10)


def test_no_rows_or_no_anchors(spark):
    rows = spark.createDataFrame([(1, [1, 2], 1), (2, [1, 2], 2)], ROWS)
    assert hard_negatives(rows.limit(0), F.col("id") == 1).count() == 0
    assert hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives(rows, F.lit(True)).count() == 0


def test_far_leaves_are_passed_over():
    draw = np.random.default_rng(6)
    rows = np.repeat(draw.normal(size=(40, 8)) * 1000, 50, 0) + draw.normal(size=(2000, 8))
    tree = Tree(rows, (rows * rows).sum(1).max())
    leaves = tree.leaves(rows)
    for leaf in np.unique(leaves):
        away = np.hstack([tree.distances(node, rows[leaves == leaf]) for node in (0, 1 + leaf // WAYS)])
        tree.add(leaf, away.min(0), away.max(0), 1)
    scores = rows[:1] @ rows.T
    high = np.sort(scores[0])[-5]
    reached = [leaf for leaf, _ in tree.reached(rows[:1], np.array([[high]]), np.array([[scores.max()]]))]
    assert set(leaves[scores[0] >= high]) <= set(reached)
    assert len(reached) < len(np.unique(leaves)) / 2


def test_scores_are_exact_in_the_type_that_is_chosen_for_them():
    draw = np.random.default_rng(8)
    for longest in (2 ** 24, 2 ** 53):
        for bound, kind in ((longest - 1, {2 ** 24: "<f4", 2 ** 53: "<f8"}[longest]), (longest, {2 ** 24: "<f8", 2 ** 53: "<i8"}[longest])):
            assert _exact_type(bound) == kind
            vectors = draw.integers(-int((bound / 16) ** .5), int((bound / 16) ** .5), (200, 16))
            scores = vectors.astype(kind) @ vectors.astype(kind).T
            assert (scores.astype(np.int64) == vectors @ vectors.T).all()
