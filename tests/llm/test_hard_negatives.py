"""Hard negatives against all scores, on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from docsync.llm.hard_negatives import CoverTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, positive_id int"


def brute(rows, is_anchor):
    known = {}
    for i, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = set()
    for a, (v, label) in known.items():
        if not is_anchor(a):
            continue
        others = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, (w, m) in known.items() if i != a)
        for p, positive, _ in [x for x in others if x[2] == label][:5]:
            fits = [x for x in others if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits[:5], 1)}
    return out


def test_agrees_with_all_scores(spark):
    rng = random.Random(3)
    centers = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(1500):
        near = rng.choice(centers)
        rows.append((i, [x + rng.gauss(0, 0.03) for x in near], rng.randrange(4), "x", 1))
    rows += [(2000 + i, centers[0], i % 2, "x", 1) for i in range(60)]  # one vector many times
    rows += [(3000, None, 1, "x", 1), (3001, [0.1, None, 0.0, 0.0], 1, "x", 1), (3002, [math.nan] * 6, 1, "x", 1), (3003, [math.inf] * 6, 1, "x", 1), (3004, [0.5] * 6, None, "x", 1)]
    rows += [(3020, [0.0] * 6, 0, "x", 1), (3040, [0.2, 0.1], 1, "x", 1), (3060, [], 1, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for block_rows in (400, 8192):
        got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute(rows, lambda i: i % 20 == 0)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    repeated = mine_hard_negatives(table.union(table), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, repeated.collect())) == sorted(got)


def test_the_tree_leaves_out_most_of_a_clustered_block():
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(64, 16)) * 200
    vectors = np.floor(centers[rng.integers(64, size=6000)] + rng.normal(size=(6000, 16)) * 5)
    tree = CoverTree(np.arange(6000), np.zeros(6000, int), vectors)
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            seen.append(len(key))
            return np.asarray(self)[key]

    tree.vectors = tree.vectors.view(Watched)
    anchor = np.floor(centers[0])
    ids, scores = tree.search(anchor, tree.centers @ anchor, np.ones(6000, bool), 5, -math.inf, math.inf)
    assert [-s for s in scores] == sorted(-(vectors @ anchor))[:5]
    assert sum(seen) < 1500
