"""Exact mining of hard negatives by inner product, with a cover tree per block of candidates.

Candidates are dealt into blocks of bounded size, and a task builds a tree over each.  Vectors are
lifted onto a sphere by one more coordinate, so that inner products with an anchor fall as distances
grow.  Centers are picked farthest first, so the first ones cover the block at a wide radius and
more of them at ever smaller ones; these nested sets are the levels of the tree.  The radius of a
node bounds the inner products below it: a search leaves out nodes that lie outside its window or
below what it has found, and computes the scores in the most promising leaves first.

Anchors are the queries.  They stream through every block after its candidates, so a task holds one
block and one batch of anchors, whatever the number of either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.storage import stored

#: Candidates in a block.
BLOCK_ROWS = 8192
#: Candidates in a leaf on average, and by how much one level has more nodes than the one above.
LEAF_ROWS, FAN_OUT = 32, 8


class CoverTree:
    """Finds the vectors with the largest inner products, among those in a window and with a label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        norms = (vectors**2).sum(1)
        self.top = float(norms.max())
        lifted = np.column_stack([vectors, np.sqrt(self.top - norms)])
        centers, levels = self._cover(lifted, max(1, len(ids) // LEAF_ROWS))
        self.centers, leaf = vectors[centers], levels[-1][1]
        # Rows of a leaf lie side by side.
        order = np.argsort(leaf, kind="stable")
        self.ids, self.labels, self.vectors, leaf = ids[order], labels[order], vectors[order], leaf[order]
        self.begin = np.searchsorted(leaf, np.arange(len(centers) + 1))
        # From the leaves up: the parent of each node, and how far what is below it reaches.
        self.levels, above = [], leaf
        for depth in range(len(levels) - 1, -1, -1):
            size, near = levels[depth]
            away = np.linalg.norm(lifted[order] - lifted[centers[above]], axis=1)
            radius = np.zeros(size)
            np.maximum.at(radius, above, away)
            parent = levels[depth - 1][1][centers[:size]] if depth else None
            self.levels.append((radius, parent))
            above = parent[above] if depth else None
        self.levels.reverse()

    def _cover(self, lifted: np.ndarray, most: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Centers, farthest first, and by level their number and the nearest one to each row."""
        gap, near = np.full(len(lifted), np.inf), np.zeros(len(lifted), np.int64)
        centers, levels, size = [0], [], 1
        while True:
            to_last = 2 * (self.top - lifted @ lifted[centers[-1]])
            closer = to_last < gap
            near[closer], gap[closer] = len(centers) - 1, to_last[closer]
            farthest = int(gap.argmax())
            done = len(centers) == most or gap[farthest] <= 1e-9 * self.top
            if done or len(centers) == size:
                levels.append((len(centers), near.copy()))
                size *= FAN_OUT
            if done:
                return np.array(centers), levels
            centers.append(farthest)

    def search(self, anchor: np.ndarray, to_centers: np.ndarray, wanted: np.ndarray, most: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``most`` rows that are ``wanted`` and score from ``low`` to ``high``.

        ``to_centers`` are the inner products of the anchor and the centers.
        """
        size = float(anchor @ anchor)
        alive, slack = None, 1e-6 + 1e-9 * (size + self.top)
        for radius, parent in self.levels:
            nodes = np.arange(len(radius)) if alive is None else np.flatnonzero(alive[parent])
            score, reach = to_centers[nodes], radius[nodes]
            gap = np.sqrt(np.maximum(0, size + self.top - 2 * score))
            upper = np.minimum(score + math.sqrt(size) * reach, (size + self.top - np.maximum(0, gap - reach) ** 2) / 2) + slack
            lower = np.maximum(score - math.sqrt(size) * reach, (size + self.top - (gap + reach) ** 2) / 2) - slack
            inside = (upper >= low) & (lower <= high)
            alive = np.zeros(len(radius), bool)
            alive[nodes[inside]] = True
        leaves, upper = nodes[inside], upper[inside]
        best = np.argsort(-upper)
        leaves, upper = leaves[best], upper[best]
        ids, scores, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(leaves) and (len(ids) < most or upper[at] >= scores[-1]):
            rows = np.concatenate([np.arange(self.begin[x], self.begin[x + 1]) for x in leaves[at : at + step]])
            rows = rows[wanted[rows]]
            found = self.vectors[rows] @ anchor
            fits = (found >= low) & (found <= high) & (found >= (scores[-1] if len(ids) == most else -np.inf))
            ids, scores = np.concatenate([ids, self.ids[rows[fits]]]), np.concatenate([scores, found[fits]])
            first = np.lexsort((ids, -scores))[:most]
            ids, scores = ids[first], scores[first]
            at, step = at + step, step * 2
        return ids, scores


def _vectors(column: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """Whole components as floats, which hold them exactly; short vectors are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.concatenate([np.zeros(0, int), *map(np.arange, sizes)])] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of the positive.

    ``rows`` has ``vec_id, embedding, label``; ``anchors`` is a condition on it.  A score is the
    inner product of two vectors whose components are ``floor(scale * x)``, exact up to 2**53.
    Higher scores come first, ties by the smaller ``vec_id``.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``; a positive without such negatives gives no row.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Vectors may differ in length; missing components count as 0.  Repeated ids are one row of the
    anchor's own and never its partner.  Other columns are ignored, and no rows give none.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.select("vec_id", "embedding", F.col("label").cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).where("vec_id is not null and label is not null and embedding is not null").where(finite)
    # Equal vectors with one label tie everywhere, so only the first few of them can be found.
    copies = Window.partitionBy("embedding", "label").orderBy("vec_id")
    reachable = valid.drop("is_anchor").dropDuplicates(["vec_id", "embedding", "label"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    candidates, queries = stored(reachable, "candidates"), stored(valid.where("is_anchor").drop("is_anchor").dropDuplicates(["vec_id"]), "anchors")
    count, width = candidates.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks, width = max(1, -(-count // block_rows)), width or 0

    def search(asked: DataFrame, most: int) -> DataFrame:
        """``(anchor_id, positive_score, vec_id, score)``: what each block has for each anchor.

        Without ``positive_scores`` these are rows of the same label, else of others, for each score.
        """
        dealt = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "*", F.lit(None).cast("array<long>").alias("positive_scores"))
        every = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding", "label", "positive_scores")
        return dealt.union(every).repartition("block").sortWithinPartitions("block", "asks").mapInArrow(
            lambda batches: _answers(batches, most, low, high, scale, width), "anchor_id long, positive_score long, vec_id long, score long"
        )

    def first(found: DataFrame, by: list[str], score: str, row_id: str, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row_id))
        return found.withColumn("rank", rank).where(F.col("rank") <= most)

    near = search(queries.withColumn("positive_scores", F.lit(None).cast("array<long>")), positives)
    pairs = stored(first(near, ["anchor_id"], "score", "vec_id", positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    found = search(queries.join(scores, "vec_id"), negatives).select("anchor_id", "positive_score", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    best = first(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return pairs.join(best, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _answers(batches: Iterator[pa.RecordBatch], most: int, low: int, high: int, scale: int, width: int) -> Iterator[pa.RecordBatch]:
    """Builds a tree from the candidates of each block, and searches it for the anchors after them."""
    block, parts, tree = None, [], None
    for batch in batches:
        blocks, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1), len(blocks)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if blocks[begin] != block:
                block, parts, tree = blocks[begin], [], None
            part = batch.slice(begin, end - begin)
            ids, labels, vectors = part.column(2).to_numpy(), part.column(4).to_numpy(), _vectors(part.column(3), scale, width)
            if not asks[begin]:
                parts.append((ids, labels, vectors))
            elif tree or parts:
                tree = tree or CoverTree(*map(np.concatenate, zip(*parts)))
                parts = []
                yield _ask(tree, ids, labels, vectors, part.column(5).to_pylist(), most, low, high)


def _ask(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: list, most: int, low: int, high: int) -> pa.RecordBatch:
    out: list[tuple[np.ndarray, ...]] = []
    same = {label: tree.labels == label for label in np.unique(labels)}
    for anchor_id, label, anchor, to_centers, scores in zip(ids, labels, vectors, vectors @ tree.centers.T, positives):
        if scores is None:
            windows = [(0, same[label] & (tree.ids != anchor_id), -math.inf, math.inf)]
        else:
            # Whole scores n with low * p <= 100 * n <= high * p.
            windows = [(p, ~same[label] & (tree.ids != anchor_id), -(-low * p // 100), high * p // 100) for p in scores]
        for positive, wanted, least, largest in windows:
            if least <= largest:
                found, score = tree.search(anchor, to_centers, wanted, most, least, largest)
                out.append((np.full(len(found), anchor_id), np.full(len(found), positive), found, score.astype(np.int64)))
    columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_score", "vec_id", "score"])
