"""Near-duplicate documents: an exact Jaccard join of word shingles over group counts.

Each document is a set of hashed word shingles.  The shingles fall into groups, and the
number in each group makes the document a point.  Two sets share at most the sum of the
smaller of both counts in each group, so most pairs are ruled out from their points alone;
the others are verified on the texts.

Points that are close enough are found through cells instead of the boxes of a tree: linked
sets differ in few shingles, in fewer than there are cells, so at least one cell holds the
same shingles in both.  A box around such a point would cover nearly all others of its size,
because the allowed difference is wider than the spread of any single coordinate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.components import connected_components
from docsync.llm.storage import stored
from docsync.llm.words import hashed_words, mix, shingles

#: Coordinates of a point, and those of the coarser one that is compared first.
GROUPS, COARSE = 512, 64
#: Sets up to this size are found by their first shingles in hash order instead of by cells.
SMALL_SET = 64
#: Members of a cell that are compared at once.
LEAF = 512
#: Cells with more members get a second pivot before all their members are compared.
CROWD = 32


def _size_bounds() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


_BOUNDS = _size_bounds()


def _size_class(n: int) -> int:
    return int(np.searchsorted(_BOUNDS, n, "right")) - 1


def cell_keys(shingle_set: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with a similarity of ``percent`` or more share at least one.

    Sets meet in the size class of the larger one, so a set also gets the keys of the next
    class if a partner may be there.  Small sets use the prefix rule: in any common order,
    the first ``n - ceil(percent * n / 100) + 1`` members of similar sets overlap.  Larger
    ones use cells, one more than the members in which similar sets may differ.  Empty cells
    get no key: that all unchanged cells are empty has a chance below 1e-11 at these sizes.
    """
    n = len(shingle_set)
    keys = []
    for k in {_size_class(n), _size_class(n * 100 // percent)}:
        top = int(_BOUNDS[k + 1]) - 1
        if top <= SMALL_SET:
            content = shingle_set[: n - -(-n * percent // 100) + 1]
        else:
            cells = 2 * top * (100 - percent) // (100 + percent) + 1
            cell = ((shingle_set >> np.uint64(32)) % np.uint64(cells)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            first = np.flatnonzero(np.diff(cell[order], prepend=-1))
            content = np.add.reduceat(mix(shingle_set)[order], first) + cell[order][first].astype(np.uint64)
        keys.append(mix(content ^ np.uint64(k + 1)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def point(shingle_set: np.ndarray) -> np.ndarray:
    """Members by group, at most 255 of each."""
    return np.minimum(np.bincount((shingle_set & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS), 255).astype(np.uint8)


def may_link(n: np.ndarray, points: np.ndarray, other_n: np.ndarray, other_points: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed minima of the counts leave room for the similarity.  Broadcasts."""
    low = np.minimum(points, other_points).sum(-1, dtype=np.int64)
    above = np.minimum(n - points.sum(-1, dtype=np.int64), other_n - other_points.sum(-1, dtype=np.int64))  # what 255 cut off
    return (low + above) * (100 + percent) >= percent * (n + other_n)


def _profiles(source: DataFrame, size: int, percent: int) -> DataFrame:
    """``(row, id, n, node, point, keys)`` of each of ``source (row, id, text)``; no node without words."""
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]

    def profile(words: np.ndarray) -> tuple:
        s = np.unique(shingles(words, size))
        if len(s) == 0:
            return 0, None, None, None
        node = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "big", signed=True)
        return len(s), node, point(s).tobytes(), cell_keys(s, percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in hashed_words(batch.column(2)):
                found = zip(*(profile(words[a:b]) for a, b in zip(bounds, bounds[1:])))
                ids = [batch.column(i).slice(first, len(bounds) - 1) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, found, types)], names=["row", "id", "n", "node", "point", "keys"])

    kind = source.schema["id"].dataType.simpleString()
    return source.select("row", "id", "text").mapInArrow(run, f"row long, id {kind}, n long, node long, point binary, keys array<long>")


def link_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``size``-word shingles is
    ``percent`` % or more; ``component_id`` is the smallest id that links reach.  Words are
    separated by ASCII white space, and A-Z equals a-z.  A text of fewer words is one
    shingle.  A null or blank text has none and links with nothing: it keeps its own id.
    Repeated rows each give a row; null ids are kept and never name a component unless all
    ids in it are null.  Other columns are ignored.  Sets are told apart by 64-bit hashes.
    """
    source = docs.select(F.xxhash64(text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(source, size, percent).withColumn("place", F.monotonically_increasing_id()), "profiles")
    # Equal sets are one node from here on.  Points and keys are the bulk: they stay where they are, and
    # only the places of surplus copies are listed.
    filled = profiles.where("n > 0")
    firsts = stored(filled.groupBy("node").agg(F.min("place").alias("first"), F.min("row").alias("row"), F.min("id").alias("id")), "firsts")
    copies = stored(filled.select("node", "place").join(firsts, "node").where("place <> first").select("place"), "copies")
    nodes = filled.join(copies, "place", "left_anti").select("node", "n", "point", "keys")
    members = nodes.select(F.explode("keys").alias("key"), "node")
    # Tables that are stored before a join let Spark split a key with very many rows.
    shared = members.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"), F.count("*").alias("members")).where("pivot <> last").drop("last")
    cells = stored(members.join(stored(shared, "shared"), "key"), "cells")

    texts = stored(_texts(source, firsts, cells), "texts")
    links = _verified(texts, _bounded(nodes, cells.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(), percent), size, percent)
    parts = stored(connected_components(links), "components")
    # A group that its pivots have missed would link all to all below; other pivots join it first.
    parts = _joined(parts, _verified(texts, _bounded(nodes, _second_pivots(cells, parts), percent), size, percent))
    # What no pivot has joined is compared with all members of its cells.
    parts = _joined(parts, _verified(texts, _cell_pairs(nodes, cells, parts, percent), size, percent))

    ids = firsts.select("node", "id").join(parts, "node", "left")
    least = stored(ids.where("component is not null").groupBy("component").agg(F.min("id").alias("least")), "least")
    names = stored(ids.join(least, "component", "left").select("node", F.coalesce("least", "id").alias("component_id")), "names")
    return profiles.join(names, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that name their group, one for each, with all their columns.

    Rows with words but without an id are kept, as nothing tells which of them to drop.
    """
    found = link_near_duplicates(docs, size, percent)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("__id"), "left_anti")


def _bounded(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose points leave room for a link."""
    side = nodes.select("node", "n", "point")
    both = pairs.join(side.toDF("a", "n_a", "point_a"), "a").join(side.toDF("b", "n_b", "point_b"), "b")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                left, right = (np.frombuffer(b"".join(f[c]), np.uint8).reshape(-1, GROUPS) for c in ("point_a", "point_b"))
                yield f.loc[may_link(f["n_a"].to_numpy(), left, f["n_b"].to_numpy(), right, percent), ["a", "b"]]

    return both.mapInPandas(run, "a long, b long")


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``parts`` as ``links`` join them."""
    return stored(connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)), "components")


def _with_components(cells: DataFrame, parts: DataFrame) -> DataFrame:
    return cells.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _second_pivots(cells: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs of a pivot and each member of its cell in another component, for crowded cells.

    Each cell draws its own pivot, so a group that meets in many cells is soon hit in one.
    """
    known = _with_components(cells.where(F.col("members") > CROWD), parts)
    drawn = F.min(F.struct(F.xxhash64("key", "node"), "node", "component"))
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), drawn.alias("drawn")).where("low <> high")
    pairs = known.join(stored(mixed.select("key", "drawn"), "drawn"), "key").where("component <> drawn.component")
    return pairs.select(F.least("node", "drawn.node").alias("a"), F.greatest("node", "drawn.node").alias("b")).distinct()


def _cell_pairs(nodes: DataFrame, cells: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs within cells that are in different components and may link.

    A cell is cut into leaves of about ``LEAF`` members, and each pair of leaves is a unit of
    its own, so that a large cell spreads over many tasks.  Only surviving pairs leave a task.
    """
    known = _with_components(cells, parts)
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    mixed = stored(mixed, "mixed")
    leaves = F.ceil(F.col("members") / LEAF).cast("int")
    leaf = F.pmod(F.hash("node"), leaves)
    units = (
        known.join(mixed, "key")
        .join(nodes.select("node", "n", "point"), "node")
        .withColumn("leaf", leaf)
        .withColumn("other", F.explode(F.sequence(F.lit(0), leaves - 1)))
        .select(F.xxhash64("key", F.least("leaf", "other"), F.greatest("leaf", "other")).alias("unit"), "node", "component", "n", "point")
    )

    def compare(f: pd.DataFrame) -> Iterator[pd.DataFrame]:
        node, part, n = (f[c].to_numpy() for c in ("node", "component", "n"))
        if (part == part[0]).all():
            return
        points = np.frombuffer(b"".join(f["point"]), np.uint8).reshape(-1, GROUPS)
        coarse = points.reshape(-1, COARSE, GROUPS // COARSE).sum(-1, dtype=np.int16)
        for i in range(len(f) - 1):
            far = np.flatnonzero((part[i + 1 :] != part[i]) & may_link(n[i], coarse[i], n[i + 1 :], coarse[i + 1 :], percent)) + i + 1
            if len(far):
                far = far[may_link(n[i], points[i], n[far], points[far], percent)]
                yield pd.DataFrame({"a": np.minimum(node[i], node[far]), "b": np.maximum(node[i], node[far])})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last unit of a batch may go on in the next
        for f in frames:
            f = f if rest is None else pd.concat([rest, f], ignore_index=True)
            cuts = np.flatnonzero(np.diff(f["unit"].to_numpy())) + 1
            for begin, end in zip([0, *cuts[:-1]], cuts):
                yield from compare(f.iloc[begin:end])
            rest = f.iloc[cuts[-1] if len(cuts) else 0 :]
        if rest is not None:
            yield from compare(rest)

    return units.repartition("unit").sortWithinPartitions("unit").mapInPandas(run, "a long, b long").distinct()


def _texts(source: DataFrame, firsts: DataFrame, cells: DataFrame) -> DataFrame:
    """``(node, text)`` of each node that shares a cell.  Copies of a text meet before the shuffle."""
    wanted = cells.select("node").distinct().join(firsts.select("node", "row"), "node")
    return source.groupBy("row").agg(F.first("text").alias("text")).join(wanted, "row").select("node", "text")


def _verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts have the similarity, stored."""

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            sides = [[np.unique(shingles(w[b[i] : b[i + 1]], size)) for _, w, b in hashed_words(batch.column(c)) for i in range(len(b) - 1)] for c in ("text_a", "text_b")]
            same = [(100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= percent * (len(x) + len(y)) for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), "links")


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Which documents of the table are near copies of each other, at 90 % of 3-word shingles?"""
    return link_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
