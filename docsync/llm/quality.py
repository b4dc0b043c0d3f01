"""A quality classifier learned from trusted positives and unlabelled text.

Negative examples are never read.  The share of good texts (the class prior) tells how much
of the unlabelled risk the positives explain; what remains is the risk on bad texts, which
may not fall below zero (the non-negative estimator for positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.storage import stored
from docsync.llm.words import hashed_words, shingles

#: Scores from here on predict a good text.
THRESHOLD = 0.7
#: Rows of each kind that a model is fitted on; scoring covers all rows.
TRAINING_ROWS = 40_000

#: Shares of a text's bytes, by the bytes they count.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "shouts": b"!",
    "bars": b"|<>{}[]=\\/_",
    "signs": b"#$%&*+@^~`",
    "breaks": b"\n",
}
FEATURES = [*BYTE_CLASSES, "word_length", "words", "distinct_words", "repeated_words", "distinct_runs", "commonest_word"]

_CLASS = np.full(256, len(BYTE_CLASSES), np.int64)
for _i, _members in enumerate(BYTE_CLASSES.values()):
    _CLASS[list(_members)] = _i


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text.  Null, empty and blank texts have zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for first, words, bounds in hashed_words(texts):
        for i in range(len(bounds) - 1):
            w = words[bounds[i] : bounds[i + 1]]
            if len(w) == 0:
                continue
            text = data[offsets[first + i] : offsets[first + i + 1]]
            classes = np.bincount(_CLASS[text], minlength=len(BYTE_CLASSES) + 1)[:-1]
            counts = np.unique(w, return_counts=True)[1]
            runs = shingles(w, 3)
            out[first + i] = [
                *np.sqrt(classes / len(text)),
                min(len(text) / len(w), 30) / 10,
                min(np.log1p(len(w)), 8) / 8,
                # Long texts repeat words by nature: a power of the length takes that out.
                len(counts) / len(w) ** 0.9,
                np.mean(w[1:] == w[:-1]) if len(w) > 1 else 0,
                len(np.unique(runs)) / len(runs),
                counts.max() / len(w) if len(w) > 20 else 0,
            ]
    return out


def with_features(docs: DataFrame, text_col: str = "text", name: str = "quality_features") -> DataFrame:
    """``docs`` with a further column, which has the features of the text."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(at))
            features = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, features], names=[*batch.schema.names, name])
        pa.default_memory_pool().release_unused()  # the process waits for other tasks

    schema = docs.select("*", F.lit(None).cast("array<double>").alias(name)).schema
    return docs.mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features; the last weight is the intercept."""

    mean: list[float]
    scale: list[float]
    weights: list[float]

    def score(self, features: str | Column = "quality_features") -> Column:
        """The chance, from 0 to 1, that a text is good."""
        x = F.col(features) if isinstance(features, str) else features
        total = F.lit(self.weights[-1])
        for i, (m, s, w) in enumerate(zip(self.mean, self.scale, self.weights)):
            z = F.greatest(F.lit(-6.0), F.least(F.lit(6.0), (x[i] - m) / s))
            total = total + z * w
        return 1 / (1 + F.exp(-total))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05) -> QualityModel:
    """Minimises the non-negative risk of a linear model under the logistic loss."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    good, all_ = (np.c_[np.clip((x - mean) / scale, -6, 6), np.ones(len(x))] for x in (positives, unlabelled))
    w = np.zeros(good.shape[1])
    moment, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p_good, p_all = (1 / (1 + np.exp(-x @ w)) for x in (good, all_))
        as_bad = lambda p: -np.log(np.maximum(1 - p, 1e-12)).mean()
        bad_risk = as_bad(p_all) - prior * as_bad(p_good)
        bad_slope = all_.T @ p_all / len(all_) - prior * good.T @ p_good / len(good)
        # A negative risk on bad texts is overfitting: only that part is undone then.
        slope = prior * good.T @ (p_good - 1) / len(good) + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += 1e-4 * w[:-1]
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean.tolist(), scale.tolist(), w.tolist())


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents from which no label is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """A model from ``docs (doc_id, text)`` and the audited sample ``labels``.

    Good texts among the labelled rows outside the held-out quarter are the positives; their
    share of these rows estimates the prior.  The unlabelled text comes from all documents,
    whatever label they may have.  At most ``rows`` of either are used, in the order of a hash of
    the id, and only these have their features computed.  Without documents all scores are even.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    audited = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good")).join(ids, "doc_id", "left_semi")
    picked = (
        audited.orderBy(*order).limit(rows).select("doc_id", "good")
        .unionByName(ids.orderBy(F.desc(order[0]), "doc_id").limit(rows).select("doc_id", F.lit(None).cast("boolean").alias("good")))
    )
    # No more than twice ``rows`` ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(stored(picked, "picked")), "doc_id")
    sample = with_features(texts).select("good", "quality_features").toPandas()
    if sample.empty:
        return QualityModel([0.0] * len(FEATURES), [1.0] * len(FEATURES), [0.0] * (len(FEATURES) + 1))
    features, known = np.stack(sample["quality_features"].to_numpy()), sample["good"].notna().to_numpy()
    good = sample["good"].eq(True).to_numpy(bool)
    if not good.any():
        raise ValueError("no labelled good text to learn from")
    return fit(features[good], features[~known], float(good.sum() / known.sum()))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs (doc_id, text)``.

    Null and empty texts are scored too.  Repeated rows and null ids each give a row; other
    columns are ignored.  An empty ``docs`` gives an empty result; documents of which none has
    a good label to learn from are an error.
    """
    score = train(docs, labels).score()
    featured = with_features(docs.select("doc_id", "text")).drop("text")
    return featured.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns."""
    model, name = train(docs, labels), "__quality_features"
    return with_features(docs, name=name).where(model.score(name) >= THRESHOLD).drop(name)


def document_quality(spark, folder: str) -> DataFrame:
    """How good is each document, judged by a model that learned from other documents?"""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
