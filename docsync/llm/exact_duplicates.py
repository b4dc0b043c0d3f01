"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  New documents meet it in a
sort-merge join for which only the new digests move, and digests that it lacks are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.session import new_work_dir


class DigestIndex:
    """The digests of all texts seen so far, each with the id of the document that stays."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        """Opens the index at ``path``, or makes it with so many buckets (default: the
        session's shuffle partitions).  An existing index keeps the number that it was made with."""
        self.spark, self.path = spark, path
        made_with = f"{path.rstrip('/')}_buckets"
        try:
            known = spark.read.schema("buckets int").parquet(made_with).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            known = None
        self.buckets = known.buckets if known else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not known:
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.mode("append").parquet(made_with)
        self.table = f"digests_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> None:
        """Adds those of ``groups (text_sha256, keep_id)`` whose digest is not there yet."""
        new = groups.select("text_sha256", "keep_id").join(self.read().select("text_sha256").hint("merge"), "text_sha256", "left_anti")
        rows = new.repartition(self.buckets, "text_sha256")
        rows.write.mode("append").format("parquet").bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").option("path", self.path).saveAsTable(self.table)


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def find_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs (doc_id, text)``.

    Of equal texts the largest id stays, unless the index knows the text from an earlier
    batch: then that batch's document does.  ``group_size`` counts the rows of this batch.
    A batch that is given again gets the same answer.  Repeated rows of the id that stays
    are all marked as kept; a group without any id is kept under a null ``keep_id``.
    """
    digests = docs.select("doc_id", text_digest("text").alias("text_sha256"))
    groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(groups)
    known = groups.drop("keep_id").join(index.read().hint("merge"), "text_sha256")
    return digests.join(known, "text_sha256").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns."""
    kept = find_duplicates(docs, index).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest")).distinct()
    marked = docs.withColumn("__text", text_digest("text"))
    stay = marked.join(kept, (F.col("__text") == F.col("__digest")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
    return stay.dropDuplicates(["doc_id", "__text"]).drop("__text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_duplicates(docs, DigestIndex(spark, new_work_dir(spark, "digests"), docs.schema["doc_id"].dataType.simpleString()))
