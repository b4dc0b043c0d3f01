"""From raw documents to training text, in stages that each read what the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.decontamination import drop_contaminated
from docsync.llm.encoding import encode_documents, tokenizer_definition
from docsync.llm.exact_duplicates import DigestIndex, drop_duplicates
from docsync.llm.near_duplicates import keep_one_of_each
from docsync.llm.quality import keep_good_documents
from docsync.session import new_work_dir


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs, DigestIndex(spark, new_work_dir(spark, "digests"), docs.schema["doc_id"].dataType.simpleString()))


def dissimilar_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: 80 % of 5-word shingles or more."""
    return keep_one_of_each(docs)


def unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and what these decode to."""
    encoded = encode_documents(docs, tokenizer_definition())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_text),
    ("exact_duplicates", distinct_text),
    ("near_duplicates", dissimilar_text),
    ("decontamination", unseen_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the table ``documents``; each result is stored for the next one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
