"""Loose JSON and JSON-lines files from a landing folder: validate, quarantine, ingest.

Files arrive as rows ``file_path, delivery_id, arrived_at, content`` (see
:func:`read_landing_folder` for real files).  Each file is validated exactly, with the
first reason that applies: ``EMPTY``, ``INVALID_JSON``, ``TRAILING_CONTENT``,
``DUPLICATE_MEMBER``, ``MISSING_KEY``.  Validation is a vectorised pandas UDF per
Arrow batch of files: the strict decoder tells a repeated member apart from other
syntax errors, which Spark's own parsers cannot.  Everything around it (splitting
JSON-lines files, keys, dedupe) stays in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from docsync.functions import json as J
from docsync.session import distinct_rows
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

EMPTY, INVALID, TRAILING, DUPLICATE, MISSING_KEY = "EMPTY", "INVALID_JSON", "TRAILING_CONTENT", "DUPLICATE_MEMBER", "MISSING_KEY"
WHITESPACE = " \t\n\r"
KEY_MEMBERS = ("protocolSection", "identificationModule", "nctId")


class _Repeated(Exception):
    pass


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def document_reason(text: str, key_members: tuple[str, ...] = KEY_MEMBERS) -> str | None:
    """The first reason one document text is unusable, or None.  Without ``key_members`` it needs no key."""
    if text.strip(WHITESPACE) == "":
        return EMPTY
    body = text.lstrip(WHITESPACE)
    if not body.startswith("{"):
        return INVALID
    repeated = []

    def pairs(items):
        names = [k for k, _ in items]
        if len(set(names)) != len(names):
            repeated.append(True)
        return dict(items)

    decoder = json.JSONDecoder(object_pairs_hook=pairs, parse_constant=_reject_constant)
    try:
        value, end = decoder.raw_decode(body)
    except ValueError:
        return INVALID
    if body[end:].strip(WHITESPACE):
        return TRAILING
    if repeated:
        return DUPLICATE
    if not key_members:
        return None
    node = value
    for name in key_members:
        node = node.get(name) if isinstance(node, dict) else None
    if not isinstance(node, str):
        return MISSING_KEY
    return None


def file_reason(content: str | None, lines: bool, key_members: tuple[str, ...] = KEY_MEMBERS) -> str | None:
    """A ``.json`` file is one document; a ``.jsonl`` file takes its first bad line's reason."""
    if content is None:
        return EMPTY
    if not lines:
        return document_reason(content, key_members)
    docs = [ln for ln in content.split("\n") if ln.strip(WHITESPACE)]
    if not docs:
        return EMPTY
    for ln in docs:
        reason = document_reason(ln, key_members)
        if reason is not None:
            return reason
    return None


@pandas_udf(T.StringType())
def landing_reason(path: pd.Series, content: pd.Series) -> pd.Series:
    return pd.Series([file_reason(c, p.endswith(".jsonl")) for p, c in zip(path, content)])


@pandas_udf(T.StringType())
def syntax_reason(path: pd.Series, content: pd.Series) -> pd.Series:
    """As :func:`landing_reason`, for documents that need no key."""
    return pd.Series([file_reason(c, p.endswith(".jsonl"), ()) for p, c in zip(path, content)], dtype=object)


def is_json_file(path_col: str = "file_path"):
    return F.col(path_col).endswith(".json") | F.col(path_col).endswith(".jsonl")


def checked_files(files: DataFrame, dedupe: bool = True) -> DataFrame:
    """JSON and JSON-lines files (identical rows once) with a ``reason`` column (NULL = good)."""
    rows = files.filter(is_json_file())
    if dedupe:
        rows = distinct_rows(rows)
    return rows.withColumn("reason", landing_reason(F.col("file_path"), F.col("content")))


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("file_path", "arrived_at", "reason")


def document_texts():
    """The documents of a file: its non-blank lines, or all of it when it is one document."""
    lines = F.filter(F.split("content", "\n"), lambda ln: F.trim(ln, F.lit(WHITESPACE)) != F.lit(""))
    return F.when(F.col("file_path").endswith(".jsonl"), lines).otherwise(F.array("content"))


def documents(checked: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per document of a good file: ``source_file, arrived_at, delivery_id,
    ordinal, nct_id, study_record`` (ordinal counts non-blank lines, 1 for ``.json``)."""
    good = checked.filter(F.col("reason").isNull())
    rows = good.select("file_path", "arrived_at", "delivery_id", F.posexplode(document_texts()).alias("pos", "study_record"))
    parsed = rows.withColumn("__doc", J.parse(F.col("study_record")))
    return parsed.select(
        F.col("file_path").alias("source_file"),
        "arrived_at",
        "delivery_id",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        J.get_string(F.col("__doc"), spec.key_path).alias(spec.key_col),
        "study_record",
    )


def ingest(files: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(documents of good files, quarantine list) for a batch of landing files."""
    checked = checked_files(files)
    return documents(checked, spec), quarantine(checked)


class BadFilesError(ValueError):
    pass


def scan_documents(files: DataFrame) -> DataFrame:
    """``source_file, study_record`` for every document; fails naming every malformed file.

    Unlike :func:`ingest`, a document without a key is not an error here.
    """
    rows = files.filter(is_json_file())
    bad = rows.select("file_path", syntax_reason("file_path", "content").alias("reason")).filter("reason is not null").distinct()
    names = [f"{r['file_path']} ({r['reason']})" for r in bad.orderBy("file_path").toLocalIterator()]
    if names:
        raise BadFilesError("malformed files: " + ", ".join(names))
    return distinct_rows(rows).select(F.col("file_path").alias("source_file"), F.explode(document_texts()).alias("study_record"))


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Real files under ``landing/d<delivery>/<name>`` as landing rows.

    ``arrived_at`` is the file's modification time and ``delivery_id`` comes from the
    folder name.  Zero-byte files are listed separately by the file system because the
    binary reader skips them; they come back with empty content.
    """
    binary = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    rows = binary.select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", r"/d([0-9]+)/[^/]*$", 1).cast("bigint").alias("delivery_id"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("length").alias("byte_size"),
        F.col("content").cast("string").alias("content"),
    )
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        if st.getLen() == 0:
            p = st.getPath().toString()
            empty.append((p, None, None, 0, ""))
    if not empty:
        return rows
    extra = spark.createDataFrame(empty, LANDING_SCHEMA).withColumn(
        "delivery_id", F.regexp_extract("file_path", r"/d([0-9]+)/[^/]*$", 1).cast("bigint")
    )
    return rows.unionByName(extra)
