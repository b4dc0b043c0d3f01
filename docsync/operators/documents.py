"""Row-local document operators: key, bucket, the three components and their hashes.

Each function is a projection over a DataFrame of documents; none of them shuffles.
The document text is parsed once per row (``_doc``) and every component is cut from
that one variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

DOC = "__doc"


def parsed(docs: DataFrame, text_col: str = "study_record") -> DataFrame:
    """Add the parsed document as a variant column (NULL when it does not parse)."""
    return docs.withColumn(DOC, J.parse(F.col(text_col)))


def with_key(members: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``source_file, nct_id, study_record`` from export documents, text kept whole."""
    d = parsed(members.select(F.col("member_path").alias("source_file"), F.col("content").alias("study_record")))
    return d.select("source_file", J.document_key(F.col(DOC), spec).alias(spec.key_col), "study_record")


def bucket_of(key, spec: SnapshotSpec = DEFAULT_SPEC):
    """The storage bucket of a key: its ``NCT`` + four digits prefix, else ``other``."""
    prefix = F.regexp_extract(key, spec.bucket_pattern, 1)
    return F.when(key.isNotNull() & (prefix != ""), prefix).otherwise(F.lit(spec.other_bucket))


def with_bucket(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    return keyed.withColumn("bucket", bucket_of(F.col(spec.key_col), spec))


def core_component(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    d = parsed(keyed)
    return d.select(spec.key_col, J.core_text(F.col(DOC), spec).alias(spec.core_col))


def drop_volatile(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    d = parsed(keyed)
    return d.select(spec.key_col, J.section_text(F.col(DOC), spec, normalize=False).alias("derived_section"))


def normalize_derived(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, sort_arrays: bool = True) -> DataFrame:
    d = parsed(keyed)
    return d.select(spec.key_col, J.derived_text(F.col(DOC), spec, sort_arrays).alias(spec.derived_col))


def version_envelope(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    d = parsed(keyed)
    return d.select(spec.key_col, J.envelope_text(F.col(DOC), spec).alias(spec.version_col))


def fingerprints(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, also: tuple[str, ...] = ()) -> DataFrame:
    """What a comparison needs to know of each document, without its texts.

    The columns ``also``, the key, ``is_document`` (exactly one JSON object), ``document_hash`` (of
    the text as it is), ``core_hash`` and ``derived_hash`` (of the canonical components), the
    version component and its stamp.
    """
    d, doc = parsed(keyed), F.col(DOC)
    return d.select(
        *also,
        spec.key_col,
        J.is_single_object(F.col("study_record"), doc).alias("is_document"),
        F.md5("study_record").alias("document_hash"),
        F.md5(J.core_text(doc, spec)).alias("core_hash"),
        F.md5(J.derived_text(doc, spec)).alias("derived_hash"),
        J.envelope_text(doc, spec).alias(spec.version_col),
        J.version_stamp(doc, spec).alias("version_stamp"),
    )


def split_columns(spec: SnapshotSpec = DEFAULT_SPEC) -> list[str]:
    return [spec.key_col, spec.core_col, spec.derived_col, spec.version_col, "core_hash", "derived_hash", "version_hash"]


def split_components(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Key, the three canonical components and the MD5 of each."""
    d = parsed(keyed)
    doc = F.col(DOC)
    texts = d.select(
        spec.key_col,
        J.core_text(doc, spec).alias(spec.core_col),
        J.derived_text(doc, spec).alias(spec.derived_col),
        J.envelope_text(doc, spec).alias(spec.version_col),
    )
    return texts.select(
        "*",
        F.md5(spec.core_col).alias("core_hash"),
        F.md5(spec.derived_col).alias("derived_hash"),
        F.md5(spec.version_col).alias("version_hash"),
    )
