"""Change detection: stored hashes, the key profile, classification and the change set.

The diff never joins document texts.  Source and stored rows are reduced to
``(key, hashes)`` and stacked, and **one** ``groupBy(key)`` (with map-side partial
aggregation) yields, per key, what the source and each stored table hold.  The same
aggregate answers the full outer combination of the two stored tables, the insert /
update / delete classification and the key checks, so the whole comparison costs a
single shuffle of about a hundred bytes per row.  Component texts are joined back
only for the keys that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsync.functions import json as J
from docsync.session import KEY_ROW_BYTES, maybe_broadcast, rows_with_keys
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def upsert_schema(spec: SnapshotSpec = DEFAULT_SPEC) -> T.StructType:
    s = T.StringType()
    return T.StructType(
        [
            T.StructField(spec.key_col, s),
            T.StructField(spec.core_col, s),
            T.StructField(spec.derived_col, s),
            T.StructField(spec.version_col, s),
            T.StructField("operation_type", s),
            T.StructField("core_changed", T.BooleanType()),
            T.StructField("derived_changed", T.BooleanType()),
            T.StructField("columns_to_update", T.ArrayType(s)),
        ]
    )


def deletion_schema(spec: SnapshotSpec = DEFAULT_SPEC) -> T.StructType:
    s = T.StringType()
    return T.StructType(
        [
            T.StructField(spec.key_col, s),
            T.StructField("operation_type", s),
            T.StructField("columns_to_update", T.ArrayType(s)),
        ]
    )


def version_schema(spec: SnapshotSpec = DEFAULT_SPEC) -> T.StructType:
    return T.StructType([T.StructField(spec.version_col, T.StringType())])


@dataclass
class ChangeSet:
    upserts: DataFrame
    deletions: DataFrame
    versions: DataFrame


def hash_component(table: DataFrame, col: str, spec: SnapshotSpec = DEFAULT_SPEC, canonical: bool = True) -> DataFrame:
    """``(key, col_hash)`` for a stored table; the payload text goes no further.

    With ``canonical`` the text is re-spelled canonically before hashing, so stored
    rows written with another member order, spacing or escapes still compare equal.
    """
    value = J.canonical(F.col(col)) if canonical else F.col(col)
    return table.select(spec.key_col, F.md5(value).alias(f"{col}_hash"))


def key_profile(source: DataFrame | None, core: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per key with what the source and each stored table hold for it.

    ``source`` has ``key, document_hash, core_hash, derived_hash`` (or is ``None``);
    ``core`` and ``derived`` are the stored tables.  Output columns: ``n_source``,
    ``n_core``, ``n_derived`` (row counts), ``doc_min``/``doc_max`` (equal unless two
    different documents share the key), the source hashes ``s_core``/``s_derived`` and
    the stored hashes ``t_core``/``t_derived``.  These are of the texts as stored, which are
    not parsed here; see :func:`respelled`.
    """
    k = spec.key_col
    none = F.lit(None).cast("string")
    parts = []
    if source is not None:
        parts.append(
            source.select(
                k,
                F.lit(1).alias("src"), F.lit(0).alias("cor"), F.lit(0).alias("der"),
                F.col("document_hash").alias("doc"),
                F.col("core_hash").alias("s_core"), F.col("derived_hash").alias("s_derived"),
                none.alias("t_core"), none.alias("t_derived"),
            )
        )
    parts.append(
        hash_component(core, spec.core_col, spec, canonical=False).select(
            k, F.lit(0).alias("src"), F.lit(1).alias("cor"), F.lit(0).alias("der"), none.alias("doc"),
            none.alias("s_core"), none.alias("s_derived"), F.col(f"{spec.core_col}_hash").alias("t_core"), none.alias("t_derived"),
        )
    )
    parts.append(
        hash_component(derived, spec.derived_col, spec, canonical=False).select(
            k, F.lit(0).alias("src"), F.lit(0).alias("cor"), F.lit(1).alias("der"), none.alias("doc"),
            none.alias("s_core"), none.alias("s_derived"), none.alias("t_core"), F.col(f"{spec.derived_col}_hash").alias("t_derived"),
        )
    )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(k).agg(
        F.sum("src").alias("n_source"),
        F.sum("cor").alias("n_core"),
        F.sum("der").alias("n_derived"),
        F.min("doc").alias("doc_min"),
        F.max("doc").alias("doc_max"),
        F.max("s_core").alias("s_core"),
        F.max("s_derived").alias("s_derived"),
        F.max("t_core").alias("t_core"),
        F.max("t_derived").alias("t_derived"),
    )


def differs(component: str) -> Column:
    """Over a key profile row: source and table both hold ``core`` or ``derived``, with unequal hashes."""
    return (F.col("n_source") > 0) & (F.col(f"n_{component}") > 0) & ~F.col(f"s_{component}").eqNullSafe(F.col(f"t_{component}"))


def respelled(profile: DataFrame, core: DataFrame, derived: DataFrame, rows: int, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The profile with canonical hashes of the stored texts that differ from the source.

    Such a text may only be spelled otherwise (member order, spacing, escapes).  Equal hashes need
    no second look, so unchanged texts in canonical spelling are never parsed.  ``rows`` is the
    number of keys with a difference.
    """
    k = spec.key_col
    for table, col, component in ((core, spec.core_col, "core"), (derived, spec.derived_col, "derived")):
        unequal = profile.filter(differs(component)).select(k)
        again = hash_component(rows_with_keys(table.select(k, col), unequal, k, rows), col, spec).withColumnRenamed(f"{col}_hash", "again")
        again = maybe_broadcast(profile.sparkSession, again, rows)
        profile = profile.join(again, k, "left").withColumn(f"t_{component}", F.coalesce("again", f"t_{component}")).drop("again")
    return profile


def problem_expr(spec: SnapshotSpec = DEFAULT_SPEC) -> Column:
    """Over a key profile row: the problem its key has, or NULL."""
    k = F.col(spec.key_col)
    return (
        F.when(k.isNull() & (F.col("n_source") > 0), F.lit("MISSING"))
        .when(F.col("doc_min") != F.col("doc_max"), F.lit("REPEATED"))
        .when(k.isNull(), F.lit("STORED_NULL"))
        .when((F.col("n_core") > 1) | (F.col("n_derived") > 1), F.lit("STORED_REPEATED"))
    )


def key_problems(profile: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys that make a diff meaningless: ``(nct_id, problem)``.

    Problems: ``MISSING`` (export document without a key), ``REPEATED`` (two different
    export documents under one key), ``STORED_NULL`` and ``STORED_REPEATED`` (a null or
    repeated key in a stored table).
    """
    return profile.select(spec.key_col, problem_expr(spec).alias("problem")).filter(F.col("problem").isNotNull())


def operation_expr() -> Column:
    """Over a key profile row: ``INSERT``, ``UPDATE``, ``DELETE`` or NULL (no change)."""
    in_source, in_core, in_derived = F.col("n_source") > 0, F.col("n_core") > 0, F.col("n_derived") > 0
    core_changed = ~in_core | ~F.col("s_core").eqNullSafe(F.col("t_core"))
    derived_changed = ~in_derived | ~F.col("s_derived").eqNullSafe(F.col("t_derived"))
    return (
        F.when(in_source & ~in_core & ~in_derived, F.lit(INSERT))
        .when(in_source & (core_changed | derived_changed), F.lit(UPDATE))
        .when(~in_source, F.lit(DELETE))
    )


def _listed(core: Column, derived: Column, spec: SnapshotSpec) -> Column:
    return F.array_compact(F.array(F.when(core, F.lit(spec.core_col)), F.when(derived, F.lit(spec.derived_col))))


def classify(profile: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Every key of the profile with its operation.

    ``in_source, in_core, in_derived`` tell where the key is.  For a source key:
    ``INSERT`` when no table holds it, ``UPDATE`` when a component differs from its
    stored hash or its table lacks the key, else NULL (no change).  For a stored key
    absent from the source: ``DELETE`` listing the tables that hold it.  ``document_hash`` leads
    to the source document.
    """
    in_source = F.col("n_source") > 0
    in_core = F.col("n_core") > 0
    in_derived = F.col("n_derived") > 0
    core_changed = F.when(in_source, ~in_core | ~F.col("s_core").eqNullSafe(F.col("t_core"))).otherwise(in_core)
    derived_changed = F.when(in_source, ~in_derived | ~F.col("s_derived").eqNullSafe(F.col("t_derived"))).otherwise(in_derived)
    op = (
        F.when(F.col("in_source") & ~F.col("in_core") & ~F.col("in_derived"), F.lit(INSERT))
        .when(F.col("in_source") & (F.col("core_changed") | F.col("derived_changed")), F.lit(UPDATE))
        .when(~F.col("in_source"), F.lit(DELETE))
    )
    return (
        profile.select(
            spec.key_col,
            in_source.alias("in_source"),
            in_core.alias("in_core"),
            in_derived.alias("in_derived"),
            core_changed.alias("core_changed"),
            derived_changed.alias("derived_changed"),
            F.col("doc_min").alias("document_hash"),
        )
        .withColumn("operation_type", op)
        .withColumn("columns_to_update", _listed(F.col("core_changed"), F.col("derived_changed"), spec))
    )


def combine_targets(core: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Full outer pairing of the two stored tables by key, texts exactly as stored."""
    k = spec.key_col
    c = core.select(k, spec.core_col, F.lit(True).alias("in_core"))
    d = derived.select(k, spec.derived_col, F.lit(True).alias("in_derived"))
    return c.join(d, k, "full_outer").select(
        k,
        spec.core_col,
        spec.derived_col,
        F.coalesce("in_core", F.lit(False)).alias("in_core"),
        F.coalesce("in_derived", F.lit(False)).alias("in_derived"),
    )


def upserts_from(
    classified: DataFrame,
    keyed: DataFrame,
    spec: SnapshotSpec = DEFAULT_SPEC,
    changed_rows: int | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """The upsert rows with all three components, cut from the source documents that changed.

    Documents are found by the hash of their text, so unchanged ones are neither parsed nor
    moved.  ``changed_rows`` (at least the number of upserts) lets their list be broadcast;
    past the threshold it is a shuffle join.  ``dedupe`` is needed where a text occurs more than
    once: each key then gets it once, also where several keys have the same text.
    """
    k = spec.key_col
    changed = classified.filter(F.col("operation_type").isin(INSERT, UPDATE)).select(
        k, "document_hash", "operation_type", "core_changed", "derived_changed", "columns_to_update"
    )
    if changed_rows is not None:
        changed = maybe_broadcast(keyed.sparkSession, changed, changed_rows, 2 * KEY_ROW_BYTES)
    texts = keyed.select(F.md5("study_record").alias("document_hash"), "study_record")
    found = texts.join(changed, "document_hash")
    if dedupe:
        found = found.dropDuplicates([k, "document_hash"])
    doc = F.col("__doc")
    parsed = found.withColumn("__doc", J.parse(F.col("study_record")))
    return parsed.select(
        k,
        J.core_text(doc, spec).alias(spec.core_col),
        J.derived_text(doc, spec).alias(spec.derived_col),
        J.envelope_text(doc, spec).alias(spec.version_col),
        "operation_type", "core_changed", "derived_changed", "columns_to_update",
    )


def deletions_from(classified: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    return classified.filter(F.col("operation_type") == DELETE).select(
        spec.key_col, "operation_type", "columns_to_update"
    )


def version_metadata(split: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The distinct version envelopes (canonical text, so distinct as JSON values)."""
    return split.select(spec.version_col).distinct()


def diff_rows(classified: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys needing work: ``nct_id, operation_type, core_changed, derived_changed, columns_to_update``."""
    return classified.filter(F.col("operation_type").isNotNull()).select(
        spec.key_col, "operation_type", "core_changed", "derived_changed", "columns_to_update"
    )
