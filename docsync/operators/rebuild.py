"""Rebuilding whole documents from the stored component tables.

Merging one JSON document into another as an RFC 7386 patch, where the patch is a
column rather than a constant, has no depth bound and therefore no SQL expression;
it runs as a plain Python UDF on rows that Spark has already paired by key.  Arrow would hand
a task ten thousand whole documents at once; this way it holds a hundred, whatever the table's size.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsync.functions import json as J
from docsync.operators import changes as C
from docsync.operators import checks as K
from docsync.spec import DEFAULT_SPEC, SnapshotSpec


def merge_patch_value(target, patch):
    """RFC 7386: an object patch merges member by member, null removes, else replaces."""
    if not isinstance(patch, dict):
        return patch
    out = dict(target) if isinstance(target, dict) else {}
    for name, value in patch.items():
        if value is None:
            out.pop(name, None)
        else:
            out[name] = merge_patch_value(out.get(name), value)
    return out


@F.udf(T.StringType(), useArrow=False)
def merge_patch_texts(target: str | None, patch1: str | None, patch2: str | None) -> str:
    """``target`` merged with ``patch1`` then ``patch2`` (each JSON text or NULL = skip)."""
    doc = json.loads(target) if target is not None else {}
    for patch in (patch1, patch2):
        if patch is not None:
            doc = merge_patch_value(doc, json.loads(patch))
    return json.dumps(doc, ensure_ascii=False)


def latest_stamp(run_log: DataFrame, table_name: str = "derived_records", spec: SnapshotSpec = DEFAULT_SPEC) -> str | None:
    """The version stamp of the latest run-log row of ``table_name`` that records one."""
    stamp = F.try_element_at("properties", F.lit(spec.prop("version-holder")))
    row = (
        run_log.filter((F.col("table_name") == table_name) & stamp.isNotNull())
        .select(stamp.alias("s"), "committed_at")
        .orderBy(F.desc("committed_at"), F.desc("s"))
        .first()
    )
    return None if row is None else row["s"]


def reconstruct_documents(core: DataFrame, derived: DataFrame, run_log: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One full document per stored key: core, merged with the derived component and
    then with the last recorded stamp where the derived table holds the key."""
    K.require_unique_keys(core, "core_records", spec)
    K.require_unique_keys(derived, "derived_records", spec)
    stamp = latest_stamp(run_log, "derived_records", spec)
    envelope = json.dumps({spec.section: {spec.misc_module: {spec.version_member: stamp}}}) if stamp is not None else None
    paired = C.combine_targets(core, derived, spec)
    stamp_patch = F.when(F.col("in_derived"), F.lit(envelope).cast("string"))
    merged = merge_patch_texts(F.col(spec.core_col), F.col(spec.derived_col), stamp_patch)
    return paired.select(spec.key_col, J.canonical(merged).alias("document"))
