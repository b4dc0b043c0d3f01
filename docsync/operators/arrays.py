"""The long-form route through the unordered arrays: unpivot, explode, sort, pivot, attach.

The main path sorts arrays in place inside each document (no shuffle).  This route
does the same work as grouped DataFrame operations, one row per array or element, for
auditing and to cross-check the in-place normalisation.  Grouping is per document and
array path, so no group outgrows one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators.documents import DOC, parsed
from docsync.spec import DEFAULT_SPEC, PIVOT_NAMES, SnapshotSpec


def array_path_names(spec: SnapshotSpec = DEFAULT_SPEC) -> list[str]:
    return [f"{m}.{a}" for m, a, _k in spec.array_paths]


def extract_arrays(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, min_elements: int = 2) -> DataFrame:
    """``data_source, nct_id, array_path, array_data`` for every array of ``min_elements``
    or more elements, in one scan (no per-path union)."""
    d = parsed(keyed)
    entries = F.array(
        *[
            F.struct(F.lit(f"{m}.{a}").alias("array_path"), J.get(F.col(DOC), f"$.{spec.section}.{m}.{a}").alias("v"))
            for m, a, _k in spec.array_paths
        ]
    )
    rows = d.select(spec.key_col, F.inline(entries))
    return rows.filter(F.size(J.as_array(F.col("v"))) >= min_elements).select(
        F.lit("source").alias("data_source"), spec.key_col, "array_path", J.text(F.col("v")).alias("array_data")
    )


def explode_elements(arrays: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per element: ``data_source, nct_id, array_path, position, array_element``."""
    rows = arrays.select("data_source", spec.key_col, "array_path", F.posexplode(J.as_array(J.parse(F.col("array_data")))))
    return rows.select("data_source", spec.key_col, "array_path", F.col("pos").cast("int").alias("position"), J.text(F.col("col")).alias("array_element"))


def element_sort_key(elements: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC):
    """Sort struct per element: (key missing, key JSON text, element canonical text)."""
    e = J.parse(F.col("array_element"))
    key = None
    for array, name in spec.array_keys:
        k = J.get(e, f"$.{name}")
        cond = F.col("array_path").endswith(f".{array}")
        key = F.when(cond, k) if key is None else key.when(cond, k)
    return F.struct(key.isNull().alias("missing"), J.text(key).alias("k"), J.text(e).alias("t"))


def sorted_arrays(elements: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Per ``(data_source, nct_id, array_path)``: the elements as one JSON array, sorted."""
    keyed = elements.select("data_source", spec.key_col, "array_path", element_sort_key(elements, spec).alias("s"))
    grouped = keyed.groupBy("data_source", spec.key_col, "array_path").agg(F.array_sort(F.collect_list("s")).alias("s"))
    text = F.concat(F.lit("["), F.array_join(F.transform("s", lambda x: x["t"]), ","), F.lit("]"))
    return grouped.select("data_source", spec.key_col, "array_path", text.alias("sorted_array_json"))


def pivot_arrays(sorted_df: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per document, one column per array path (NULL where it has none)."""
    paths = array_path_names(spec)
    wide = sorted_df.groupBy(spec.key_col).pivot("array_path", paths).agg(F.first("sorted_array_json"))
    return wide.select(spec.key_col, *[F.col(f"`{p}`").alias(PIVOT_NAMES.get(p, p.replace(".", "_"))) for p in paths])


def attach_sorted_arrays(keyed: DataFrame, pivoted: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Rebuild each document's derived component from the pivoted sorted arrays,
    keeping an array as it is where no sorted form exists."""
    paths = array_path_names(spec)
    names = {p: PIVOT_NAMES.get(p, p.replace(".", "_")) for p in paths}
    joined = parsed(keyed).join(pivoted, spec.key_col, "left")
    replace = {p: F.col(names[p]) for p in paths}
    return joined.select(spec.key_col, J.derived_text(F.col(DOC), spec, replace=replace).alias(spec.derived_col))
