"""Differences between two JSON documents: smallest merge patches, and changed fields.

Both follow a document to any depth, which no SQL expression can.  They run as vectorised helpers
on pairs of texts that Spark has already found to differ.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from docsync.functions import json as J
from docsync.session import maybe_broadcast
from docsync.spec import DEFAULT_SPEC, SnapshotSpec


class NoPatch(ValueError):
    """No merge patch leads from one value to the other, as a patch cannot set a member to null."""


def canonical_text(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _added(value: object) -> object:
    """``value`` as a patch that makes it from nothing."""
    if value is None:
        raise NoPatch
    return {name: _added(x) for name, x in value.items()} if isinstance(value, dict) else value


def smallest_patch(old: object, new: object) -> object:
    """The merge patch (RFC 7386) from ``old`` to ``new`` that can spare no member at any depth."""
    if not isinstance(new, dict) or not isinstance(old, dict):
        return _added(new)
    patch: dict = {name: None for name in old if name not in new}
    for name, value in new.items():
        if name not in old:
            patch[name] = _added(value)
        elif canonical_text(old[name]) != canonical_text(value):
            patch[name] = smallest_patch(old[name], value)
    return patch


@pandas_udf(T.StringType())
def merge_patch_between(old: pd.Series, new: pd.Series) -> pd.Series:
    """The text of the smallest patch; null where there is none."""

    def patch(a: str, b: str) -> str | None:
        try:
            return canonical_text(smallest_patch(json.loads(a), json.loads(b)))
        except NoPatch:
            return None

    return pd.Series([patch(a, b) for a, b in zip(old, new)], dtype=object)


def _fields(value: object, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(value, dict) and value:
        for name, member in value.items():
            yield from _fields(member, f"{path}/{name.replace('~', '~0').replace('/', '~1')}")
    elif path:
        yield path, canonical_text(value)


@pandas_udf(T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("path", "old_value", "new_value")])))
def changed_fields(old: pd.Series, new: pd.Series) -> pd.Series:
    """The fields that only one of two documents has, or that differ, by JSON Pointer."""

    def differences(a: str, b: str) -> list[dict]:
        before, after = (dict(_fields(json.loads(x))) for x in (a, b))
        return [{"path": p, "old_value": before.get(p), "new_value": after.get(p)} for p in sorted(before.keys() | after.keys()) if before.get(p) != after.get(p)]

    return pd.Series([differences(a, b) for a, b in zip(old, new)])


def patch_feed(upserts: DataFrame, deletions: DataFrame, stored: dict[str, DataFrame], spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``component, nct_id, operation, value``: how a mirror of the stored tables follows a change set.

    ``INSERT`` and ``REPLACE`` carry a whole component, ``PATCH`` the smallest merge patch and
    ``DELETE`` nothing.  ``stored`` has the table of each component; only its changed rows are read
    any further.  A component is replaced where no patch leads to it.
    """
    k, parts, spark = spec.key_col, [], upserts.sparkSession
    n_upserts, gone = upserts.count(), maybe_broadcast(spark, deletions.select(k), deletions.count())
    for component, table in stored.items():
        feed = upserts.filter(F.array_contains("columns_to_update", F.lit(component))).select(k, F.col(component).alias("new"))
        old = table.select(k, F.col(component).alias("old")).join(maybe_broadcast(spark, feed.select(k), n_upserts), k, "left_semi")
        written = feed.join(old, k, "left").withColumn("patch", F.when(F.col("old").isNotNull(), merge_patch_between(F.coalesce("old", F.lit("{}")), "new")))
        operation = F.when(F.col("old").isNull(), "INSERT").when(F.col("patch").isNull(), "REPLACE").otherwise("PATCH")
        parts.append(written.select(F.lit(component).alias("component"), k, operation.alias("operation"), F.coalesce("patch", "new").alias("value")))
        removed = table.select(k).join(gone, k, "left_semi")
        parts.append(removed.select(F.lit(component).alias("component"), k, F.lit("DELETE").alias("operation"), F.lit(None).cast("string").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def apply_patch(text: str | Column, patch: str | Column) -> Column:
    """A document merged with a patch, both given as text."""
    from docsync.operators.rebuild import merge_patch_texts

    return J.canonical(merge_patch_texts(F.col(text) if isinstance(text, str) else text, F.col(patch) if isinstance(patch, str) else patch, F.lit(None).cast("string")))
