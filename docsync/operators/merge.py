"""Applying a change set to the component tables without a row-level table format.

A merge is an anti-join of the stored table against the feed's keys plus a union of
the upserted rows.  The feed is usually a small fraction of the table, so its keys
are broadcast when their counted size allows; the stored table is then filtered
map-side and never shuffled for the merge itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import KEY_ROW_BYTES, maybe_broadcast
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

UPSERT, DELETE = "UPSERT", "DELETE"


def route_changes(upserts: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``component, nct_id, value, operation_type``: one row per upsert and listed component."""
    parts = [
        upserts.filter(F.array_contains("columns_to_update", F.lit(c))).select(
            F.lit(c).alias("component"), spec.key_col, F.col(c).alias("value"), "operation_type"
        )
        for c in spec.component_cols
    ]
    return parts[0].unionByName(parts[1])


def changes_for(upserts: DataFrame, component: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The upserts touching one component, with only that component's column."""
    return upserts.filter(F.array_contains("columns_to_update", F.lit(component))).select(spec.key_col, component, "operation_type")


def merge_source(upserts: DataFrame, deletions: DataFrame, component: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``nct_id, value, operation``: routed upserts plus every deletion (value NULL).

    Deletions apply to both tables whatever their ``columns_to_update`` lists.
    """
    ups = changes_for(upserts, component, spec).select(spec.key_col, F.col(component).alias("value"), F.lit(UPSERT).alias("operation"))
    dels = deletions.select(spec.key_col, F.lit(None).cast("string").alias("value"), F.lit(DELETE).alias("operation"))
    return ups.unionByName(dels)


def merge_feed(upserts: DataFrame, deletions: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The feeds of both components stacked, with a ``component`` column."""
    parts = [merge_source(upserts, deletions, c, spec).select(F.lit(c).alias("component"), "*") for c in spec.component_cols]
    return parts[0].unionByName(parts[1])


def revert_source(table: DataFrame, feed: DataFrame, value_col: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``nct_id, value, operation``: the feed that undoes ``feed`` once it is merged into ``table``.

    A stored row that the feed removes or overwrites with another text comes back as it was;
    a row that the feed adds is deleted.  Only rows with a key in the feed are looked at.
    """
    k = spec.key_col
    written = F.max(F.when(F.col("operation") == UPSERT, F.struct("value")))
    after = feed.groupBy(k).agg(written.alias("after"))
    before = table.select(k, F.struct(F.col(value_col).alias("value")).alias("before"))
    changed = after.join(before, k, "left").filter(~F.col("before").eqNullSafe(F.col("after")))
    return changed.select(k, F.col("before.value").alias("value"), F.when(F.col("before").isNull(), DELETE).otherwise(UPSERT).alias("operation"))


def apply_changes(table: DataFrame, feed: DataFrame, value_col: str, spec: SnapshotSpec = DEFAULT_SPEC, feed_rows: int | None = None) -> DataFrame:
    """MERGE by key: a DELETE removes the stored row, an UPSERT overwrites or inserts it,
    a DELETE of an absent key does nothing, every other stored row is kept as stored.

    ``feed_rows`` (counted) lets the feed's keys be broadcast so the stored table is
    filtered where it lies.  Idempotent: applying a feed twice equals applying it once.
    """
    k = spec.key_col
    keys = feed.select(k).distinct()
    if feed_rows is not None:
        keys = maybe_broadcast(table.sparkSession, keys, feed_rows, KEY_ROW_BYTES)
    kept = table.select(k, value_col).join(keys, k, "left_anti")
    written = feed.filter(F.col("operation") == UPSERT).select(k, F.col("value").alias(value_col))
    return kept.unionByName(written)
