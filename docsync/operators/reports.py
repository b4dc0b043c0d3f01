"""Small labelled reports over change sets, tables and the run log.

Each report aggregates first (map-side partial aggregation), so whatever the input
size only a handful of rows reach the final, single-partition step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.spec import DEFAULT_SPEC, SnapshotSpec


def _lists(col: str):
    return F.array_contains(F.col("columns_to_update"), F.lit(col))


def change_counts(upserts: DataFrame, deletions: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Always four rows: core upserts, derived upserts, deletions and total upserts."""
    u = upserts.agg(
        F.count_if(_lists(spec.core_col)).alias("core"),
        F.count_if(_lists(spec.derived_col)).alias("derived"),
        F.count(F.lit(1)).alias("total"),
    )
    d = deletions.agg(F.count(F.lit(1)).alias("deletions"))
    both = u.crossJoin(d)  # one row on each side
    return both.select(
        F.inline(
            F.array(
                F.struct(F.lit("CORE UPSERTS").alias("type"), F.col("core").cast("bigint").alias("count")),
                F.struct(F.lit("DERIVED UPSERTS").alias("type"), F.col("derived").cast("bigint").alias("count")),
                F.struct(F.lit("DELETIONS").alias("type"), F.col("deletions").cast("bigint").alias("count")),
                F.struct(F.lit("TOTAL UPSERTS").alias("type"), F.col("total").cast("bigint").alias("count")),
            )
        )
    )


def with_share(counts: DataFrame, count_col: str = "record_count") -> DataFrame:
    """Add ``percentage``: each group's share of the total, rounded half away from zero
    to two places, in double precision.  ``counts`` is already aggregated (a few rows)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("percentage", F.round(F.col(count_col).cast("double") * F.lit(100.0) / total, 2))


def change_pattern(spec: SnapshotSpec = DEFAULT_SPEC):
    core, derived = _lists(spec.core_col), _lists(spec.derived_col)
    return (
        F.when(F.col("operation_type") == "INSERT", F.lit("BOTH"))
        .when(core & derived, F.lit("BOTH"))
        .when(core, F.lit("CORE_ONLY"))
        .when(derived, F.lit("DERIVED_ONLY"))
        .otherwise(F.lit("UNKNOWN"))
    )


def change_patterns(upserts: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``change_pattern, record_count, percentage``, largest pattern first."""
    counts = upserts.groupBy(change_pattern(spec).alias("change_pattern")).agg(F.count(F.lit(1)).alias("record_count"))
    return with_share(counts).orderBy(F.desc("record_count"), "change_pattern")


def share_by(df: DataFrame, group_col: str) -> DataFrame:
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("record_count"))
    return with_share(counts)


def apply_plan(upserts: DataFrame, deletions: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Per component table: routed upserts, deletions and whether it must be rewritten."""
    u = upserts.agg(F.count_if(_lists(spec.core_col)).alias("core"), F.count_if(_lists(spec.derived_col)).alias("derived"))
    d = deletions.agg(F.count(F.lit(1)).alias("deletions"))
    rows = u.crossJoin(d).select(
        F.inline(
            F.array(
                F.struct(F.lit("core_records").alias("table_name"), F.col("core").cast("bigint").alias("upserts"), F.col("deletions").cast("bigint").alias("deletions")),
                F.struct(F.lit("derived_records").alias("table_name"), F.col("derived").cast("bigint").alias("upserts"), F.col("deletions").cast("bigint").alias("deletions")),
            )
        )
    )
    return rows.withColumn("apply", (F.col("upserts") > 0) | (F.col("deletions") > 0))


def apply_summary(upserts: DataFrame, deletions: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed rows per table and operation type, plus a deletion row even when zero."""
    out = None
    d = deletions.agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
    for label, col in (("CORE TABLE CHANGES", spec.core_col), ("DERIVED TABLE CHANGES", spec.derived_col)):
        routed = (
            upserts.filter(_lists(col))
            .groupBy("operation_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
            .select(F.lit(label).alias("table_name"), "operation_type", "record_count")
        )
        dels = d.select(F.lit(label).alias("table_name"), F.lit("DELETIONS").alias("operation_type"), "record_count")
        part = routed.unionByName(dels)
        out = part if out is None else out.unionByName(part)
    return out


def table_stats(core: DataFrame, derived: DataFrame) -> DataFrame:
    c = core.agg(F.count(F.lit(1)).cast("bigint").alias("total_records")).select(F.lit("CORE TABLE").alias("table_name"), "total_records")
    d = derived.agg(F.count(F.lit(1)).cast("bigint").alias("total_records")).select(F.lit("DERIVED TABLE").alias("table_name"), "total_records")
    return c.unionByName(d)


def run_history(run_log: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per run: first commit, its stamp, the tables it rewrote, distinct commits."""
    entries = F.array_sort(F.map_entries("properties"))  # maps cannot be compared; sorted entries can
    rows = run_log.withColumn("__p", entries).dropDuplicates(["run_id", "table_name", "committed_at", "__p"])
    return rows.groupBy("run_id").agg(
        F.min("committed_at").alias("first_commit"),
        F.min(F.try_element_at("properties", F.lit(spec.prop("version-holder")))).alias("version_holder"),
        F.array_sort(F.collect_set("table_name")).alias("tables_updated"),
        F.count(F.lit(1)).cast("bigint").alias("commits"),
    )
