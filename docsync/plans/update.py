"""The weekly update, from the archive as it was downloaded to the report of the run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import documents as D
from docsync.plans.diff import build_snapshot
from docsync.plans.sync import SyncResult, TableState, sync_snapshot
from docsync.session import run_tag
from docsync.sources import tables as io
from docsync.sources.export import is_document, read_zip
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

REPORT = "section string, label string, record_count bigint, percentage double"


@dataclass
class UpdateResult:
    sync: SyncResult
    report: DataFrame


def run_report(result: SyncResult) -> DataFrame:
    """``section, label, record_count, percentage``: the stored reports of a sync, one below the other.

    Only tables that this run has written have lines of changes.
    """
    diff, applied = result.diff.reports, result.applied.reports
    none = F.lit(None).cast("double").alias("percentage")
    headings = {"core_records": "CORE TABLE CHANGES", "derived_records": "DERIVED TABLE CHANGES"}
    written = [headings[name] for name in result.applied.rewritten]
    parts = [
        diff["change_counts"].select(F.lit("DIFF SUMMARY").alias("section"), F.col("type").alias("label"), F.col("count").alias("record_count"), none),
        diff["change_patterns"].select(F.lit("COLUMN CHANGE ANALYSIS").alias("section"), F.col("change_pattern").alias("label"), "record_count", "percentage"),
        applied["apply_summary"].filter(F.col("table_name").isin(written)).select(F.col("table_name").alias("section"), F.col("operation_type").alias("label"), "record_count", none),
        applied["table_stats"].select(F.lit("FINAL TABLE STATISTICS").alias("section"), F.col("table_name").alias("label"), F.col("total_records").alias("record_count"), none),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def update_from_archive(spark: SparkSession, archive: str, state: TableState, out_dir: str, run_log_path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> UpdateResult:
    """Build the snapshot of a zip archive, sync the stored tables with it and report the run.

    ``archive`` is a file, folder or pattern.  The archive is read and unpacked once; everything
    after that works on the snapshot, which stays in ``out_dir`` with the change set and the report.
    """
    tag = run_tag(io.next_run_id(spark, run_log_path))
    # Unpacked text is stored as it comes, since the checks and the snapshot both read it.
    members = read_zip(spark, archive).filter(is_document()).select("member_path", "content")
    members.write.parquet(f"{out_dir}/members-{tag}")
    snapshot = f"{out_dir}/snapshot-{tag}"
    build_snapshot(D.with_key(spark.read.parquet(f"{out_dir}/members-{tag}"), spec), snapshot, spec)
    keyed = io.read_snapshot(spark, snapshot, spec).select(F.col(spec.key_col).alias("source_file"), spec.key_col, "study_record")
    result = sync_snapshot(spark, keyed, state, out_dir, run_log_path, spec)
    path = f"{out_dir}/update-{tag}"
    run_report(result).coalesce(1).write.parquet(path)
    return UpdateResult(result, spark.read.schema(REPORT).parquet(path))
