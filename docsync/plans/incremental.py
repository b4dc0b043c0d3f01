"""Syncs that write only the buckets a new export changes.

The stored side of the comparison is a table of hashes: no stored text is read unless its bucket is
written, and no text is parsed unless its document changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators import checks as K
from docsync.operators import documents as D
from docsync.plans.sync import TABLES, provenance
from docsync.session import maybe_broadcast
from docsync.sources import tables as io
from docsync.sources.buckets import HASHES, BucketedTables
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

COMPONENTS = {"core_records": "core", "derived_records": "derived"}


def gate(prints: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> str:
    """The export's only stamp; anything wrong with its members or keys is an error that names them."""
    k = spec.key_col
    bad = prints.filter(~F.col("is_document")).select(F.col("source_file").alias(k), F.lit("NOT_ONE_JSON_OBJECT").alias("problem"))
    K.raise_on_rows(bad, "export members that are not one JSON object", k)
    version = K.require_version(prints)
    per_key = prints.groupBy(k).agg(F.min("document_hash").alias("first"), F.max("document_hash").alias("last"))
    problem = F.when(F.col(k).isNull(), "MISSING").when(F.col("first") != F.col("last"), "REPEATED")
    K.raise_on_rows(per_key.select(k, problem.alias("problem")).filter("problem is not null"), "keys that break the sync", k)
    return version


def compare(prints: DataFrame, hashes: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Each key of the export or the tables, its bucket, new hashes and ``core`` and ``derived``:
    ``inserts``, ``updates``, ``deletions`` or null."""
    k = spec.key_col
    new = prints.groupBy(k).agg(*(F.first(c).alias(c) for c in ("document_hash", "core_hash", "derived_hash")))
    old = hashes.select(k, F.lit(True).alias("held"), F.col("core_hash").alias("old_core"), F.col("derived_hash").alias("old_derived"))
    change = lambda c: (
        F.when(F.col("held").isNull(), "inserts").when(F.col("document_hash").isNull(), "deletions").when(F.col(f"{c}_hash") != F.col(f"old_{c}"), "updates")
    )
    both = new.join(old, k, "full_outer")
    return both.select(k, D.bucket_of(F.col(k), spec).alias("bucket"), "document_hash", "core_hash", "derived_hash", *(change(c).alias(c) for c in COMPONENTS.values()))


def bucket_report(changes: DataFrame) -> DataFrame:
    """Per table and bucket: how many keys it gains, changes, loses and holds, and whether it is written."""
    rows = changes.select("bucket", "document_hash", F.inline(F.array(*(F.struct(F.lit(t).alias("table_name"), F.col(c).alias("change")) for t, c in COMPONENTS.items()))))
    kinds = ("inserts", "updates", "deletions")
    return rows.groupBy("table_name", "bucket").agg(
        *(F.count_if(F.col("change") == kind).alias(kind) for kind in kinds),
        F.count("document_hash").alias("records"),
        (F.count("change") > 0).alias("written"),
    )


def sync_buckets(spark: SparkSession, keyed: DataFrame, tables: BucketedTables, work_dir: str, run_log_path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Bring the tables up to the export ``keyed (source_file, nct_id, study_record)``.

    Returns the :func:`bucket_report` of the run, which is kept in ``work_dir``.  Each table that is
    written gets a row in the run log.
    """
    k = spec.key_col
    D.fingerprints(keyed, spec, also=("source_file",)).write.parquet(f"{work_dir}/fingerprints")
    prints = spark.read.parquet(f"{work_dir}/fingerprints")
    version = gate(prints, spec)
    compare(prints, tables.read(HASHES), spec).write.parquet(f"{work_dir}/changes")
    changes = spark.read.parquet(f"{work_dir}/changes")
    bucket_report(changes).coalesce(1).write.parquet(f"{work_dir}/report")
    report = spark.read.parquet(f"{work_dir}/report")
    # One row per table and bucket: ten thousand buckets at most, as their pattern says.
    written = report.filter("written").collect()
    if not written:
        return report

    changed = changes.filter("document_hash is not null and (core is not null or derived is not null)").select(k, "bucket", "document_hash", "core", "derived")
    changed = maybe_broadcast(spark, changed, sum(r.inserts + r.updates for r in written))
    texts = keyed.select(F.md5("study_record").alias("document_hash"), "study_record").join(changed, "document_hash").dropDuplicates(["document_hash"])
    parsed, doc = D.parsed(texts), F.col(D.DOC)
    cut = {"core_records": J.core_text(doc, spec), "derived_records": J.derived_text(doc, spec)}
    parsed.select(k, "bucket", "core", "derived", *(F.when(F.col(COMPONENTS[t]).isNotNull(), c).alias(t) for t, c in cut.items())).write.parquet(f"{work_dir}/texts")
    fresh = spark.read.parquet(f"{work_dir}/texts")
    emptied = {t: [r.bucket for r in written if r.table_name == t and not r.records] for t in TABLES}
    envelope = prints.filter(F.col("version_stamp").isNotNull()).select(spec.version_col).first()[0]
    run_id = io.next_run_id(spark, run_log_path)
    for name, column in zip(TABLES, spec.component_cols):
        buckets = [r.bucket for r in written if r.table_name == name]
        if not buckets:
            continue
        component = COMPONENTS[name]
        touched = maybe_broadcast(spark, changes.filter(F.col(component).isNotNull()).select(k), sum(r.inserts + r.updates + r.deletions for r in written if r.table_name == name))
        kept = tables.read(name, buckets).join(touched, k, "left_anti")
        new = fresh.filter(F.col(component).isNotNull()).select(k, F.col(name).alias(column), "bucket")
        tables.replace(name, kept.select(k, column, "bucket").unionByName(new), emptied[name])
        io.append_run_log(spark, run_log_path, provenance(spark, [name], version, envelope, spec), run_id)
    buckets = sorted({r.bucket for r in written})
    hashes = changes.filter(F.col("document_hash").isNotNull() & F.col("bucket").isin(buckets)).select(k, "core_hash", "derived_hash", "bucket")
    tables.replace(HASHES, hashes, sorted({b for names in emptied.values() for b in names}))
    return report


def sync_exports(spark: SparkSession, exports: DataFrame, tables: BucketedTables, work_dir: str, run_log_path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Sync every export of ``exports`` in order of ``export_date``; returns all their reports.

    ``exports`` has one row per archive member.  Each export is compared with what the one before left.
    """
    from docsync.sources.export import is_document

    reports = []
    for (date,) in exports.select("export_date").distinct().orderBy("export_date").toLocalIterator():
        keyed = D.with_key(exports.filter((F.col("export_date") == date) & is_document()), spec)
        report = sync_buckets(spark, keyed, tables, f"{work_dir}/{date}", run_log_path, spec)
        reports.append(report.select(F.lit(date).alias("export_date"), "*"))
    if not reports:
        empty = "export_date date, table_name string, bucket string, inserts long, updates long, deletions long, records long, written boolean"
        return spark.createDataFrame([], empty)
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
