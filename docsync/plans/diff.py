"""Build a snapshot, and diff it against the stored component tables.

The diff stages keys, stamps and hashes in the work folder, never texts.  Gates, comparison and
classification read only those; the texts of a component are cut once more from the documents
that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators import changes as C
from docsync.operators import checks as K
from docsync.operators import documents as D
from docsync.operators import reports as R
from docsync.session import distinct_rows, new_work_dir
from docsync.sources import tables as io
from docsync.spec import DEFAULT_SPEC, SnapshotSpec


def check_documents(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> None:
    """Fail naming members that are not exactly one JSON object, then missing or repeated keys."""
    k = spec.key_col
    path = new_work_dir(keyed.sparkSession, "checks")
    keyed.select("source_file", k, J.is_single_object(F.col("study_record")).alias("ok"), F.md5("study_record").alias("document")).write.parquet(path)
    docs = keyed.sparkSession.read.parquet(path)
    bad = docs.filter("not ok").select(F.col("source_file").alias(k), F.lit("NOT_ONE_JSON_OBJECT").alias("problem"))
    K.raise_on_rows(bad, "export members that are not one JSON object", k)
    per_key = docs.groupBy(k).agg(F.min("document").alias("first"), F.max("document").alias("last"))
    problem = F.when(F.col(k).isNull(), "MISSING").when(F.col("first") != F.col("last"), "REPEATED")
    K.raise_on_rows(per_key.select(k, problem.alias("problem")).filter("problem is not null"), "export documents with a missing or repeated key", k)


def build_snapshot(keyed: DataFrame, path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> None:
    """Export documents to a bucketed, key-sorted Parquet snapshot at ``path``.

    Copies of a document that were listed under other names or times count once.
    """
    check_documents(keyed, spec)
    io.write_snapshot(D.with_bucket(distinct_rows(keyed, ["study_record"]), spec), path, spec)


@dataclass
class DiffResult:
    path: str
    version: str
    change_set: C.ChangeSet
    rows: DataFrame
    classified: DataFrame
    reports: dict[str, DataFrame]


def diff_snapshot(
    spark: SparkSession,
    keyed: DataFrame,
    core: DataFrame,
    derived: DataFrame,
    work_dir: str,
    spec: SnapshotSpec = DEFAULT_SPEC,
) -> DiffResult:
    """Gate, normalise, compare and write the change set under ``work_dir/change_set``.

    ``keyed`` holds the export documents (``source_file, nct_id, study_record``); copies
    of one document may repeat.  Change counts and patterns are stored in ``work_dir/reports``.  Raises :class:`DataGateError` when the export has not
    exactly one stamp, holds a member that is not one JSON object, or when a key is
    missing or carried by different documents, or is null or repeated in a table.
    """
    k = spec.key_col
    prints_path, profile_path, changes_path = (f"{work_dir}/{name}" for name in ("fingerprints", "profile", "changes"))
    D.fingerprints(keyed, spec, also=("source_file",)).write.mode("errorifexists").parquet(prints_path)
    prints = spark.read.parquet(prints_path)
    C.key_profile(prints, core, derived, spec).write.parquet(profile_path)
    profile = spark.read.parquet(profile_path)

    # One look at the skinny tables answers all gates; names are fetched only on failure.
    in_source = F.col("n_source") > 0
    keys = profile.agg(
        F.count_if(C.problem_expr(spec).isNotNull()).alias("problems"),
        F.count_if(in_source & ((F.col("n_core") == 0) | (F.col("n_derived") == 0))).alias("absent"),
        F.count_if(C.differs("core") | C.differs("derived")).alias("different"),
        (F.sum("n_source") - F.count_distinct("doc_min")).alias("copies"),
    )
    gate = prints.agg(
        F.count_if(~F.col("is_document")).alias("bad"),
        F.count_distinct("version_stamp").cast("bigint").alias("versions"),
        F.min("version_stamp").alias("version"),
    ).crossJoin(keys).first()  # one row on each side
    if gate["bad"]:
        bad = prints.filter(~F.col("is_document")).select(F.col("source_file").alias(k), F.lit("NOT_ONE_JSON_OBJECT").alias("problem"))
        K.raise_on_rows(bad, "export members that are not one JSON object", k)
    version = K.require_version(prints, counted=(gate["versions"], gate["version"]))
    if gate["problems"]:
        K.raise_on_rows(C.key_problems(profile, spec), "keys that break the diff", k)

    C.classify(C.respelled(profile, core, derived, gate["different"], spec), spec).write.parquet(changes_path)
    classified = spark.read.parquet(changes_path)
    cs = C.ChangeSet(
        C.upserts_from(classified, keyed, spec, gate["absent"] + gate["different"], dedupe=bool(gate["copies"])),
        C.deletions_from(classified, spec),
        C.version_metadata(prints, spec),
    )
    cs_path = f"{work_dir}/change_set"
    io.write_change_set(cs, cs_path)
    written = io.read_change_set(spark, cs_path, spec)
    reports = io.write_reports(spark, diff_reports(written, spec), f"{work_dir}/reports")
    return DiffResult(cs_path, version, written, C.diff_rows(classified, spec), classified, reports)


def diff_reports(cs: C.ChangeSet, spec: SnapshotSpec = DEFAULT_SPEC) -> dict[str, DataFrame]:
    return {
        "change_counts": R.change_counts(cs.upserts, cs.deletions, spec),
        "change_patterns": R.change_patterns(cs.upserts, spec),
    }
