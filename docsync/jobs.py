"""Ready-to-run jobs over a folder of tables, one function per job: ``job(spark, folder)``.

The folder holds the tables as ``<name>.parquet``: ``export_members`` (the current
export's member listing), ``core_records`` and ``derived_records`` (the stored
component tables), ``pending_upserts`` / ``pending_deletions`` / ``pending_versions``
(a change set not yet applied), ``landing_files``, ``loose_files``, ``site_csv_files`` and ``run_log``.
Jobs never write into that folder; whatever they write goes to a fresh folder under
the session's work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators import analysis as A
from docsync.operators import arrays as AR
from docsync.operators import changes as C
from docsync.operators import checks as K
from docsync.operators import documents as D
from docsync.operators import history as H
from docsync.operators import merge as M
from docsync.operators import patches as PA
from docsync.operators import reports as R
from docsync.operators import summary as SU
from docsync.plans import diff as PD
from docsync.plans import incremental as PI
from docsync.plans import sync as PS
from docsync.session import new_work_dir, spread
from docsync.sources import csv as CSV
from docsync.sources import export as EX
from docsync.sources import tables as io
from docsync.sources.buckets import BucketedTables
from docsync.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
K_ = SPEC.key_col


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _members(spark, folder):
    return table(spark, folder, "export_members")


def _keyed(spark, folder, distinct: bool = True) -> DataFrame:
    """``source_file, nct_id, study_record`` of the export's JSON documents."""
    m = _members(spark, folder)
    docs = EX.export_documents(m) if distinct else m.filter(EX.is_document())
    return D.with_key(spread(docs.select("member_path", "content"), m), SPEC)


def _stored(spark, folder):
    return table(spark, folder, "core_records"), table(spark, folder, "derived_records")


def _pending(spark, folder) -> C.ChangeSet:
    return C.ChangeSet(table(spark, folder, "pending_upserts"), table(spark, folder, "pending_deletions"), table(spark, folder, "pending_versions"))


def _diff(spark, folder, name) -> PD.DiffResult:
    core, derived = _stored(spark, folder)
    return PD.diff_snapshot(spark, _keyed(spark, folder, distinct=False), core, derived, new_work_dir(spark, name), SPEC)


def _stage_state(spark, folder, work) -> PS.TableState:
    """Copy the stored tables into the work folder so a sync can replace them there."""
    core, derived = _stored(spark, folder)
    state = PS.TableState(f"{work}/core_records-0", f"{work}/derived_records-0")
    core.write.parquet(state.core_path)
    derived.write.parquet(state.derived_path)
    return state


# --- documents ------------------------------------------------------------------


def zip_json_scan(spark, folder):
    return EX.zip_json_scan(_members(spark, folder))


def extract_key(spark, folder):
    return _keyed(spark, folder)


def bucket_prefix(spark, folder):
    return D.with_bucket(_keyed(spark, folder), SPEC).select(K_, "bucket")


def bucket_list(spark, folder):
    return bucket_prefix(spark, folder).select("bucket").distinct().orderBy("bucket")


def bucket_sizes(spark, folder):
    return A.bucket_sizes(_keyed(spark, folder), SPEC)


def core_component(spark, folder):
    return D.core_component(_keyed(spark, folder), SPEC)


def drop_volatile(spark, folder):
    return D.drop_volatile(_keyed(spark, folder), SPEC)


def normalize_derived(spark, folder):
    return D.normalize_derived(_keyed(spark, folder), SPEC)


def version_envelope(spark, folder):
    return D.version_envelope(_keyed(spark, folder), SPEC)


def split_and_hash(spark, folder):
    return D.split_components(_keyed(spark, folder), SPEC).select(*D.split_columns(SPEC))


def version_metadata(spark, folder):
    return C.version_metadata(D.version_envelope(_keyed(spark, folder, distinct=False), SPEC), SPEC)


def version_check(spark, folder):
    d = D.parsed(_keyed(spark, folder, distinct=False))
    return K.version_check(d.select(J.version_stamp(F.col(D.DOC), SPEC).alias("version_stamp")))


def key_check(spark, folder):
    return K.key_check(_keyed(spark, folder), SPEC)


def key_file_mismatch(spark, folder):
    return A.key_file_mismatch(_keyed(spark, folder, distinct=False), SPEC)


def json_path_inventory(spark, folder):
    return A.json_path_inventory(_keyed(spark, folder))


def term_study_counts(spark, folder):
    return A.term_study_counts(_keyed(spark, folder, distinct=False), SPEC)


# --- long-form arrays -----------------------------------------------------------


def extract_arrays(spark, folder):
    return AR.extract_arrays(_keyed(spark, folder), SPEC)


def explode_elements(spark, folder):
    return AR.explode_elements(extract_arrays(spark, folder), SPEC)


def sorted_arrays(spark, folder):
    return AR.sorted_arrays(explode_elements(spark, folder), SPEC)


def pivot_arrays(spark, folder):
    return AR.pivot_arrays(sorted_arrays(spark, folder), SPEC)


def attach_sorted_arrays(spark, folder):
    keyed = _keyed(spark, folder)
    return AR.attach_sorted_arrays(keyed, AR.pivot_arrays(AR.sorted_arrays(AR.explode_elements(AR.extract_arrays(keyed, SPEC), SPEC), SPEC), SPEC), SPEC)


def array_order_audit(spark, folder):
    return A.array_order_audit(extract_arrays(spark, folder), SPEC)


# --- stored tables --------------------------------------------------------------


def combine_targets(spark, folder):
    core, derived = _stored(spark, folder)
    K.require_unique_keys(core, "core_records", SPEC)
    K.require_unique_keys(derived, "derived_records", SPEC)
    return C.combine_targets(core, derived, SPEC)


def component_scan(spark, folder):
    core, derived = _stored(spark, folder)
    c = core.select(F.lit("core_records").alias("table_name"), K_, F.md5(SPEC.core_col).alias("hash"))
    d = derived.select(F.lit("derived_records").alias("table_name"), K_, F.md5(SPEC.derived_col).alias("hash"))
    return c.unionByName(d)


def canonicalize_state(spark, folder):
    """Both stored tables re-spelled canonically, written to new folders and read back."""
    work = new_work_dir(spark, "canonicalize_state")
    core, derived = _stored(spark, folder)
    out = []
    for name, df, col in (("core_records", core, SPEC.core_col), ("derived_records", derived, SPEC.derived_col)):
        path = f"{work}/{name}"
        df.select(K_, J.canonical(F.col(col)).alias(col)).write.parquet(path)
        out.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"), K_, F.col(col).alias("text")))
    return out[0].unionByName(out[1])


def key_order(spark, folder):
    """Both stored tables rewritten clustered by key (new folders), read back."""
    work = new_work_dir(spark, "key_order")
    core, derived = _stored(spark, folder)
    out = []
    for name, df, col in (("core_records", core, SPEC.core_col), ("derived_records", derived, SPEC.derived_col)):
        path = f"{work}/{name}"
        io.write_table(df, path, K_)
        out.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"), K_, F.col(col).alias("text")))
    return out[0].unionByName(out[1])


def component_init(spark, folder):
    """Opens both tables, or creates the missing ones empty, and counts their rows."""
    return R.table_stats(*io.load_components(spark, f"{folder}/core_records.parquet", f"{folder}/derived_records.parquet", SPEC))


def table_stats(spark, folder):
    return R.table_stats(*_stored(spark, folder))


def partial_state_keys(spark, folder):
    return A.partial_state_keys(*_stored(spark, folder), SPEC)


def run_history(spark, folder):
    return R.run_history(table(spark, folder, "run_log"), SPEC)


def reconstruct_documents(spark, folder):
    from docsync.operators.rebuild import reconstruct_documents as rebuild

    core, derived = _stored(spark, folder)
    return rebuild(core, derived, table(spark, folder, "run_log"), SPEC)


def sites_vs_locations(spark, folder):
    from docsync.sources.sites import parse_site_files

    sites = parse_site_files(table(spark, folder, "site_csv_files"))
    return A.sites_vs_locations(sites, table(spark, folder, "core_records"), SPEC)


def csv_to_parquet(spark, folder):
    from docsync.sources.sites import parse_site_files

    path = f"{new_work_dir(spark, 'csv_to_parquet')}/sites"
    parse_site_files(table(spark, folder, "site_csv_files")).write.parquet(path)
    return spark.read.parquet(path)


def csv_files_any_header(spark, folder):
    """Which columns does each CSV file have, and of what types?  The typed tables are written too."""
    work = new_work_dir(spark, "csv_files")
    files = table(spark, folder, "site_csv_files")
    CSV.column_types(CSV.cells(files)).write.parquet(f"{work}/columns")
    columns = spark.read.parquet(f"{work}/columns")
    CSV.write_typed(files, f"{work}/tables", columns)
    return columns


# --- change detection -----------------------------------------------------------


def classify_change(spark, folder):
    result = _diff(spark, folder, "classify_change")
    return result.classified.filter("in_source").select(K_, "operation_type", "core_changed", "derived_changed", "columns_to_update")


def detect_upserts(spark, folder):
    return _diff(spark, folder, "detect_upserts").change_set.upserts


def detect_deletions(spark, folder):
    return _diff(spark, folder, "detect_deletions").change_set.deletions


def diff_snapshot(spark, folder):
    return _diff(spark, folder, "diff_snapshot").rows


def changed_components(spark, folder):
    """Entry point: what changed since the last export, and in which component?"""
    return R.change_patterns(_diff(spark, folder, "changed_components").change_set.upserts, SPEC)


def changes_per_sponsor(spark, folder):
    result = _diff(spark, folder, "changes_per_sponsor")
    return A.changes_per_sponsor(result.rows, _keyed(spark, folder, distinct=False), table(spark, folder, "core_records"), SPEC)


def changes_per_bucket(spark, folder):
    return A.changes_per_bucket(_diff(spark, folder, "changes_per_bucket").rows, SPEC)


def deletion_share(spark, folder):
    return A.deletion_share(_keyed(spark, folder, distinct=False), *_stored(spark, folder), SPEC)


def module_changes(spark, folder):
    return A.module_changes(_keyed(spark, folder), table(spark, folder, "core_records"), SPEC)


def status_transitions(spark, folder):
    return A.status_transitions(_keyed(spark, folder), table(spark, folder, "core_records"), SPEC)


def term_changes(spark, folder):
    return A.term_changes(_keyed(spark, folder), table(spark, folder, "derived_records"), SPEC)


def noise_suppressed_keys(spark, folder):
    return A.noise_suppressed_keys(_keyed(spark, folder), table(spark, folder, "derived_records"), SPEC)


# --- pending change set ---------------------------------------------------------


def change_counts(spark, folder):
    cs = _pending(spark, folder)
    return R.change_counts(cs.upserts, cs.deletions, SPEC)


def change_patterns(spark, folder):
    return R.change_patterns(_pending(spark, folder).upserts, SPEC)


def share_of_total(spark, folder):
    return R.share_by(_pending(spark, folder).upserts, "operation_type")


def apply_plan(spark, folder):
    cs = _pending(spark, folder)
    return R.apply_plan(cs.upserts, cs.deletions, SPEC)


def apply_summary(spark, folder):
    cs = _pending(spark, folder)
    return R.apply_summary(cs.upserts, cs.deletions, SPEC)


def route_changes(spark, folder):
    return M.route_changes(_pending(spark, folder).upserts, SPEC)


def merge_source(spark, folder):
    cs = _pending(spark, folder)
    return M.merge_feed(cs.upserts, cs.deletions, SPEC)


def _merge_one(spark, folder, name, col):
    cs = _pending(spark, folder)
    stored = table(spark, folder, name)
    K.require_unique_keys(stored, name, SPEC)
    feed = M.merge_source(cs.upserts, cs.deletions, col, SPEC)
    path = f"{new_work_dir(spark, name)}/{name}"
    io.write_table(M.apply_changes(stored, feed, col, SPEC, feed.count()), path, K_)
    return spark.read.parquet(path)


def merge_core(spark, folder):
    return _merge_one(spark, folder, "core_records", SPEC.core_col)


def merge_derived(spark, folder):
    return _merge_one(spark, folder, "derived_records", SPEC.derived_col)


def commit_metadata(spark, folder):
    """What the run log says of each table that the pending change set has rewritten."""
    work = new_work_dir(spark, "commit_metadata")
    _apply_pending(spark, folder, work, check_keys=False)
    return io.read_run_log(spark, f"{work}/run_log").select("table_name", "properties")


def change_set_io(spark, folder):
    path = f"{new_work_dir(spark, 'change_set_io')}/change_set"
    io.write_change_set(_pending(spark, folder), path)
    back = io.read_change_set(spark, path, SPEC)
    parts = [back.upserts, back.deletions, back.versions]
    counts = [p.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("part"), "rows") for n, p in zip(io.CHANGE_SET_PARTS, parts)]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def _apply_pending(spark, folder, work, check_keys=True) -> PS.ApplyResult:
    state = _stage_state(spark, folder, work)
    cs_path = f"{work}/pending"
    io.write_change_set(_pending(spark, folder), cs_path)
    cs = io.read_change_set(spark, cs_path, SPEC)
    return PS.apply_change_set(spark, cs, state, work, f"{work}/run_log", io.next_run_id(spark, f"{work}/run_log"), SPEC, check_keys)


def apply_change_set(spark, folder):
    result = _apply_pending(spark, folder, new_work_dir(spark, "apply_change_set"))
    return PS.tables_after(spark, result.state, SPEC)


def revert_change_set(spark, folder):
    """The feed that restores both tables after a bad or partial export was applied."""
    cs = _pending(spark, folder)
    parts = []
    for name, stored, col in zip(PS.TABLES, _stored(spark, folder), SPEC.component_cols):
        K.require_unique_keys(stored, name, SPEC)
        undo = M.revert_source(stored, M.merge_source(cs.upserts, cs.deletions, col, SPEC), col, SPEC)
        parts.append(undo.select(F.lit(col).alias("component"), K_, "value", "operation"))
    return parts[0].unionByName(parts[1])


# --- sync -----------------------------------------------------------------------


def sync_snapshot(spark, folder):
    work = new_work_dir(spark, "sync_snapshot")
    state = _stage_state(spark, folder, work)
    result = PS.sync_snapshot(spark, _keyed(spark, folder, distinct=False), state, work, f"{work}/run_log", SPEC)
    return PS.tables_after(spark, result.applied.state, SPEC)


def first_load(spark, folder):
    work = new_work_dir(spark, "first_load")
    state = PS.TableState(f"{work}/core_records", f"{work}/derived_records")
    result = PS.sync_snapshot(spark, _keyed(spark, folder, distinct=False), state, work, f"{work}/run_log", SPEC)
    return result.diff.change_set.upserts.select(K_, SPEC.core_col, SPEC.derived_col, "operation_type")


def sync_until_stable(spark, folder):
    work = new_work_dir(spark, "sync_until_stable")
    state = _stage_state(spark, folder, work)
    rounds = PS.sync_until_stable(spark, _keyed(spark, folder, distinct=False), state, work, f"{work}/run_log", SPEC)
    return spark.createDataFrame(rounds, "round int, upserts bigint, deletions bigint")


# --- history --------------------------------------------------------------------


def study_history(spark, folder):
    """Every version of every study across the weekly exports, and when it held."""
    path = f"{new_work_dir(spark, 'study_history')}/versions"
    H.study_history(table(spark, folder, "weekly_exports"), SPEC).write.parquet(path)
    return spark.read.parquet(path)


def field_history(spark, folder):
    """Every field that changed in any study, with its old and new value."""
    return H.field_history(study_history(spark, folder), SPEC)


def incremental_sync(spark, folder):
    """Which buckets did each weekly export change, and so had to be written?"""
    work = new_work_dir(spark, "incremental_sync")
    return PI.sync_exports(spark, table(spark, folder, "weekly_exports"), BucketedTables(spark, f"{work}/tables", SPEC), work, f"{work}/run_log", SPEC)


def patch_feed(spark, folder):
    """The export's changes as the smallest patches that mirrors of the tables need."""
    changes = _diff(spark, folder, "patch_feed").change_set
    return PA.patch_feed(changes.upserts, changes.deletions, dict(zip(SPEC.component_cols, _stored(spark, folder))), SPEC)


# --- estimates ------------------------------------------------------------------


def approx_distinct_terms(spark, folder):
    t = A.terms(_keyed(spark, folder, distinct=False), SPEC)
    return t.groupBy("module").agg(F.approx_count_distinct("term_id", 0.005).cast("bigint").alias("distinct_terms"))


def approx_size_quantiles(spark, folder):
    sizes = _keyed(spark, folder).select(F.octet_length("study_record").alias("b"))
    q = sizes.agg(F.percentile_approx("b", [0.5, 0.9, 0.99], 10000).alias("q"))
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    return q.select(F.inline(F.arrays_zip(probs.alias("probability"), F.col("q").alias("byte_size")))).select(
        F.col("probability").cast("double"), F.col("byte_size").cast("bigint")
    )


def approx_top_terms(spark, folder, k: int = 10):
    counts = A.term_study_counts(_keyed(spark, folder, distinct=False), SPEC).filter(F.col("module") == "condition")
    return counts.orderBy(F.desc("studies"), "term_id").limit(k).select("term_id", "studies")


def approx_change_rate(spark, folder):
    from docsync.operators.estimates import change_rate

    core, derived = _stored(spark, folder)
    return change_rate(_members(spark, folder), core, derived, SPEC)


# --- snapshot files -------------------------------------------------------------


def _snapshot_path(spark, folder, name) -> str:
    path = f"{new_work_dir(spark, name)}/snapshot"
    PD.build_snapshot(_keyed(spark, folder, distinct=False), path, SPEC)
    return path


def build_snapshot(spark, folder):
    return io.read_snapshot(spark, _snapshot_path(spark, folder, "build_snapshot"), SPEC)


def study_summary(spark, folder):
    """All studies of the export as one typed table."""
    path = f"{new_work_dir(spark, 'study_summary')}/studies"
    SU.study_summary(build_snapshot(spark, folder), SPEC).write.parquet(path)
    return spark.read.parquet(path)


def snapshot_write(spark, folder):
    return io.read_snapshot(spark, _snapshot_path(spark, folder, "snapshot_write"), SPEC).select("bucket", K_, "study_record")


def snapshot_scan(spark, folder):
    return io.read_snapshot(spark, _snapshot_path(spark, folder, "snapshot_scan"), SPEC).select(K_, "study_record")


def studies_by_key(spark, folder):
    """Does the registry still list the studies that await deletion?"""
    return io.read_studies(spark, _snapshot_path(spark, folder, "studies_by_key"), table(spark, folder, "pending_deletions"), SPEC)


# --- merge patch ----------------------------------------------------------------

# The patch that ``json_merge_patch`` applies to every stored core record.
CORE_PATCH = {"protocolSection": {"descriptionModule": None, "statusModule": {"whyStopped": None, "reviewed": True}}, "hasResults": None}


def json_merge_patch(spark, folder, patch: dict | None = None):
    core = table(spark, folder, "core_records")
    v = J.parse(F.col(SPEC.core_col))
    return core.select(K_, J.text(J.merge_patch(v, CORE_PATCH if patch is None else patch)).alias("patched"))


# --- landing files --------------------------------------------------------------


def json_document_scan(spark, folder):
    from docsync.sources import landing as L

    return L.scan_documents(table(spark, folder, "loose_files"))


def ingest_landing_files(spark, folder):
    from docsync.sources import landing as L

    work = new_work_dir(spark, "ingest_landing_files")
    docs, bad = L.ingest(table(spark, folder, "landing_files"), SPEC)
    docs.write.parquet(f"{work}/documents")
    bad.write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/documents").select("source_file", "arrived_at", "ordinal", K_, "study_record")


def quarantine_landing_files(spark, folder):
    from docsync.sources import landing as L

    work = new_work_dir(spark, "quarantine_landing_files")
    docs, bad = L.ingest(table(spark, folder, "landing_files"), SPEC)
    docs.write.parquet(f"{work}/documents")
    bad.write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")
