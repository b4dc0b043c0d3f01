"""Apply a change set to the component tables, and the full sync job.

State is plain Parquet: each sync writes changed tables to new folders and returns
their paths; unchanged tables keep theirs.  The two tables are committed separately
(core first), and provenance rows are appended to the run log after each table is
written, so a run that stops between the two writes is repaired by the next diff.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import changes as C
from docsync.operators import checks as K
from docsync.operators import merge as M
from docsync.operators import reports as R
from docsync.plans.diff import DiffResult, diff_snapshot
from docsync.session import run_tag
from docsync.sources import tables as io
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

TABLES = ("core_records", "derived_records")


@dataclass
class TableState:
    core_path: str
    derived_path: str

    def paths(self) -> dict[str, str]:
        return {"core_records": self.core_path, "derived_records": self.derived_path}


@dataclass
class ApplyResult:
    state: TableState
    rewritten: list[str]
    reports: dict[str, DataFrame] = field(default_factory=dict)


def _column_of(table_name: str, spec: SnapshotSpec) -> str:
    return spec.core_col if table_name == "core_records" else spec.derived_col


def version_row(versions: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> tuple[str, str] | None:
    """(stamp, envelope text) of the version row whose stamp is not JSON null."""
    from docsync.functions import json as J

    stamp = J.get_text(J.parse(F.col(spec.version_col)), spec.version_path)
    row = versions.select(stamp.alias("s"), spec.version_col).filter(F.col("s").isNotNull()).orderBy("s").first()
    return None if row is None else (row["s"], row[spec.version_col])


def provenance(spark: SparkSession, tables: list[str], stamp: str, envelope: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``table_name, properties`` for each rewritten table: stamp, envelope as a JSON
    string literal, and the one-name JSON array of the table."""
    rows = spark.createDataFrame([(t,) for t in tables], "table_name string")
    props = F.create_map(
        F.lit(spec.prop("version-holder")), F.lit(stamp),
        F.lit(spec.prop("version-holder-json")), F.to_json(F.lit(envelope).cast("variant")),
        F.lit(spec.prop("tables-updated")), F.to_json(F.array("table_name")),
    )
    return rows.select("table_name", props.alias("properties"))


def apply_change_set(
    spark: SparkSession,
    cs: C.ChangeSet,
    state: TableState,
    out_dir: str,
    run_log_path: str,
    run_id: int,
    spec: SnapshotSpec = DEFAULT_SPEC,
    check_keys: bool = True,
    only: tuple[str, ...] = TABLES,
    publish: Callable[[str, str], None] = lambda name, path: None,
) -> ApplyResult:
    """Merge the change set into each table that needs it; skip the others.

    Each rewritten table goes to ``out_dir/<table>-<run>`` and gets one run-log row
    after its write commits.  Nothing is written when no version row carries a stamp.
    ``only`` limits the tables considered (the rest keep their paths), and ``publish(table, path)``
    is called for each new folder before its run-log row is written.  The summary and the
    statistics after the run are stored in ``out_dir/reports-<run>``.
    """
    paths, tag = state.paths(), run_tag(run_id)
    tables = {name: io.read_table(spark, p, io.core_schema(spec) if name == "core_records" else io.derived_schema(spec)) for name, p in paths.items()}
    if check_keys:
        for name, df in tables.items():
            K.require_unique_keys(df, name, spec)
    plan = {r["table_name"]: r for r in R.apply_plan(cs.upserts, cs.deletions, spec).collect()}
    version = version_row(cs.versions, spec)
    rewritten: list[str] = []
    if version is not None:
        for name in TABLES:
            if name not in only or not plan[name]["apply"]:
                continue
            col = _column_of(name, spec)
            feed = M.merge_source(cs.upserts, cs.deletions, col, spec)
            n_feed = plan[name]["upserts"] + plan[name]["deletions"]
            merged = M.apply_changes(tables[name], feed, col, spec, n_feed)
            new_path = f"{out_dir}/{name}-{tag}"
            io.write_table(merged, new_path, spec.key_col)
            publish(name, new_path)
            io.append_run_log(spark, run_log_path, provenance(spark, [name], version[0], version[1], spec), run_id)
            paths[name] = new_path
            rewritten.append(name)
    new_state = TableState(paths["core_records"], paths["derived_records"])
    core, derived = io.load_components(spark, new_state.core_path, new_state.derived_path, spec)
    reports = {
        "apply_summary": R.apply_summary(cs.upserts, cs.deletions, spec),
        "table_stats": R.table_stats(core, derived),
    }
    return ApplyResult(new_state, rewritten, io.write_reports(spark, reports, f"{out_dir}/reports-{tag}"))


@dataclass
class SyncResult:
    diff: DiffResult
    applied: ApplyResult
    run_id: int


def sync_snapshot(
    spark: SparkSession,
    keyed: DataFrame,
    state: TableState,
    out_dir: str,
    run_log_path: str,
    spec: SnapshotSpec = DEFAULT_SPEC,
    only: tuple[str, ...] = TABLES,
    publish: Callable[[str, str], None] = lambda name, path: None,
) -> SyncResult:
    """Diff the export against the stored tables, write the change set, then apply it.

    Missing tables are created empty first, so a first run is all inserts.
    """
    core, derived = io.load_components(spark, state.core_path, state.derived_path, spec)
    run_id = io.next_run_id(spark, run_log_path)
    diff = diff_snapshot(spark, keyed, core, derived, f"{out_dir}/run-{run_tag(run_id)}", spec)
    applied = apply_change_set(spark, diff.change_set, state, out_dir, run_log_path, run_id, spec, check_keys=False, only=only, publish=publish)
    return SyncResult(diff, applied, run_id)


def tables_after(spark: SparkSession, state: TableState, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per key of either table: key, core text, derived text (NULL where absent)."""
    core, derived = io.load_components(spark, state.core_path, state.derived_path, spec)
    return C.combine_targets(core, derived, spec).select(spec.key_col, spec.core_col, spec.derived_col)


def sync_until_stable(
    spark: SparkSession, keyed: DataFrame, state: TableState, out_dir: str, run_log_path: str, spec: SnapshotSpec = DEFAULT_SPEC
) -> list[tuple[int, int, int]]:
    """Sync repeatedly, each round on the tables the previous one left, until a round
    finds nothing to change.  Returns ``(round, upserts, deletions)`` per round."""
    out = []
    for rnd in count(1):
        result = sync_snapshot(spark, keyed, state, out_dir, run_log_path, spec)
        ups, dels = result.diff.change_set.upserts.count(), result.diff.change_set.deletions.count()
        out.append((rnd, ups, dels))
        state = result.applied.state
        if ups == 0 and dels == 0:
            return out


def replay_exports(
    spark: SparkSession, exports: list[DataFrame], state: TableState, out_dir: str, run_log_path: str, spec: SnapshotSpec = DEFAULT_SPEC
) -> TableState:
    """Backfill: sync each full export in order, each on the tables the last one left."""
    for keyed in exports:
        state = sync_snapshot(spark, keyed, state, out_dir, run_log_path, spec).applied.state
    return state
