import json

import pandas as pd
from pyspark.sql import functions as F

from docsync import jobs
from docsync.operators import merge as M
from docsync.plans import sync as PS
from docsync.sources import tables as io
from tests import bruteforce as B


def _truth(data_dir, sf):
    m = pd.read_parquet(f"{data_dir}/{sf}/export_members.parquet")
    m = m[m.member_path.str.endswith(".json") & m.content.notna()]
    docs = [json.loads(c) for c in m.content]
    core = pd.read_parquet(f"{data_dir}/{sf}/core_records.parquet")
    derived = pd.read_parquet(f"{data_dir}/{sf}/derived_records.parquet")
    return B.classify(docs, dict(zip(core.nct_id, core.core_study_record)), dict(zip(derived.nct_id, derived.derived_section_norm_json)))


def test_diff_matches_rules(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        got = {r[0]: (r[1], r[2], r[3], tuple(r[4])) for r in jobs.diff_snapshot(spark, f"{data_dir}/{sf}").collect()}
        assert got == _truth(data_dir, sf)


def test_sync_then_resync_is_empty(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    state = jobs._stage_state(spark, folder, workdir)
    keyed = jobs._keyed(spark, folder, distinct=False)
    first = PS.sync_snapshot(spark, keyed, state, workdir, f"{workdir}/run_log")
    after = PS.tables_after(spark, first.applied.state).collect()
    docs = {B.key_of(json.loads(r["study_record"])): json.loads(r["study_record"]) for r in keyed.collect()}
    assert {r[0] for r in after} == set(docs)
    for r in after:
        assert json.loads(r[1]) == B.core(docs[r[0]])
        assert json.loads(r[2]) == B.derived(docs[r[0]])
    log = io.read_run_log(spark, f"{workdir}/run_log").collect()
    assert sorted(r["table_name"] for r in log) == sorted(first.applied.rewritten)
    second = PS.sync_snapshot(spark, keyed, first.applied.state, workdir, f"{workdir}/run_log")
    assert second.diff.change_set.upserts.count() == 0 and second.diff.change_set.deletions.count() == 0
    assert second.applied.rewritten == []
    assert io.read_run_log(spark, f"{workdir}/run_log").count() == len(log)


def test_merge_twice_equals_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cs = jobs._pending(spark, folder)
    stored = jobs.table(spark, folder, "core_records")
    feed = M.merge_source(cs.upserts, cs.deletions, "core_study_record")
    once = M.apply_changes(stored, feed, "core_study_record")
    twice = M.apply_changes(once, feed, "core_study_record")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_partial_apply_is_repaired(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    state = jobs._stage_state(spark, folder, workdir)
    keyed = jobs._keyed(spark, folder, distinct=False)
    partial = PS.sync_snapshot(spark, keyed, state, workdir, f"{workdir}/run_log", only=("core_records",))
    second = PS.sync_snapshot(spark, keyed, partial.applied.state, workdir, f"{workdir}/run_log")
    ups = second.diff.change_set.upserts.collect()
    dels = second.diff.change_set.deletions.collect()
    assert all(r["columns_to_update"] == ["derived_section_norm_json"] for r in ups + dels)
    core_before = sorted(io.read_table(spark, partial.applied.state.core_path, io.core_schema()).collect())
    core_after = sorted(io.read_table(spark, second.applied.state.core_path, io.core_schema()).collect())
    assert core_before == core_after


def test_apply_refuses_incomplete_change_set(spark, data_dir, workdir):
    cs = jobs._pending(spark, f"{data_dir}/sf0.001")
    cs.upserts.write.parquet(f"{workdir}/cs/upserts")
    cs.versions.write.parquet(f"{workdir}/cs/versions")
    try:
        io.read_change_set(spark, f"{workdir}/cs")
    except FileNotFoundError as e:
        assert "deletions" in str(e)
    else:
        raise AssertionError("an incomplete change set was accepted")


def test_change_set_round_trip(spark, data_dir, workdir):
    cs = jobs._pending(spark, f"{data_dir}/sf0.01")
    io.write_change_set(cs, f"{workdir}/cs")
    back = io.read_change_set(spark, f"{workdir}/cs")
    for a, b in ((cs.upserts, back.upserts), (cs.deletions, back.deletions), (cs.versions, back.versions)):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_snapshot_files_sorted_and_bucketed(spark, data_dir):
    from docsync.session import new_work_dir

    path = f"{new_work_dir(spark, 'snap')}/snapshot"
    from docsync.plans import diff as PD

    PD.build_snapshot(jobs._keyed(spark, f"{data_dir}/sf0.01"), path)
    df = spark.read.parquet(path).withColumn("f", F.input_file_name())
    for f, rows in df.toPandas().groupby("f"):
        assert list(rows.nct_id) == sorted(rows.nct_id)
        assert rows.bucket.nunique() == 1


def test_first_load_inserts_every_document(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.first_load(spark, folder).collect()
    docs = {B.key_of(json.loads(r["study_record"])): json.loads(r["study_record"]) for r in jobs._keyed(spark, folder).collect()}
    assert {r["nct_id"] for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        assert r["operation_type"] == "INSERT"
        assert json.loads(r["core_study_record"]) == B.core(docs[r["nct_id"]])
        assert json.loads(r["derived_section_norm_json"]) == B.derived(docs[r["nct_id"]])


def test_keys_with_the_same_text_are_inserted_once_each(spark, workdir):
    # Rebuilt documents may lack the part that holds their key.  These are made up for the test.
    text = '{"derivedSection":{"miscInfoModule":{"versionHolder":"v"}}}'
    state = PS.TableState(f"{workdir}/core", f"{workdir}/derived")
    keyed = spark.createDataFrame([(f"{k}.json", k, text) for k in ("NCT1", "NCT2", "NCT2", "NCT3")], "source_file string, nct_id string, study_record string")
    after = PS.sync_snapshot(spark, keyed, state, workdir, f"{workdir}/run_log").applied.state
    for path in (after.core_path, after.derived_path):
        assert sorted(r.nct_id for r in spark.read.parquet(path).collect()) == ["NCT1", "NCT2", "NCT3"]
